"""Running totals and medians over groups of any size.

A regular window function sends a whole group to one task. Here the rows are first range-partitioned
into slices of roughly equal size, so a skewed group spans many slices. Each slice is then scanned
independently, starting from a one-row aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class OrderedRows:
    """Rows range-partitioned into slices. The sort key must be unique within each group."""

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[Column | str]
    has_one_slice: bool

    @classmethod
    def of(
        cls, df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = ()
    ) -> "OrderedRows":
        """Range-partition `df` by `group`, then `order`, and eagerly materialize the result."""
        # Range boundaries are sampled, so materialize the slices before reading them twice.
        partitioned = df.repartitionByRange(*group, *order)
        sliced, metrics = materialize_with_metrics(
            partitioned.withColumn("_slice", F.spark_partition_id()),
            last=F.max("_slice"),
        )
        return cls(sliced, group, order, has_one_slice=not metrics["last"])

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def running_sums(self, **values: Column) -> "OrderedRows":
        """Add each named expression's running sum within the group, including the current row."""
        return self._scan(values, F.sum, Window.currentRow)

    def greatest_before(self, **values: Column) -> "OrderedRows":
        """Add each named expression's maximum over the preceding rows of the group."""
        return self._scan(values, F.max, -1)

    def split_by(self, **keys: Column) -> "OrderedRows":
        """Add columns as extra grouping keys. The existing slices remain valid."""
        return replace(
            self, sliced=self.sliced.withColumns(keys), group=(*self.group, *keys)
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        agg_func: Callable[[str], Column],
        frame_end: int,
    ) -> "OrderedRows":
        df = self.sliced.withColumns({**values, "_own": F.lit(True)})
        if not self.has_one_slice:
            prefix_aggregates = self._carried_in(df, list(values), agg_func)
            df = df.unionByName(prefix_aggregates, allowMissingColumns=True)
        slice_window = (
            Window.partitionBy("_slice", *self.group)
            .orderBy("_own", *self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        scanned = df.withColumns(
            {name: agg_func(name).over(slice_window) for name in values}
        )
        return replace(self, sliced=scanned.filter("_own").drop("_own"))

    def _carried_in(
        self, df: DataFrame, value_cols: list[str], agg_func: Callable[[str], Column]
    ) -> DataFrame:
        """For each group and slice, aggregate the values of that group's preceding slices."""
        # This window only sees one row per slice, regardless of group size.
        preceding_window = (
            Window.partitionBy(*self.group)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.groupBy("_slice", *self.group)
            .agg(*(agg_func(name).alias(name) for name in value_cols))
            .withColumns(
                {name: agg_func(name).over(preceding_window) for name in value_cols}
            )
            .dropna(how="all", subset=value_cols)
            .withColumn("_own", F.lit(False))
        )


def exact_medians(df: DataFrame, group: list[str], value_col: str) -> DataFrame:
    """Return the exact `median` per group, averaging the two middle values for even counts.

    The group columns and the value column must not contain nulls.
    """
    counts = OrderedRows.of(df.groupBy(*group, value_col).count(), [value_col], group)
    group_sizes = counts.rows.groupBy(*group).agg(F.sum("count").alias("size"))
    return (
        lookup_join(
            counts.running_sums(reached=F.col("count")).rows,
            group_sizes,
            group,
            "inner",
        )
        .filter("2 * reached >= size AND 2 * (reached - count) <= size")
        .groupBy(*group)
        .agg(F.avg(value_col).alias("median"))
    )
