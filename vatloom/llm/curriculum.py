"""Mix data sources according to target weights that change during training.

A *schedule* is a table (source, weights). `weights` holds a source's weight at two or more evenly
spaced points from the start of training to the end, with linear interpolation in between. Its
integral determines the source's share of the budget. The integral up to a given time is the
source's cumulative demand, and a document's training position is the time at which that demand
reaches the document's offset within the source.

Only DataFrame functions are used. No task or list holds an entire source, or all sources.
"""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.llm.batches import unique_column_name
from vatloom.llm.words import word_count
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows
from vatloom.sources.scratch import materialize, materialize_with_metrics

# Cumulative trapezoidal integral of the weights at each schedule point, with unit spacing.
_CUMULATIVE_AREAS_EXPR = """transform(weights, (weight, moment) ->
    aggregate(slice(weights, 1, moment + 1), 0D, (sum, each) -> sum + each)
    - (weights[0] + weight) / 2)"""


def build_round_robin_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `curves` round-robin to the sources of `docs`, sorted by code point with nulls last."""
    sources = OrderedRows.of(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    curve_array = F.array(
        *(F.lit([float(weight) for weight in curve]) for curve in curves)
    )
    return sources.running_sums(number=F.lit(1)).rows.select(
        "source",
        curve_array[((F.col("number") - 1) % len(curves)).cast("int")].alias("weights"),
    )


@dataclass(frozen=True)
class TrainingMix:
    """The sampling plan from `mix_sources`: each document's epoch count and training positions."""

    docs: DataFrame
    text: str
    plan: DataFrame

    def shares(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken, source and first_position per input row."""
        return self.plan.selectExpr(
            "unit.doc_id",
            "size",
            "source_size",
            "target",
            "size * epochs AS taken",
            "source",
            "get(positions, 0) AS first_position",
            "explode(sequence(1, n_rows)) AS row_no",
        ).drop("row_no")

    def in_training_order(self, with_positions: bool = True) -> DataFrame:
        """Return each sampled row once per zero-based `epoch`, range-sorted by `position` (0 to 1)."""
        key_col, positions_col, epoch_col, position_col = (
            unique_column_name(self.docs, name)
            for name in ("unit", "moments", "repeat_no", "moment")
        )
        sampled_df = (
            self.plan.filter("epochs > 0")
            .select("unit", "positions")
            .toDF(key_col, positions_col)
        )
        extra_columns = (
            {"epoch": F.col(epoch_col), "position": F.col(position_col)}
            if with_positions
            else {}
        )
        return (
            lookup_join(
                self.docs.withColumn(key_col, _sampling_key(self.text)),
                sampled_df,
                key_col,
                "inner",
            )
            .select("*", F.posexplode(positions_col).alias(epoch_col, position_col))
            .orderBy(position_col, key_col)
            .withColumns(extra_columns)
            .drop(key_col, positions_col, epoch_col, position_col)
        )


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    size_fn: Callable[[Column], Column] = word_count,
    text: str = "text",
    seed: int = 0,
) -> TrainingMix:
    """Allocate `budget` times the total size of `docs` (doc_id, source, text) across sources.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    to the other sources by weight. Whole documents are sampled epoch by epoch, in an order
    determined by `seed`, and their total size is within half a document of the target.

    Null is treated as a regular source. Sources missing from the schedule and null or empty texts
    are never sampled. Rows with equal doc_id, source and text (null-safe) are sampled together as
    one document. The schedule must have at most one row per source.
    """
    units_df = materialize(
        docs.groupBy(
            _sampling_key(text).alias("unit"), size_fn(F.col(text)).alias("size")
        )
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            "*",
            "unit.source",
            "size * n_rows AS bulk",
            f"xxhash64({seed}, unit) AS lot",
        )
    )
    targets_df = materialize(_compute_targets(units_df, schedule, budget, max_epochs))
    ordered_units = OrderedRows.of(units_df, ["lot", "unit"], ["source"]).running_sums(
        reached=F.col("bulk")
    )

    midpoint = F.expr("reached - bulk / 2")
    source_size = F.col("source_size")
    epochs = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / source_size)
    )
    positions = F.transform(
        F.array_repeat(midpoint, "epochs"),
        lambda offset, epoch: _schedule_time_at_share(
            (offset + epoch * source_size) / F.col("target")
        ),
    )
    plan_df = (
        lookup_join(
            ordered_units.rows, targets_df, F.expr("source <=> listed"), "inner"
        )
        .withColumn("epochs", F.greatest(epochs, F.lit(0)).cast("int"))
        .withColumn("positions", positions)
    )
    return TrainingMix(docs, text, plan_df)


def with_sequence_no(df: DataFrame) -> DataFrame:
    """Add `sequence_no`, the zero-based row number of a Parquet table in write order.

    Spark reads a table's largest files first, so a saved mix isn't read back in training order.
    The order is recovered from each row's file name and row index, without sorting the rows.
    Input that wasn't read from a single Parquet table is first materialized in its current order.
    """
    file_col, row_index_col, offset_col = (
        unique_column_name(df, name) for name in ("file", "row", "start")
    )
    indexed_df = _with_row_positions(df, file_col, row_index_col)
    files_df = indexed_df.groupBy(F.col(file_col).alias("name")).agg(
        (F.max(row_index_col) + 1).alias("size")
    )
    # Part numbers are padded to five digits but can be longer, so sort by name length first.
    ordered_files = OrderedRows.of(files_df, [F.length("name"), "name"]).running_sums(
        reached=F.col("size")
    )
    offsets_df = materialize(
        ordered_files.rows.selectExpr("name", "reached - size").toDF(
            file_col, offset_col
        )
    )
    return (
        lookup_join(indexed_df, offsets_df, file_col, "inner")
        .withColumn("sequence_no", F.col(offset_col) + F.col(row_index_col))
        .drop(file_col, row_index_col, offset_col)
    )


def _with_row_positions(df: DataFrame, file_col: str, row_index_col: str) -> DataFrame:
    def with_file_metadata(table_df: DataFrame) -> DataFrame:
        metadata = table_df.metadataColumn("_metadata")
        return table_df.withColumns(
            {file_col: metadata["file_name"], row_index_col: metadata["row_index"]}
        )

    if len({path.rpartition("/")[0] for path in df.inputFiles()}) == 1:
        with suppress(AnalysisException):
            return with_file_metadata(df)
    return with_file_metadata(materialize(df))


def _sampling_key(text: str) -> Column:
    return F.struct("doc_id", "source", F.xxhash64(text).alias("content"))


def _compute_targets(
    units_df: DataFrame, schedule: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute source_size, weights, areas and target for each source, keyed by `listed`."""
    sizes_df = units_df.groupBy(F.col("source").alias("listed")).agg(
        F.sum("bulk").alias("source_size")
    )
    curves_df = schedule.selectExpr(
        "source", "CAST(weights AS array<double>) AS weights"
    )
    # Decimal sums don't depend on row order, so results are exactly reproducible.
    integral = (
        "CAST(nvl(try_divide(array_max(areas), size(areas) - 1), 0) AS decimal(27, 12))"
    )
    sources_df, totals = materialize_with_metrics(
        sizes_df.join(curves_df, F.expr("listed <=> source"), "left")
        .selectExpr(
            "listed", "source_size", "weights", f"{_CUMULATIVE_AREAS_EXPR} AS areas"
        )
        .selectExpr("*", f"{integral} AS weight", f"{max_epochs} * source_size AS cap"),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
        invalid=F.expr(
            """count_if(array_size(weights) < 2
                        OR exists(weights, w -> w IS NULL OR w < 0 OR w >= double('inf')))"""
        ),
    )
    if totals["invalid"]:
        raise ValueError(
            "a schedule needs two or more finite weights per source, none negative"
        )
    target_per_weight = _solve_target_per_weight(
        sources_df, budget * (totals["size"] or 0), totals["weight"] or 0
    )
    return sources_df.withColumn(
        "target", F.least(F.col("weight") * target_per_weight, F.expr("double(cap)"))
    )


def _solve_target_per_weight(
    sources_df: DataFrame, total_target: float, total_weight: float
) -> float:
    """Find the target per unit of weight at which the capped targets sum to `total_target`.

    Uses water-filling: sources reach their caps in order of cap / weight. Capping too few or too
    many under-allocates to the rest, so the solution is the maximum over all cutoffs.
    """
    sort_keys = [F.expr("cap / double(weight)"), "listed"]
    ordered_sources = OrderedRows.of(sources_df.filter("weight > 0"), sort_keys)
    cumulative_df = ordered_sources.running_sums(
        caps=F.col("cap"), used=F.col("weight")
    ).rows
    target_per_weight = (total_target - F.expr("caps - cap")) / (
        F.lit(total_weight) - F.expr("used - weight")
    )
    return cumulative_df.agg(F.max(target_per_weight)).first()[0] or 0.0


def _schedule_time_at_share(share: Column) -> Column:
    """Return the time (0 to 1) at which a source's cumulative demand reaches `share` of its target."""
    weights, areas = F.col("weights"), F.col("areas")
    demand = share * F.array_max(areas)
    segment = F.size(F.filter(areas, lambda area: area < demand)) - 1
    remaining = demand - areas[segment]
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * t + slope * t^2 / 2 = remaining, in a form that also holds for a slope of 0.
    elapsed = (
        2
        * remaining
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * remaining, F.lit(0.0))
            )
        )
    )
    return (segment + elapsed) / (F.size(weights) - 1)
