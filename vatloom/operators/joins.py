"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_LANE = 1_000
_MAX_SALT_BUCKETS = 65_536
# Cap the number of salted keys to bound the broadcast size. The remaining keys are joined unsalted:
# each has less than a ten-thousandth of the rows.
_MAX_SALTED_KEYS = 10_000
_VARIANT_SALT_BUCKETS = 256
_PARTITION_COUNT_UPPER_BOUND = 1 << 24


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    AQE broadcasts `lookup` if it is small enough, and otherwise splits skewed partitions of `df` at
    runtime. It only splits when both inputs come directly from a shuffle and no downstream operator
    relies on the join's partitioning, which an adjacent aggregation on the same key prevents. The
    output partitioning of both `lookup` and the result is therefore cleared.
    """
    return _clear_output_partitioning(
        df.join(_clear_output_partitioning(lookup), on, how)
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Return the most frequent keys that need salting, with their `count`. Runs one Spark job."""
    key_counts = df.groupBy(*keys).count().filter(f"count > {_ROWS_PER_LANE}")
    return key_counts.orderBy(F.desc("count"), *keys).limit(_MAX_SALTED_KEYS).toArrow()


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: pa.Table | None = None,
) -> DataFrame:
    """Left join with salting to handle right-side skew, which Spark can't split itself.

    For each skewed key, right rows are spread over salt buckets and left rows are replicated to
    every bucket. When joining the same right side repeatedly, pass its `find_skewed_keys` result.
    """
    skewed_keys = find_skewed_keys(right, keys) if skewed_keys is None else skewed_keys
    if not skewed_keys.num_rows:
        return lookup_join(left, right, list(keys))

    count_expr = f"least(count DIV {_ROWS_PER_LANE} + 1, {_MAX_SALT_BUCKETS}) AS _lanes"
    bucket_counts = F.broadcast(
        right.sparkSession.createDataFrame(skewed_keys).selectExpr(*keys, count_expr)
    )
    replicated = left.join(bucket_counts, list(keys), "left").selectExpr(
        "*", "explode(sequence(0L, coalesce(_lanes, 1) - 1)) AS _lane"
    )
    salted = right.join(bucket_counts, list(keys), "left").select(
        *right.columns,
        _salt_bucket(right, F.expr("coalesce(_lanes, 1)")).alias("_lane"),
        F.lit(True).alias("_matched"),
    )
    return (
        # Force a shuffle: a broadcast join would keep a left row's replicas in one partition.
        lookup_join(replicated, salted.hint("merge"), [*keys, "_lane"])
        # Skewed keys always have matches, so a replica in an empty bucket is not an unmatched row.
        .filter("_lanes IS NULL OR _matched").drop("_lanes", "_lane", "_matched")
    )


def salted_cross_join(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Cross join `df` with `variants` (usually one row), filling with nulls if `variants` is empty.

    The variants are replicated to every salt bucket so that a shuffle, if needed, stays balanced.
    """
    replicated = variants.selectExpr(
        "*", f"explode(sequence(0L, {_VARIANT_SALT_BUCKETS - 1})) AS _lane"
    )
    salted = df.withColumn("_lane", _salt_bucket(df, F.lit(_VARIANT_SALT_BUCKETS)))
    return lookup_join(salted, replicated, "_lane").drop("_lane")


def _salt_bucket(df: DataFrame, n_buckets: Column) -> Column:
    # The partition id spreads identical rows across buckets and is stable across task retries.
    return F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), n_buckets)


def _clear_output_partitioning(df: DataFrame) -> DataFrame:
    # Coalescing to more partitions than exist moves no data.
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
