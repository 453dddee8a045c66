"""Range partitioning into byte-balanced shards, with splitters chosen by size-weighted sampling.

Rows are ordered by group hash, then by ID hash. Sample quantiles split that key space into ranges,
whose exact byte sizes are then computed. Any range that would overfill a shard is resampled and
subdivided until every shard boundary is close to its target.

Only DataFrame functions are used. The driver collects a few hundred samples and ranges per shard,
regardless of table size.
"""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.llm.batches import unique_column_name
from vatloom.operators.ordered import OrderedRows
from vatloom.sources.scratch import materialize

# Keys are 63-bit integers whose low bits distinguish rows within a group.
_GROUP_SPAN = 1 << 23
_QUANTILES_PER_CUT = 16
_SAMPLES_PER_QUANTILE = 8


@dataclass(frozen=True)
class BalanceConfig:
    """Shard balancing limits, as fractions of the average shard size.

    Each boundary is within `tolerance` of its target or, failing that, within half the size of the
    row or group at the target. Groups no larger than `whole_groups` are never split. Larger groups
    may span consecutive shards.
    """

    tolerance: float = 0.005
    whole_groups: float = 0.25


@dataclass(frozen=True)
class _KeyRange:
    number: int
    least: int
    greatest: int
    size: int

    @property
    def group(self) -> int | None:
        """The group shared by all keys in the range, or None if it spans multiple groups."""
        first_group = self.least // _GROUP_SPAN
        last_group = self.greatest // _GROUP_SPAN
        return first_group if first_group == last_group else None

    def splitters_at(self, key: int) -> tuple[int, int]:
        """Return splitters around the key's group, or around the key in a single-group range."""
        span = _GROUP_SPAN if self.group is None else 1
        return key - key % span, key - key % span + span


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    group: Column,
    id_col: str = "doc_id",
    balance: BalanceConfig = BalanceConfig(),
) -> DataFrame:
    """Add `shard`, in [0, n_shards), and `slot`, the zero-based row number within the shard.

    The result is independent of input order and partitioning, except that rows with the same group
    and ID share a shard and get their slots in arbitrary order. Null is a valid group or ID. Sizes
    that are null or below 1 count as 1. Some shards are empty if there are too few rows.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    group_key = F.shiftright(F.xxhash64(group), 1).bitwiseAND(-_GROUP_SPAN)
    key = (group_key + F.pmod(F.xxhash64(id_col), F.lit(_GROUP_SPAN))).alias("key")
    key_sizes = df.groupBy(key).agg(
        F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size")
    )
    splitters = _compute_shard_splitters(materialize(key_sizes), n_shards, balance)

    row_col = unique_column_name(df, "row")
    sharded = df.select(key, F.struct("*").alias(row_col)).withColumn(
        "shard", _range_index(splitters)
    )
    ordered = OrderedRows.of(sharded, ["key", F.col(row_col)[id_col]], ["shard"])
    numbered = ordered.running_sums(slot=F.lit(1)).rows
    output_row = (
        F.col(row_col)
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot") - 1)
    )
    return numbered.select(output_row.alias(row_col)).select(f"{row_col}.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new `shard=<n>` Parquet directory, with file names in slot order."""
    sharded.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _compute_shard_splitters(
    key_sizes: DataFrame, n_shards: int, balance: BalanceConfig
) -> list[int]:
    """Return the minimum key of each shard after the first, given one (key, size) row per key."""
    splitters: list[int] = []
    for iteration in count():
        ranges = _compute_range_stats(key_sizes, splitters)
        if not ranges:
            return []
        offsets = [0, *accumulate(r.size for r in ranges)]
        shard_size = offsets[-1] / n_shards
        splittable = _splittable_ranges(ranges, balance.whole_groups * shard_size)
        boundary_indices, split_counts = [], Counter()
        for target in (shard * shard_size for shard in range(1, n_shards)):
            range_index = bisect_right(offsets, target) - 1
            error, nearest = min(
                (abs(offsets[i] - target), i) for i in (range_index, range_index + 1)
            )
            boundary_indices.append(nearest)
            if (
                ranges[range_index] in splittable
                and error > balance.tolerance * shard_size
            ):
                split_counts[ranges[range_index]] += 1
        if not split_counts:
            return [ranges[i].least for i in boundary_indices if i < len(ranges)]
        splitters = sorted(
            {*splitters, *_subdivide(key_sizes, splitters, split_counts, iteration)}
        )


def _splittable_ranges(
    ranges: list[_KeyRange], max_unsplit_size: float
) -> set[_KeyRange]:
    """Return ranges with multiple groups, or multiple keys of a group above `max_unsplit_size`."""
    group_sizes = Counter()
    for key_range in ranges:
        group_sizes[key_range.group] += key_range.size
    multi_key_ranges = (r for r in ranges if r.least < r.greatest)
    return {
        r
        for r in multi_key_ranges
        if r.group is None or group_sizes[r.group] > max_unsplit_size
    }


def _compute_range_stats(
    key_sizes: DataFrame, splitters: Sequence[int]
) -> list[_KeyRange]:
    """Return the key bounds and total size of each non-empty range, in key order."""
    range_stats = key_sizes.groupBy(_range_index(splitters).alias("range")).agg(
        F.min("key"), F.max("key"), F.sum("size")
    )
    return [_KeyRange(*row) for row in sorted(range_stats.collect())]


def _subdivide(
    key_sizes: DataFrame,
    splitters: Sequence[int],
    split_counts: Counter[_KeyRange],
    seed: int,
) -> Iterator[int]:
    """Yield new splitters, given the number of shard boundaries needed in each range."""
    ranges = {r.number: r for r in split_counts}
    # Keys are sampled with probability size / stride, so each represents at least `stride` bytes.
    strides = {
        key_range.number: key_range.size
        / (n_splits * _QUANTILES_PER_CUT * _SAMPLES_PER_QUANTILE)
        for key_range, n_splits in split_counts.items()
    }
    stride_array = _array_literal(
        [strides.get(i) for i in range(len(splitters) + 1)], "double"
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / float(
        1 << 53
    )
    sample = (
        key_sizes.withColumn("range", _range_index(splitters))
        .withColumn("stride", stride_array[F.col("range")])
        .filter(uniform_hash * F.col("stride") < F.col("size"))
        .selectExpr("range", "key", "greatest(size / stride, 1D) AS strides")
        .collect()
    )
    for range_index, range_sample in groupby(sorted(sample), lambda row: row.range):
        _, keys, weights = zip(*range_sample)
        cum_weights = list(accumulate(weights))
        for quantile in range(
            _SAMPLES_PER_QUANTILE, int(cum_weights[-1]), _SAMPLES_PER_QUANTILE
        ):
            yield from ranges[range_index].splitters_at(
                keys[bisect_left(cum_weights, quantile)]
            )
    # Also split at the maximum key to guarantee progress when sampling doesn't divide a range.
    for key_range in split_counts:
        yield from key_range.splitters_at(key_range.greatest)


def _range_index(splitters: Sequence[int]) -> Column:
    """Count the sorted splitters that are <= the `key` column, using binary search."""
    bounds = _array_literal(splitters, "long")
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.get(bounds, index + step - 1) <= F.col("key")
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _array_literal(values: Sequence[float | None], element_type: str) -> Column:
    # Spark constant-folds the JSON literal into an array, which avoids one expression per element.
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
