"""Per-transaction streaming state, stored with tiered compaction.

Every fourth batch, the last four are compacted into one partition sorted by transaction number;
every sixteenth, the last sixteen; and so on. Reading a million batches therefore takes at most
about thirty partitions, whose names are derived from the batch ID without a directory listing.
Sorting lets a batch skip row groups that contain none of its transactions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vatloom.operators.joins import lookup_join
from vatloom.operators.ranges import filter_by_keys
from vatloom.sources.schemas import LONG, TEXT, build_schema
from vatloom.sources.stored import PartitionedTable, VersionedTable

_FAN_IN = 4


class History:
    """Rows keyed by `nr`, with the ID of the batch that wrote them stored as `version`.

    Batch IDs must be consecutive and start at 0.

    With `replacing`, a batch supersedes all earlier rows for its transactions. Finding superseded
    rows takes an extra scan and a full shuffle unless the writer maintains `revised`: a history,
    starting at batch 0, of the transaction numbers in each batch that already had rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        replacing: bool = False,
        revised: "History | None" = None,
    ):
        self._replacing = replacing
        self._revised = revised
        self._batches = VersionedTable(spark, f"{path}/batches", schema)
        self._merged = PartitionedTable(
            spark,
            f"{path}/merged",
            build_schema(*schema, version=LONG, batches=TEXT),
            "batches",
        )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._batches.has(batch_id)

    def write(
        self, batch_id: int, df: DataFrame, split_by: str | None = None
    ) -> DataFrame:
        """Run any pending compaction, write the batch, and return its stored rows."""
        ranges = _aligned_batch_ranges(batch_id)
        if (
            ranges
            and len(last_range := ranges[-1]) > 1
            and not self._merged.has(_batch_range_name(last_range))
        ):
            merged_df = self._read_current(
                [r for r in _guaranteed_batch_ranges(batch_id) if r.start in last_range]
            )
            # Adding a hash to the sort key spreads a very large transaction across tasks.
            sorted_df = merged_df.orderBy("nr", F.xxhash64(*merged_df.columns))
            self._merged.write_part(_batch_range_name(last_range), sorted_df, split_by)
        self._batches.write_part(batch_id, df, split_by)
        return self._batches.read([batch_id])

    def before(self, batch_id: int, keys_df: DataFrame) -> DataFrame:
        """Read the transactions in `keys_df` as they were before the given batch."""
        prior_df = self._read(_guaranteed_batch_ranges(batch_id))
        return (
            self._current(filter_by_keys(prior_df, keys_df, "nr"))
            if batch_id
            else prior_df
        )

    def read(self) -> DataFrame:
        """Read the current rows as of the last committed batch."""
        num_batches = max(self._batches.versions(), default=-1) + 1
        return self._read_current(_guaranteed_batch_ranges(num_batches)).drop("version")

    def _read(self, ranges: list[range]) -> DataFrame:
        df = self._batches.read([r.start for r in ranges if len(r) == 1])
        if compacted_partitions := [_batch_range_name(r) for r in ranges if len(r) > 1]:
            return df.unionByName(
                self._merged.read(compacted_partitions).drop("batches")
            )
        return df

    def _read_current(self, ranges: list[range]) -> DataFrame:
        if ranges and self._revised and self._revised.has(ranges[-1][-1]):
            return _drop_superseded_rows(
                self._read(ranges), self._revised._read(ranges)
            )
        return self._current(self._read(ranges))

    def _current(self, df: DataFrame) -> DataFrame:
        return _drop_superseded_rows(df, df) if self._replacing else df


def _drop_superseded_rows(df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    grouped_revisions = revisions_df.filter("version > 0").groupBy(
        F.col("nr").alias("changed")
    )
    max_version_df = grouped_revisions.agg(F.max("version").alias("newest"))
    return lookup_join(
        df, max_version_df, F.expr("nr = changed AND version < newest"), "left_anti"
    )


def _guaranteed_batch_ranges(num_batches: int) -> list[range]:
    """Return the batch ranges guaranteed to exist once `num_batches` batches are committed."""
    return (
        [*_aligned_batch_ranges(num_batches - 1), range(num_batches - 1, num_batches)]
        if num_batches
        else []
    )


def _aligned_batch_ranges(num_batches: int) -> list[range]:
    """Split `range(num_batches)` into the fewest aligned ranges sized in powers of the fan-in."""
    ranges, length = [], 1
    while num_batches:
        if num_batches % (length * _FAN_IN):
            ranges.append(range(num_batches - length, num_batches))
            num_batches -= length
        else:
            length *= _FAN_IN
    return ranges[::-1]


def _batch_range_name(batch_range: range) -> str:
    return f"{batch_range.start}-to-{batch_range[-1]}"
