"""Version history of a ledger's transactions, with expiration of superseded versions.

Each delivery and each compaction is stored in its own folder, and a compaction records which
deliveries it includes. A folder is visible only after its completion marker is written, so
compaction is atomic for readers.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.schemas import DELIVERIES
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.stored import empty_table
from vatloom.sources.swap import register_write, retire
from vatloom.sources.tables import read_deliveries, read_lines

DEFAULT_CUTOFF = date(2025, 2, 3)
_COMPLETE = "_COMPLETE"
_INCLUDES = "_INCLUDES-"
_COMPACTION = "compaction-"


class LedgerHistory:
    """Ledger lines versioned by the `workdate` of their delivery. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = HadoopPath(spark, path)

    def append(self, lines: DataFrame, work_date: date | None) -> None:
        """Idempotently append a delivery, or the initial ledger export if `work_date` is None."""
        name = f"delivery-{work_date or 'exported'}"
        if name not in self._deliveries(self._live_folders()):
            self._write(
                name, lines.withColumn("workdate", F.lit(work_date).cast("date")), set()
            )

    def catch_up(self, lines: DataFrame, deliveries: DataFrame) -> None:
        """Append the initial ledger export, then each delivery in work date order."""
        self.append(lines, None)
        # Safe to collect: one row per delivery date.
        for (work_date,) in sorted(deliveries.select("workdate").distinct().collect()):
            self.append(deliveries.filter(F.col("workdate") == work_date), work_date)

    def read(self) -> DataFrame:
        """Return all unexpired versions."""
        paths = [str(self._root / name) for name in self._live_folders()]
        if not paths:
            return empty_table(self._spark, DELIVERIES.schema)
        return self._spark.read.schema(DELIVERIES.schema).parquet(*paths)

    def compact(self, cutoff: date) -> None:
        """Merge all folders into one, dropping versions superseded on or before the cutoff.

        Ledger snapshots as of the cutoff or any later date are unaffected. The merged folders are
        then retired, along with any left behind by an interrupted compaction.
        """
        history = self.read()
        live_folders = self._live_folders()
        latest_at_cutoff = (
            history.filter(F.col("workdate") <= cutoff)
            .groupBy(F.col("nr").alias("delivered"))
            .agg(F.max("workdate").alias("current"))
        )
        is_expired = F.expr(
            "nr = delivered AND (workdate IS NULL OR workdate < current)"
        )
        retained_df = lookup_join(history, latest_at_cutoff, is_expired, "left_anti")
        generation = (
            int(self._last_compaction(live_folders).removeprefix(_COMPACTION) or 0) + 1
        )
        name = f"{_COMPACTION}{generation:06d}"
        self._write(
            name,
            retained_df.orderBy("nr", "workdate", "transnr"),
            self._deliveries(live_folders),
        )
        for superseded in set(self._root.folders_holding(_COMPLETE)) - {name}:
            retire(self._spark, self._root / superseded)

    def _write(self, name: str, df: DataFrame, included_deliveries: set[str]) -> None:
        folder = self._root / name
        df.select(DELIVERIES.columns).write.mode("overwrite").parquet(str(folder))
        register_write(folder)
        for marker in [
            *(_INCLUDES + delivery for delivery in included_deliveries),
            _COMPLETE,
        ]:
            (folder / marker).touch()

    def _live_folders(self) -> list[str]:
        committed = self._root.folders_holding(_COMPLETE)
        if not (last_compaction := self._last_compaction(committed)):
            return committed
        delivery_folders = {
            name for name in committed if not name.startswith(_COMPACTION)
        }
        return [
            last_compaction,
            *sorted(delivery_folders - self._deliveries([last_compaction])),
        ]

    def _deliveries(self, folders: list[str]) -> set[str]:
        if not (last_compaction := self._last_compaction(folders)):
            return set(folders)
        names = (entry.name for entry in (self._root / last_compaction).entries())
        included = {
            name.removeprefix(_INCLUDES) for name in names if name.startswith(_INCLUDES)
        }
        return included | set(folders) - {last_compaction}

    @staticmethod
    def _last_compaction(folders: list[str]) -> str:
        return max(
            (name for name in folders if name.startswith(_COMPACTION)), default=""
        )


def compacted_history_query(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Build a data folder's ledger history in scratch space, compact it and return the result."""
    history = LedgerHistory(spark, new_scratch_path(spark, "history"))
    history.catch_up(read_lines(spark, folder), read_deliveries(spark, folder))
    history.compact(cutoff)
    return history.read()
