"""Persisted ledger and VAT tables that are updated incrementally from deliveries.

Each delivery is stored as a version numbered by its work date. Applying a delivery reads and writes
only its own transactions. Updates are idempotent and can be applied in any order.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.plans.vat_table import (
    BY_TRANSACTION_SCHEMA,
    MasterData,
    merge_transactions,
    read_master_data,
    vat_table_by_transaction,
)
from vatloom.sources.schemas import DELIVERIES
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.stored import KeyedTable
from vatloom.sources.tables import read_deliveries, read_lines

_INITIAL_VERSION = 0
_VERSION = "bigint(date_format(workdate, 'yyyyMMdd'))"


class _IncrementalTable(ABC):
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._table = KeyedTable(spark, path, schema, key="nr")

    def initialize(self, lines: DataFrame) -> None:
        """Load the initial ledger export if not already loaded. Deliveries always supersede it."""
        if _INITIAL_VERSION not in self._table.versions():
            undated_df = lines.withColumn("workdate", F.lit(None).cast("date"))
            initial_df = undated_df.withColumn("version", F.lit(_INITIAL_VERSION))
            self._table.replace(_INITIAL_VERSION, self._rows_for(initial_df))

    def apply_delivery(self, deliveries: DataFrame, work_date: date) -> list[date]:
        """Apply the delivery for `work_date` if it is pending, and return the dates applied."""
        return self.catch_up(deliveries.filter(F.col("workdate") == work_date))

    def catch_up(self, deliveries: DataFrame) -> list[date]:
        """Apply all pending deliveries in a single pass and return their work dates."""
        versioned_df = deliveries.withColumn("version", F.expr(_VERSION))
        pending_df = versioned_df.filter(~F.col("version").isin(self._table.versions()))
        # Safe to collect: one row per delivery date.
        work_dates = dict(pending_df.select("version", "workdate").distinct().collect())
        if work_dates:
            pending_keys = pending_df.select("nr", "version").distinct()
            self._table.replace_many(
                sorted(work_dates), self._rows_for(pending_df), keys=pending_keys
            )
        return sorted(work_dates.values())

    def compact(self) -> None:
        """Compact the applied deliveries into a single snapshot to speed up reads."""
        self._table.compact()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current state of the table, including all applied deliveries."""

    @abstractmethod
    def _rows_for(self, lines: DataFrame) -> DataFrame:
        """Transform complete transactions into the rows to store, including `nr` and `version`."""


class StoredLedger(_IncrementalTable):
    """Current ledger lines with their delivery's work date (null for the initial export)."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DELIVERIES.schema)

    def read(self) -> DataFrame:
        return self._table.read().select(*DELIVERIES.columns)

    def _rows_for(self, lines: DataFrame) -> DataFrame:
        return lines


class StoredVatTable(_IncrementalTable):
    """VAT table of the current ledger. Assumes the master data doesn't change."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        master_data: MasterData,
        accounts: Accounts = DEFAULT_ACCOUNTS,
    ):
        super().__init__(spark, path, BY_TRANSACTION_SCHEMA)
        self._master = master_data
        self._accounts = accounts

    def read(self) -> DataFrame:
        return merge_transactions(self._table.read())

    def _rows_for(self, lines: DataFrame) -> DataFrame:
        return vat_table_by_transaction(
            lines, self._master, self._accounts, by=["version"]
        )


def stored_ledger_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build a data folder's ledger in scratch space and return it with all deliveries applied."""
    return _update_and_read(
        StoredLedger(spark, new_scratch_path(spark, "ledger")), spark, folder
    )


def stored_vat_table_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build a data folder's VAT table in scratch space and return it with all deliveries applied."""
    table = StoredVatTable(
        spark, new_scratch_path(spark, "vat"), read_master_data(spark, folder)
    )
    return _update_and_read(table, spark, folder)


def _update_and_read(
    table: _IncrementalTable, spark: SparkSession, folder: str
) -> DataFrame:
    table.initialize(read_lines(spark, folder))
    table.catch_up(read_deliveries(spark, folder))
    return table.read()
