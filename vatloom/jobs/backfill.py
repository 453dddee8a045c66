"""Resumable backfill of a VAT table partitioned by financial year."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import total
from vatloom.operators.ranges import prefilter_by_key_ranges
from vatloom.plans.parties import UNRESOLVED
from vatloom.plans.scope import filter_in_scope
from vatloom.plans.vat_table import (
    VAT_TABLE_SCHEMA,
    MasterData,
    read_master_data,
    vat_table,
)
from vatloom.sources.hadoop import WorkFolder
from vatloom.sources.partitioned import use_concurrent_writers
from vatloom.sources.schemas import TEXT, build_schema
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.stored import PartitionedTable
from vatloom.sources.tables import read_lines

_STAGED_MARKER = "_STAGED"


class YearlyVatTable:
    """Partitions `year=2023`, ..., `year=undated`, each with 42 columns and a completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, build_schema(*VAT_TABLE_SCHEMA, year=TEXT), "year"
        )
        self._staged = WorkFolder(spark, f"{path}/.staged")

    def complete_years(self) -> list[str]:
        """Return the years whose partitions are complete."""
        return self._table.parts()

    def backfill(
        self,
        lines: DataFrame,
        master_data: MasterData,
        max_years: int | None = None,
        accounts: Accounts = DEFAULT_ACCOUNTS,
    ) -> list[str]:
        """Publish the earliest `max_years` pending years (all by default) and return them.

        All pending years are computed once and written to a staging folder. Each partition is then
        renamed into place. Later runs resume from the staged data, so all years reflect the same
        ledger snapshot. Complete partitions are skipped and partially written ones are replaced.
        """
        staged_this_run = not self._waiting_years() and self._stage(
            lines, master_data, accounts
        )
        pending_years = self._waiting_years()
        for year in pending_years[:max_years]:
            self._table.adopt(year, self._staged / f"year={year}")
        if staged_this_run and not self._waiting_years():
            self._staged.remove()
        return pending_years[:max_years]

    def _stage(
        self, lines: DataFrame, master_data: MasterData, accounts: Accounts
    ) -> bool:
        gross_lines = (
            filter_in_scope(lines)
            .filter(accounts.is_trade())
            .select("nr", _year_partition("trdt"))
        )
        is_pending = ~F.col("year").isin(self.complete_years())
        if gross_lines.filter(is_pending).isEmpty():
            return False
        # A record's base lines can be dated in any year, so prefilter by transaction number.
        records = vat_table(
            prefilter_by_key_ranges(lines, gross_lines.filter(is_pending), "nr"),
            master_data,
            accounts,
        )
        pending_records = records.select(
            "*", _year_partition("PostingDate_Invoice")
        ).filter(is_pending)
        writer = pending_records.write.option("partitionOverwriteMode", "static")
        with use_concurrent_writers(lines.sparkSession):
            writer.parquet(str(self._staged), mode="overwrite", partitionBy="year")
        (self._staged / _STAGED_MARKER).touch()
        return True

    def _waiting_years(self) -> list[str]:
        entries = (
            self._staged.entries() if (self._staged / _STAGED_MARKER).exists() else ()
        )
        staged_years = {
            entry.name.removeprefix("year=") for entry in entries if entry.is_folder
        }
        return sorted(staged_years - set(self.complete_years()))

    def read(self) -> DataFrame:
        """Read all complete year partitions."""
        return self._table.read().drop("year")


def summarize_years(df: DataFrame) -> DataFrame:
    """Compute counts and checksums per financial year for comparing two copies of a VAT table."""
    return df.groupBy("FinancialYear").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("DocumentID").alias("document_count"),
        F.count_if(F.col("BuyVendor_SellCustomer_Code") == UNRESOLVED).alias(
            "error_count"
        ),
        total("VAT_BaseAmount_LocalCurrency").alias("base_checksum"),
        total("VAT_Amount_LocalCurrency").alias("vat_checksum"),
    )


def _year_partition(date_column: str) -> Column:
    return F.expr(f"coalesce(string(year({date_column})), 'undated') AS year")


def backfill_query(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one year to a scratch path, resume in a new run, and summarize the result."""
    path = new_scratch_path(spark, "backfill")
    lines = read_lines(spark, folder)
    master_data = read_master_data(spark, folder)
    YearlyVatTable(spark, path).backfill(lines, master_data, max_years=1)
    resumed_table = YearlyVatTable(spark, path)
    resumed_table.backfill(lines, master_data)
    return summarize_years(resumed_table.read())
