"""Streaming VAT tables: the monthly return and the full VAT table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import total
from vatloom.functions.dates import month_start
from vatloom.functions.journals import (
    is_coded_memo,
    is_invoice,
    is_invoice_or_memo,
    is_memo,
)
from vatloom.plans.signs import with_signed_amounts
from vatloom.plans.vat_table import (
    BY_TRANSACTION_SCHEMA,
    MasterData,
    merge_transactions,
    vat_table_by_transaction,
)
from vatloom.sources.schemas import DATE, LINES, LONG, MONEY_TOTAL, TEXT, build_schema
from vatloom.sources.scratch import materialize
from vatloom.sources.stored import VersionedTable, empty_table
from vatloom.streaming.base import StreamingTable, for_each_batch
from vatloom.streaming.history import History


class MonthlyVatReturn(StreamingTable):
    """Running base and VAT totals by month, journal type and VAT code.

    Each micro-batch is aggregated into subtotals, with memos also grouped by transaction number.
    Purchases and sales are added to the totals immediately. A memo's subtotals are deferred until
    one of its lines has a VAT code.
    """

    SCHEMA = build_schema(
        month_start=DATE,
        jrntp=TEXT,
        vatid=TEXT,
        line_count=LONG,
        base_total=MONEY_TOTAL,
        vat_total=MONEY_TOTAL,
    )

    def __init__(
        self, spark: SparkSession, path: str, accounts: Accounts = DEFAULT_ACCOUNTS
    ):
        super().__init__(spark, path)
        self._accounts = accounts
        self._subtotals = History(
            spark, f"{path}/subtotals", build_schema(*self.SCHEMA, nr=LONG)
        )
        self._totals = VersionedTable(spark, f"{path}/totals", self.SCHEMA)

    def read(self) -> DataFrame:
        return self._totals.read_latest()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._add)

    def _add(self, lines_df: DataFrame, batch_id: int) -> None:
        new_subtotals_df = self._subtotals.write(batch_id, self._subtotal(lines_df))
        ready_df = new_subtotals_df.filter(is_invoice()).unionByName(
            self._memos_due(new_subtotals_df, batch_id)
        )
        totals_df = (
            ready_df.select(*self.SCHEMA.names)
            .unionByName(
                self._totals.read([batch_id - 1] if batch_id else []).drop("version")
            )
            .filter("line_count > 0")
            .groupBy("month_start", "jrntp", "vatid")
            .agg(
                F.sum("line_count").alias("line_count"),
                total("base_total").alias("base_total"),
                total("vat_total").alias("vat_total"),
            )
        )
        self._totals.write_part(batch_id, totals_df)

    def _subtotal(self, lines_df: DataFrame) -> DataFrame:
        """Aggregate lines by month, journal type, VAT code and, for memos, transaction number.

        A VAT-coded memo line on a non-base account does not affect the counts or amounts, but still
        produces a row that records its VAT code.
        """
        is_base_account = self._accounts.is_base()
        relevant_df = lines_df.filter(
            (is_invoice_or_memo() & is_base_account) | is_coded_memo()
        )
        return (
            with_signed_amounts(relevant_df, self._accounts)
            .groupBy(
                F.when(is_memo(), F.col("nr")).alias("nr"),
                month_start(),
                "jrntp",
                "vatid",
            )
            .agg(
                F.count_if(is_base_account).alias("line_count"),
                total(F.when(is_base_account, F.col("saldo"))).alias("base_total"),
                total(F.when(is_base_account, F.col("saldo_vat"))).alias("vat_total"),
            )
        )

    def _memos_due(self, new_subtotals_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the memo subtotals to add to the totals in this batch.

        A subtotal is added in its own batch or in the batch containing the memo's first VAT code,
        whichever is later.
        """
        memo_subtotals_df = self._subtotals.before(
            batch_id, new_subtotals_df
        ).unionByName(new_subtotals_df.filter(is_memo()))
        # Each window partition has one row per month, VAT code and batch, regardless of memo size.
        first_coded_batch = F.expr("min(nvl2(vatid, version, NULL))").over(
            Window.partitionBy("nr")
        )
        return (
            memo_subtotals_df.withColumn("first_coded", first_coded_batch)
            .filter(
                f"first_coded IS NOT NULL AND greatest(version, first_coded) = {batch_id}"
            )
            .drop("first_coded")
        )


class LiveVatTable(StreamingTable):
    """The 42-column VAT table, updated incrementally. Assumes static master data.

    A new line can change or remove any record of its transaction, so input lines are stored and
    each micro-batch recomputes the records of the affected transactions only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        master_data: MasterData,
        accounts: Accounts = DEFAULT_ACCOUNTS,
    ):
        super().__init__(spark, path)
        self._master = master_data
        self._accounts = accounts
        self._lines = History(spark, f"{path}/lines", LINES.schema)
        self._revised = History(spark, f"{path}/revised", build_schema(nr=LONG))
        self._records = History(
            spark,
            f"{path}/records",
            BY_TRANSACTION_SCHEMA,
            replacing=True,
            revised=self._revised,
        )

    def read(self) -> DataFrame:
        return merge_transactions(self._records.read())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream_df.filter(is_invoice_or_memo()), self._rebuild_touched
        )

    def _rebuild_touched(self, lines_df: DataFrame, batch_id: int) -> None:
        # Memo totals need a separate scan. Cluster the memo lines so it can skip the other lines.
        affected_lines_df = self._lines.write(
            batch_id, lines_df.sortWithinPartitions(is_invoice(), "nr")
        )
        prior_lines_df = empty_table(self._spark, LINES.schema)
        if batch_id > 0:
            prior_lines_df = materialize(
                self._lines.before(batch_id, affected_lines_df)
            )
            affected_lines_df = affected_lines_df.unionByName(prior_lines_df)
        # Lines are append-only, so a transaction that had records still has at least one.
        records_df = vat_table_by_transaction(
            affected_lines_df.drop("version"), self._master, self._accounts
        )
        if batch_id == 0 or self._revised.has(batch_id - 1):
            self._revised.write(batch_id, prior_lines_df.select("nr").distinct())
            self._records.write(batch_id, records_df, split_by="may_repeat")
        else:
            # Tables created without `revised` have no subdirectories either; preserve that layout.
            self._records.write(batch_id, records_df)
