"""Streaming ledger tables: control totals, deduplicated lines and latest transaction versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from vatloom.functions.amounts import subtract_amounts, debit_credit_sums, total
from vatloom.functions.dates import month_start
from vatloom.sources.schemas import DATE, LINES, LONG, MONEY_TOTAL, TEXT, build_schema
from vatloom.sources.stored import VersionedTable
from vatloom.streaming.base import StreamingTable, for_each_batch
from vatloom.streaming.history import History


class ControlTotals(StreamingTable):
    """Running debit and credit totals per journal and month.

    During ingestion, a persistent non-zero `difference` indicates where lines are missing.
    """

    SCHEMA = build_schema(
        jrnid=TEXT,
        month_start=DATE,
        line_count=LONG,
        debit_total=MONEY_TOTAL,
        credit_total=MONEY_TOTAL,
        difference=MONEY_TOTAL,
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = VersionedTable(spark, f"{path}/totals", self.SCHEMA)

    def read(self) -> DataFrame:
        return self._totals.read_latest()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.groupBy("jrnid", month_start())
            .agg(F.count("*").alias("line_count"), *debit_credit_sums())
            .withColumn("difference", subtract_amounts("debit_total", "credit_total"))
            .writeStream.outputMode("complete")
            .foreachBatch(
                lambda totals_df, batch_id: self._totals.write_part(batch_id, totals_df)
            )
        )


class DistinctLines(StreamingTable):
    """Deduplicates ledger lines, regardless of how late a duplicate arrives.

    Unbounded streaming state would outgrow the table itself, so each batch is instead deduplicated
    on all columns against the stored lines for the same transactions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._lines = History(spark, f"{path}/lines", LINES.schema)

    def read(self) -> DataFrame:
        return self._lines.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._append_new)

    def _append_new(self, lines_df: DataFrame, batch_id: int) -> None:
        new_lines_df = (
            self._lines.before(batch_id, lines_df)
            .unionByName(lines_df.withColumn("version", F.lit(batch_id)))
            .groupBy(*LINES.columns)
            .agg(F.min("version").alias("first_seen"))
            .filter(F.col("first_seen") == batch_id)
        )
        self._lines.write(batch_id, new_lines_df.sortWithinPartitions("nr"))


class LatestTransactions(StreamingTable):
    """Tracks the version count and the latest version's totals for each delivered transaction.

    A version may span multiple batches, and versions may arrive out of order.
    """

    _STORED = build_schema(
        nr=LONG,
        workdate=DATE,
        workdates=ArrayType(DATE),
        line_count=LONG,
        debit_total=MONEY_TOTAL,
        credit_total=MONEY_TOTAL,
        vat_amount=MONEY_TOTAL,
    )
    _AMOUNTS = ("debit_total", "credit_total", "vat_amount")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = History(
            spark, f"{path}/transactions", self._STORED, replacing=True
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "nr",
            "workdate",
            "bigint(size(workdates)) AS version_count",
            "line_count",
            *self._AMOUNTS,
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._merge)

    def _merge(self, deliveries_df: DataFrame, batch_id: int) -> None:
        incoming_df = deliveries_df.groupBy("nr", "workdate").agg(
            F.array("workdate").alias("workdates"),
            F.count("*").alias("line_count"),
            *debit_credit_sums(),
            total("vatamnt").alias("vat_amount"),
        )
        existing_df = self._table.before(batch_id, deliveries_df).drop("version")
        # Each transaction has at most one row per work date here, plus its existing row.
        is_latest = F.col("workdate") == F.max("workdate").over(
            Window.partitionBy("nr")
        )
        merged_df = (
            incoming_df.unionByName(existing_df)
            .withColumn("newest", is_latest)
            .groupBy("nr")
            .agg(
                F.max("workdate").alias("workdate"),
                F.expr("array_distinct(flatten(collect_list(workdates))) AS workdates"),
                F.expr("sum(if(newest, line_count, 0)) AS line_count"),
                *(
                    total(F.expr(f"if(newest, {name}, 0)")).alias(name)
                    for name in self._AMOUNTS
                ),
            )
        )
        self._table.write(batch_id, merged_df.sortWithinPartitions("nr"))
