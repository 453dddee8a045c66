"""Detect missing or duplicate lines using declared totals and transaction numbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.amounts import (
    TOTAL,
    credit,
    debit,
    subtract_amounts,
    debit_credit_sums,
)
from vatloom.functions.keys import fingerprint
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows
from vatloom.sources.schemas import LINES
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_declared_totals, read_deliveries, read_lines


def debit_credit_totals(lines: DataFrame) -> DataFrame:
    """Return one row of credit and debit line counts and totals (null if there are no amounts)."""
    return lines.agg(
        F.expr("count_if(amnttp = 'C') AS credit_lines"),
        F.sum(credit()).alias("credit_total"),
        F.expr("count_if(amnttp = 'D') AS debit_lines"),
        F.sum(debit()).alias("debit_total"),
    )


def reconcile_totals(lines: DataFrame, declared_totals: DataFrame) -> DataFrame:
    """Compare the ledger's credit and debit totals with those declared in the audit file."""
    actual_totals = debit_credit_totals(lines).selectExpr(
        """stack(2, 'C', credit_lines, credit_total, 'D', debit_lines, debit_total)
           AS (amnttp, line_count, line_total)"""
    )
    expected_totals = declared_totals.selectExpr(
        "stack(2, 'C', totalcredit, 'D', totaldebit) AS (amnttp, declared_total)"
    )
    return (
        actual_totals.unionByName(expected_totals, allowMissingColumns=True)
        .groupBy("amnttp")
        .agg(
            F.max("line_count").alias("line_count"),
            F.max("line_total").alias("line_total"),
            F.sum("declared_total").alias("declared_total"),
        )
        .withColumn("difference", subtract_amounts("line_total", "declared_total"))
        .selectExpr("*", "difference <=> 0 AS agrees")
    )


def reconcile_exports(lines: DataFrame, declared_totals: DataFrame) -> DataFrame:
    """Compare each export's declared totals with the lines in its transaction number range.

    Range totals are the running totals just after the range end minus those just before its start.
    This avoids a range join, regardless of range size or overlap.
    """
    # For equal numbers, the sort order is range start (-1), lines (0), range end (1).
    transaction_totals = (
        lines.groupBy("nr")
        .agg(F.count("*").alias("line_count"), *debit_credit_sums())
        .withColumn("edge", F.lit(0))
    )
    bounds = declared_totals.selectExpr(
        "*", "stack(2, firstnr, -1, lastnr, 1) AS (nr, edge)"
    )
    measures = ("line_count", "debit_total", "credit_total")
    running_totals = OrderedRows.of(
        transaction_totals.unionByName(bounds, allowMissingColumns=True),
        ["nr", "edge", "exportid"],
    ).running_sums(**{name: F.zeroifnull(name) for name in measures})
    range_totals = {
        name: F.expr(f"sum(if(firstnr > lastnr, 0, if(edge > 0, {name}, -{name})))")
        for name in measures
    }
    return (
        running_totals.rows.filter("edge != 0")
        .groupBy("exportid", "linescount", "totaldebit", "totalcredit")
        .agg(
            range_totals["line_count"].alias("line_count"),
            range_totals["debit_total"].cast(TOTAL).alias("debit_total"),
            range_totals["credit_total"].cast(TOTAL).alias("credit_total"),
        )
        .select(
            "exportid",
            *measures,
            F.expr("line_count - linescount AS line_difference"),
            subtract_amounts("debit_total", "totaldebit").alias("debit_difference"),
            subtract_amounts("credit_total", "totalcredit").alias("credit_difference"),
        )
        .selectExpr(
            "*",
            "line_difference = 0 AND debit_difference = 0 AND credit_difference = 0 AS agrees",
        )
    )


def find_unbalanced_transactions(lines: DataFrame) -> DataFrame:
    """Return transactions that are unbalanced or have a null amount or invalid debit/credit flag.

    `repeated_lines` counts duplicate lines, which may explain the imbalance. It requires a full-row
    comparison, so it is computed only for the invalid transactions.
    """
    is_unusable = F.expr("amnt IS NULL OR amnttp IS NULL OR amnttp NOT IN ('C', 'D')")
    invalid_txns = materialize(
        lines.groupBy("nr")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_unusable).alias("unusable_lines"),
            *debit_credit_sums(),
        )
        .filter("debit_total != credit_total OR unusable_lines > 0")
    )
    hashes = lines.select("nr", fingerprint(LINES.columns))
    distinct_hashes = lookup_join(
        hashes, invalid_txns.select("nr"), "nr", "left_semi"
    ).distinct()
    return invalid_txns.join(distinct_hashes.groupBy("nr").count(), "nr").select(
        "nr",
        "line_count",
        "unusable_lines",
        F.expr("line_count - count AS repeated_lines"),
        "debit_total",
        "credit_total",
        subtract_amounts("debit_total", "credit_total").alias("difference"),
    )


def find_number_gaps(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return gaps in the transaction numbering, each with a count of numbers delivered later."""
    transaction_numbers = (
        lines.selectExpr("nr", "nr AS booked")
        .unionByName(deliveries.select("nr"), allowMissingColumns=True)
        .groupBy("nr")
        .agg(F.max("booked").alias("booked"))
    )
    # Numbers delivered within a gap have the same `last_booked` as the booked number that ends it.
    return (
        OrderedRows.of(transaction_numbers, ["nr"])
        .greatest_before(last_booked=F.col("booked"))
        .rows.filter(
            "last_booked IS NOT NULL AND (booked IS NULL OR booked > last_booked + 1)"
        )
        .groupBy(F.expr("last_booked + 1 AS gap_start"))
        .agg(
            F.expr("max(booked) - 1 AS gap_end"),
            F.expr("count_if(booked IS NULL) AS delivered_count"),
        )
        .filter("gap_end IS NOT NULL")
        .selectExpr(
            "gap_start",
            "gap_end",
            "gap_end - gap_start + 1 AS missing_count",
            "delivered_count",
        )
    )


def debit_credit_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the credit and debit totals of the whole ledger."""
    return debit_credit_totals(read_lines(spark, folder))


def reconcile_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the ledger totals match those declared in the audit file."""
    return reconcile_totals(
        read_lines(spark, folder), read_declared_totals(spark, folder)
    )


def reconcile_exports_query(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each export's declared totals to detect missing, duplicate or corrupt lines."""
    return reconcile_exports(
        read_lines(spark, folder), read_declared_totals(spark, folder)
    )


def unbalanced_transactions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find transactions with unequal debits and credits or with unusable lines."""
    return find_unbalanced_transactions(read_lines(spark, folder))


def number_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find transaction number gaps and count the numbers backfilled by later deliveries."""
    return find_number_gaps(read_lines(spark, folder), read_deliveries(spark, folder))
