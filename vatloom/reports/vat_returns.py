"""VAT returns, post-filing corrections and the monthly VAT position."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import (
    subtract_amounts,
    total_or_zero,
    debit_credit_sums,
    total,
)
from vatloom.functions.dates import month_start, quarter_start
from vatloom.operators.joins import lookup_join
from vatloom.plans.deliveries import latest_versions
from vatloom.plans.line_classes import base_lines
from vatloom.sources.tables import read_deliveries, read_lines, read_vat_codes

_RETURN_KEY = ("quarter_start", "jrntp", "vatid", "vatperc")


def base_and_vat_totals() -> list[Column]:
    """Return the `base_total` and `vat_total` aggregate expressions for signed base lines."""
    return [total("saldo").alias("base_total"), total("saldo_vat").alias("vat_total")]


def vat_return(
    lines: DataFrame, vat_codes: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Sum taxable base and VAT by quarter, journal type, VAT code and rate."""
    return (
        base_lines(lines, accounts)
        .select("*", quarter_start())
        .groupBy(*_RETURN_KEY)
        .agg(F.count("*").alias("line_count"), *base_and_vat_totals())
        .join(vat_codes, "vatid", "left")
        .select(*_RETURN_KEY, "vatdesc", "line_count", "base_total", "vat_total")
    )


def vat_return_corrections(
    lines: DataFrame, deliveries: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compare VAT return totals before and after applying deliveries, keeping only changed rows.

    Deliveries replace whole transactions and scope is determined per transaction, so one pass over
    the ledger is enough: "before" includes all its lines, and "after" excludes the replaced ones.
    """
    delivered_keys = deliveries.selectExpr("nr", "true AS replaced").distinct()
    filed_lines = lookup_join(
        base_lines(lines, accounts), delivered_keys, "nr"
    ).selectExpr("*", "true AS counts_before", "replaced IS NULL AS counts_after")
    corrected_lines = base_lines(latest_versions(deliveries), accounts).selectExpr(
        "*", "false AS counts_before", "true AS counts_after"
    )
    return (
        filed_lines.unionByName(corrected_lines, allowMissingColumns=True)
        .select("*", quarter_start())
        .groupBy(*_RETURN_KEY)
        .agg(
            *(
                total(F.expr(f"if(counts_{state}, {col_name}, NULL)")).alias(
                    f"{prefix}_{state}"
                )
                for prefix, col_name in (("base", "saldo"), ("vat", "saldo_vat"))
                for state in ("before", "after")
            )
        )
        .select(
            *_RETURN_KEY,
            "base_before",
            "base_after",
            subtract_amounts("base_after", "base_before").alias("base_change"),
            "vat_before",
            "vat_after",
            subtract_amounts("vat_after", "vat_before").alias("vat_change"),
        )
        .filter("base_change != 0 OR vat_change != 0")
    )


def late_postings(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Sum base and VAT posted after the document's quarter, by quarter pair and journal type."""
    return (
        base_lines(lines, accounts)
        .selectExpr(
            "*",
            "trunc(effdate, 'quarter') AS document_quarter",
            "trunc(trdt, 'quarter') AS posting_quarter",
        )
        .filter("posting_quarter > document_quarter")
        .groupBy("document_quarter", "posting_quarter", "jrntp")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("nr").alias("transaction_count"),
            *base_and_vat_totals(),
            F.max(F.datediff("trdt", "effdate")).alias("max_delay_days"),
        )
    )


def vat_position(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Compute monthly and year-to-date VAT payable per VAT account, zero-filling missing months."""
    # This unpartitioned window has one row per VAT account, so the account range bounds its size.
    global_window = Window.partitionBy()
    ytd_window = Window.partitionBy("accid", F.year("month_start")).orderBy(
        "month_start"
    )
    totals_by_month = (
        "map_from_entries(collect_list((month_start, (credit_total, debit_total))))"
    )
    return (
        lines.filter(accounts.is_vat() & F.isnotnull("trdt"))
        .groupBy("accid", month_start())
        .agg(*debit_credit_sums())
        .groupBy("accid")
        .agg(
            F.expr(f"{totals_by_month} AS booked"),
            F.min(F.min("month_start")).over(global_window).alias("first"),
            F.max(F.max("month_start")).over(global_window).alias("last"),
        )
        .selectExpr(
            "*", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month_start"
        )
        .selectExpr(
            "accid", "month_start", "try_element_at(booked, month_start) AS sides"
        )
        .select("accid", "month_start", "sides.*")
        .fillna(0, ["credit_total", "debit_total"])
        .withColumn("net_payable", subtract_amounts("credit_total", "debit_total"))
        .withColumn(
            "year_to_date", total_or_zero(F.sum("net_payable").over(ytd_window))
        )
    )


def vat_return_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report base and VAT per quarter and VAT code, as input for the VAT return."""
    return vat_return(
        read_lines(spark, folder), read_vat_codes(spark, folder), accounts
    )


def vat_return_corrections_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report how later deliveries change previously filed VAT returns."""
    return vat_return_corrections(
        read_lines(spark, folder), read_deliveries(spark, folder), accounts
    )


def late_postings_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report VAT posted after the document's quarter, which may belong in an earlier return."""
    return late_postings(read_lines(spark, folder), accounts)


def vat_position_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report VAT payable or claimable per VAT account and month, with year-to-date totals."""
    return vat_position(read_lines(spark, folder), accounts)
