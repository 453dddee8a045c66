"""Forecast monthly VAT from each account's linear trend."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.plans.line_classes import base_lines
from vatloom.sources.tables import read_lines


def vat_forecast(
    lines: DataFrame, months_ahead: int = 3, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Forecast monthly VAT per journal type and account using least-squares linear regression.

    The history spans the first to the last month across all accounts, and months without bookings
    count as 0. These months contribute nothing to the two exact sums that determine the fit, so a
    single aggregation fits every regression.
    """
    # This unpartitioned window only sees one row per journal type and ledger account.
    global_window = Window.partitionBy()
    slope = "try_divide(double(vat_times_month - vat * middle), months * (pow(months, 2) - 1) / 12)"
    return (
        base_lines(lines, accounts)
        .filter("trdt IS NOT NULL")
        .withColumn("month", F.expr("12 * year(trdt) + month(trdt) - 1"))
        .groupBy("jrntp", "accid")
        .agg(
            F.sum("saldo_vat").alias("vat"),
            F.sum(F.expr("saldo_vat * month")).alias("vat_times_month"),
            F.min(F.min("month")).over(global_window).alias("first"),
            F.max(F.max("month")).over(global_window).alias("last"),
        )
        .selectExpr(
            "*",
            "last - first + 1 AS months",
            "(first + last) * 0.5 AS middle",
            f"explode(sequence(last + 1, last + {months_ahead:d}, 1)) AS month",
        )
        .selectExpr(
            "jrntp",
            "accid",
            "make_date(month DIV 12, month % 12 + 1, 1) AS month_start",
            "months AS history_months",
            f"double(vat) / months + zeroifnull({slope}) * double(month - middle) AS forecast",
        )
    )


def vat_forecast_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Forecast the next three months' VAT per account for cash planning."""
    return vat_forecast(read_lines(spark, folder), accounts=accounts)
