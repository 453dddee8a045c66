"""Statistical tests and audit sampling for booked amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import TOTAL, total
from vatloom.functions.dates import month_start
from vatloom.operators.joins import lookup_join
from vatloom.operators.ordered import OrderedRows, exact_medians
from vatloom.plans.parties import get_company_row
from vatloom.sources.tables import read_header, read_lines

_DIGITS = range(1, 10)


def find_fx_rate_outliers(
    lines: DataFrame,
    header: DataFrame,
    tolerance: float = 0.1,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return foreign-currency gross lines whose exchange rate is an outlier.

    `tolerance` is the maximum allowed relative deviation from the currency's monthly median rate.
    """
    group_keys = ["curcode", "month_start"]
    fx_lines = (
        lines.filter(
            accounts.is_trade() & (F.col("curcode") != get_company_row(header).curcode)
        )
        .filter("trdt IS NOT NULL AND amnt != 0 AND curamnt != 0")
        .select(
            "*", month_start(), F.expr("abs(double(curamnt) / double(amnt)) AS rate")
        )
    )
    medians = exact_medians(fx_lines, group_keys, "rate").withColumnRenamed(
        "median", "median_rate"
    )
    return (
        lookup_join(fx_lines, medians, group_keys, "inner")
        .filter(F.expr("abs(rate - median_rate)") > F.col("median_rate") * tolerance)
        .select(
            "nr", "transnr", "trdt", "curcode", "amnt", "curamnt", "rate", "median_rate"
        )
    )


def analyze_first_digits(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compare each user's leading-digit counts with Benford's law using a chi-square statistic."""
    expected = {digit: f"all_lines * log10(1 + 1 / {digit})" for digit in _DIGITS}
    chi_square = " + ".join(
        f"pow(n{d} - {expected[d]}, 2) / ({expected[d]})" for d in _DIGITS
    )
    stack_args = ", ".join(f"{d}, n{d}, {expected[d]}" for d in _DIGITS)
    return (
        lines.filter(accounts.is_base() & F.expr("amnt != 0"))
        .selectExpr(
            "sourceid", "int(left(string(bigint(abs(amnt) * 100)), 1)) AS digit"
        )
        .groupBy("sourceid")
        .agg(
            F.count("*").alias("all_lines"),
            *(F.expr(f"count_if(digit = {d}) AS n{d}") for d in _DIGITS),
        )
        .selectExpr(
            "sourceid",
            f"stack({len(_DIGITS)}, {stack_args}) AS (digit, line_count, expected_count)",
            f"{chi_square} AS chi_square",
        )
    )


def monetary_unit_sample(lines: DataFrame, points: int = 200) -> DataFrame:
    """Return a deterministic monetary unit sample of transactions, weighted by absolute VAT.

    Transactions are ordered by number, and each covers a range of the cumulative VAT total. A
    transaction is selected if its range contains a sampling point. The points are evenly spaced,
    starting at half the sampling interval.
    """
    weights = OrderedRows.of(
        lines.filter("vatamnt != 0")
        .groupBy("nr")
        .agg(total(F.abs("vatamnt")).alias("vat_weight")),
        ["nr"],
    )

    def count_points_up_to(position: str) -> str:
        return f"({2 * points:d} * ({position}) + whole) DIV (2 * whole)"

    hits_expr = f"{count_points_up_to('reached')} - {count_points_up_to('reached - vat_weight')}"
    return (
        weights.running_sums(reached=F.col("vat_weight"))
        .rows.withColumn("whole", weights.rows.agg(total("vat_weight")).scalar())
        .selectExpr(
            "nr",
            "vat_weight",
            f"CAST(reached AS {TOTAL}) AS cumulative_weight",
            f"int({hits_expr}) AS hits",
        )
        .filter("hits > 0")
    )


def fx_rate_outliers_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find bookings whose exchange rate is more than 10 percent off the monthly median."""
    return find_fx_rate_outliers(
        read_lines(spark, folder), read_header(spark, folder), accounts=accounts
    )


def first_digits_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Compare each user's leading digits with Benford's law to detect fabricated amounts."""
    return analyze_first_digits(read_lines(spark, folder), accounts)


def monetary_unit_sample_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic, VAT-weighted audit sample using 200 sampling points."""
    return monetary_unit_sample(read_lines(spark, folder))
