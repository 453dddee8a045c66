"""Approximate aggregations using mergeable sketches.

Each report scans its input once and shuffles only one sketch per group and task.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import MONEY
from vatloom.functions.dates import month_start
from vatloom.functions.journals import is_invoice
from vatloom.sources.tables import read_lines

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A KLL sketch of this size has a normalized rank error of at most about 0.03%.
_QUANTILE_PRECISION = 10_000
_PERCENTILES = (50, 90, 99)


def active_parties(lines: DataFrame) -> DataFrame:
    """Estimate distinct party and transaction counts per VAT code by month, year and overall."""
    monthly_sketches = (
        lines.filter("vatid IS NOT NULL AND trdt IS NOT NULL")
        .groupBy("vatid", month_start())
        .agg(
            F.count("*").alias("line_count"),
            # Hash the ID because the sketch ignores empty strings.
            _hll_sketch(
                F.when(F.isnotnull("custsupid"), F.xxhash64("custsupid"))
            ).alias("parties"),
            _hll_sketch(F.col("nr")).alias("transactions"),
        )
    )
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    return (
        monthly_sketches.selectExpr("*", f"explode({periods}) AS period_label")
        .groupBy("vatid", "period_label")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("parties")).alias("party_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("transactions")).alias(
                "transaction_estimate"
            ),
        )
    )


def amount_quantiles(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Estimate quantiles of absolute line amounts per journal type and cost or revenue account.

    The sketch stores integer cents, so every quantile is an amount that occurs in the data.
    """
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(cents, {percentile / 100}D) * 0.01 AS {MONEY})"
        f" AS p{percentile}"
        for percentile in _PERCENTILES
    )
    cents = F.expr("bigint(abs(amnt) * 100)")
    return (
        lines.filter(is_invoice() & accounts.is_base() & F.isnotnull("amnt"))
        .groupBy("jrntp", "accid")
        .agg(
            F.count("*").alias("line_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_PRECISION).alias("cents"),
            F.max(F.abs("amnt")).alias("max_amount"),
        )
        .selectExpr("jrntp", "accid", "line_count", *quantile_exprs, "max_amount")
    )


def _hll_sketch(column: Column) -> Column:
    return F.hll_sketch_agg(column, _DISTINCT_PRECISION)


def active_parties_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct counts of parties and transactions per VAT code."""
    return active_parties(read_lines(spark, folder))


def amount_quantiles_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report approximate line amount quantiles per account, for use as review thresholds."""
    return amount_quantiles(read_lines(spark, folder), accounts)
