"""Yearly reports per account. Lines are aggregated before joining the chart of accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import (
    subtract_amounts,
    net_debit,
    total_or_zero,
    safe_divide,
    debit_credit_sums,
    total,
)
from vatloom.functions.dates import posting_year
from vatloom.operators.graphs import ancestors
from vatloom.operators.joins import lookup_join
from vatloom.sources.tables import read_chart, read_lines


def trial_balance(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Compute debits, credits, and opening and closing balances per account and year.

    Undated lines are grouped into a separate row with null balances and are excluded from the
    running balance.
    """
    cumulative_window = Window.partitionBy("accid").orderBy("posting_year")
    running_balance = total_or_zero(F.sum("movement").over(cumulative_window))
    return (
        _yearly_totals(lines)
        .selectExpr(
            "*",
            "if(posting_year IS NULL, NULL, debit_total - credit_total) AS movement",
        )
        .withColumn(
            "closing_balance", F.when(F.isnotnull("posting_year"), running_balance)
        )
        .join(chart, "accid", "left")
        .select(
            "accid",
            "posting_year",
            "accdesc",
            "acctp",
            "line_count",
            "debit_total",
            "credit_total",
            subtract_amounts("closing_balance", "movement").alias("opening_balance"),
            "closing_balance",
        )
    )


def account_rollup(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Sum yearly debits and credits for each account in the chart, including its descendants."""
    edges = lookup_join(
        chart.selectExpr("accid AS node", "parentaccid AS parent"),
        chart.selectExpr("accid AS parent"),
        "parent",
        "left_semi",
    )
    # An account in a cycle is its own ancestor. Filter out those pairs to avoid double counting.
    ancestors_with_self = (
        ancestors(edges)
        .filter("node != ancestor")
        .unionByName(chart.selectExpr("accid AS node", "accid AS ancestor"))
    )
    return (
        _yearly_totals(lines)
        .withColumnRenamed("accid", "node")
        .join(ancestors_with_self, "node")
        .join(chart, F.expr("ancestor = accid"))
        .groupBy("accid", "posting_year", "accdesc")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("account_count"),
            total("debit_total").alias("debit_total"),
            total("credit_total").alias("credit_total"),
        )
        .withColumn("balance", subtract_amounts("debit_total", "credit_total"))
    )


def cost_by_account(
    lines: DataFrame, chart: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Sum purchase costs per account and year, pivoted by quarter, with year-over-year growth."""
    quarterly_costs = {
        f"q{quarter}": total(F.when(F.expr(f"quarter(trdt) = {quarter}"), net_debit()))
        for quarter in (1, 2, 3, 4)
    }
    previous_year_window = (
        Window.partitionBy("accid").orderBy("posting_year").rangeBetween(-1, -1)
    )
    return (
        lines.filter(F.expr("jrntp = 'P' AND trdt IS NOT NULL") & accounts.is_base())
        .groupBy("accid", posting_year())
        .agg(
            *(cost.alias(name) for name, cost in quarterly_costs.items()),
            total(net_debit()).alias("year_total"),
        )
        .withColumn("previous_total", F.max("year_total").over(previous_year_window))
        .join(chart, "accid", "left")
        .select(
            "accid",
            "posting_year",
            "accdesc",
            *quarterly_costs,
            "year_total",
            "previous_total",
        )
        .withColumn(
            "growth",
            safe_divide(F.expr("year_total - previous_total"), F.abs("previous_total")),
        )
    )


def _yearly_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("accid", posting_year()).agg(
        F.count("*").alias("line_count"), *debit_credit_sums()
    )


def trial_balance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly debits, credits and balances per account."""
    return trial_balance(read_lines(spark, folder), read_chart(spark, folder))


def account_rollup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Report yearly debits and credits rolled up to every level of the chart of accounts."""
    return account_rollup(read_lines(spark, folder), read_chart(spark, folder))


def cost_by_account_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report purchase costs per account and quarter, with year-over-year growth."""
    return cost_by_account(
        read_lines(spark, folder), read_chart(spark, folder), accounts
    )
