"""VAT returns by box, and the deductible proportion of input VAT for partly exempt companies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import TOTAL, total_or_zero, scale_to_cents, total
from vatloom.functions.dates import posting_year, quarter_start
from vatloom.operators.joins import lookup_join
from vatloom.plans.line_classes import base_lines
from vatloom.sources.publish import publish_parquet
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.tables import read_lines, read_vat_rules

_REVIEW_REASON = """concat_ws(',',
    CASE WHEN returnbox IS NOT NULL THEN NULL
         WHEN vatid IS NULL THEN 'no_vat_code'
         WHEN direction IS NULL THEN 'no_rule_for_code'
         ELSE 'code_has_no_box' END,
    if(trdt IS NULL, 'no_date', NULL)) AS reason"""


@dataclass(frozen=True)
class Filing:
    """The tables published by `file_returns`."""

    returns: DataFrame
    review: DataFrame


def declared_lines(
    lines: DataFrame, rules: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Join base lines to their VAT rules and add the declared amounts `base`, `due` and `input`.

    The VAT code's direction determines the sign, so amounts with a purchase code in a sales or
    memo journal are negated. Under the reverse charge, the buyer's self-assessed VAT is both due
    and claimable as input VAT.
    """
    valid_rules = rules.filter("direction IN ('sale', 'purchase')")
    sign = "if((direction = 'sale') = (jrntp = 'P'), -1, 1)"
    is_self_assessed = "direction = 'purchase' AND kind = 'reverse_charge'"
    assessed_vat = "round(base * assessperc * 0.01, 2)"
    return (
        lookup_join(base_lines(lines, accounts), valid_rules, "vatid")
        .selectExpr("*", f"CAST({sign} * saldo AS decimal(18,2)) AS base")
        .selectExpr(
            "*", f"if({is_self_assessed}, {assessed_vat}, {sign} * saldo_vat) AS vat"
        )
        .selectExpr(
            "*",
            f"if(direction = 'sale' OR {is_self_assessed}, vat, NULL) AS due",
            "if(direction = 'purchase', vat, NULL) AS input",
        )
    )


def returns_by_box(declared: DataFrame) -> DataFrame:
    """Aggregate declared amounts by quarter and return box, and add each quarter's net payable."""
    # Window partitions are small: one row per return box.
    net_payable = F.expr("sum(nvl2(returnbox, vat_due - vat_input, NULL))")
    return (
        declared.groupBy(quarter_start(), "returnbox")
        .agg(
            F.count("*").alias("line_count"),
            total("base").alias("base_total"),
            total("due").alias("vat_due"),
            total("input").alias("vat_input"),
        )
        .withColumn(
            "quarter_payable",
            total_or_zero(net_payable.over(Window.partitionBy("quarter_start"))),
        )
    )


def file_returns(
    lines: DataFrame,
    rules: DataFrame,
    output_dir: str,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> Filing:
    """Publish `returns` (partitioned by quarter) and `review` (lines missing a box or date).

    A rerun overwrites both tables.
    """

    def publish_table(df: DataFrame, table_name: str, *partition_by: str) -> DataFrame:
        path = publish_parquet(df, output_dir, table_name, partition_by)
        return (
            lines.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
        )

    declared = declared_lines(lines, rules, accounts)
    invalid_lines = declared.filter("returnbox IS NULL OR trdt IS NULL")
    review = publish_table(
        invalid_lines.selectExpr(*lines.columns, "base", "vat", _REVIEW_REASON),
        "review",
    )
    return Filing(
        publish_table(returns_by_box(declared), "returns", "quarter_start"), review
    )


def deductible_proportion(declared: DataFrame) -> DataFrame:
    """Compute the taxable share of turnover per year and apply it to the return's input VAT."""
    is_taxable = "kind IN ('standard', 'reduced', 'zero_rated', 'reverse_charge')"
    amount_exprs = {
        "taxed_turnover": f"if(direction = 'sale' AND {is_taxable}, base, NULL)",
        "exempt_turnover": "if(direction = 'sale' AND kind = 'exempt', base, NULL)",
        "input_vat": "nvl2(returnbox, input, NULL)",
    }
    return (
        declared.groupBy(posting_year())
        .agg(
            *(total(F.expr(expr)).alias(name) for name, expr in amount_exprs.items()),
            F.expr("count_if(direction IS NULL) AS unclassified_lines"),
        )
        .withColumn(
            "turnover",
            F.expr("nullif(greatest(taxed_turnover + exempt_turnover, 0), 0)"),
        )
        .withColumn("counted", F.expr("least(greatest(taxed_turnover, 0), turnover)"))
        .select(
            "posting_year",
            "taxed_turnover",
            "exempt_turnover",
            F.expr("double(counted) / double(turnover) AS proportion"),
            "input_vat",
            scale_to_cents("input_vat", "counted", "turnover")
            .cast(TOTAL)
            .alias("deductible_vat"),
            "unclassified_lines",
        )
    )


def filed_returns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write a trial filing for a data folder to a scratch directory and return its VAT returns."""
    lines = read_lines(spark, folder)
    rules = read_vat_rules(spark, folder)
    return file_returns(lines, rules, new_scratch_path(spark, "filing")).returns


def deductible_proportion_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report the yearly share and amount of input VAT that a partly exempt company may deduct."""
    lines = read_lines(spark, folder)
    rules = read_vat_rules(spark, folder)
    return deductible_proportion(declared_lines(lines, rules, accounts))
