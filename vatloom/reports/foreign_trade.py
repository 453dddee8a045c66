"""Cross-border trade and foreign currency reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import net_debit, safe_divide, total
from vatloom.functions.dates import month_start, posting_year, quarter_start
from vatloom.functions.journals import is_zero_rated_sale
from vatloom.functions.text import clean_code
from vatloom.operators.joins import lookup_join
from vatloom.plans.line_classes import base_lines
from vatloom.plans.parties import (
    UNRESOLVED,
    deduplicate_parties,
    ship_fields,
    get_company_row,
)
from vatloom.plans.signs import foreign_vat_in_cents
from vatloom.reports.vat_returns import base_and_vat_totals
from vatloom.sources.tables import read_header, read_lines, read_parties

_ROUTE = ("Ship_From_Country", "Ship_to_Country")


def cross_border_sales(
    lines: DataFrame,
    parties: DataFrame,
    header: DataFrame,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Sum zero-rated sales to customers billed abroad by quarter, country and buyer VAT number."""
    is_foreign = F.col("custbillingcountry") != F.lit(
        get_company_row(header).maintaxregistrationcountry
    )
    foreign_customers = (
        deduplicate_parties(
            parties, "custsuptp", "custbillingcountry", "custtaxregident"
        )
        .filter(F.expr("custsuptp = 'C'") & is_foreign)
        .select(
            "custsupid",
            F.col("custbillingcountry").alias("country"),
            clean_code("custtaxregident").alias("vat_number"),
        )
    )
    sales = lines.filter(is_zero_rated_sale() & accounts.is_base())
    return (
        lookup_join(sales, foreign_customers, "custsupid", "inner")
        .groupBy(quarter_start(), "country", "vat_number")
        .agg(
            F.count_distinct("custsupid").alias("party_count"),
            F.count_distinct("nr").alias("transaction_count"),
            total(-net_debit()).alias("sales_total"),
        )
    )


def trade_flows(
    lines: DataFrame,
    parties: DataFrame,
    header: DataFrame,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Sum base and VAT by year, journal type, ship-from and ship-to country, and VAT code.

    Routes are deduplicated to the first per party in alphabetical order, nulls last, to avoid
    double counting. Lines are pre-aggregated per party before the join to routes.
    """
    sort_key = F.struct(
        *(field for name in _ROUTE for field in (F.isnull(name), F.col(name)))
    )
    routes = (
        ship_fields(parties, header)
        .groupBy("custsupid")
        .agg(F.min(sort_key).alias("route"))
    )
    party_totals = (
        base_lines(lines, accounts)
        .groupBy("custsupid", posting_year(), "jrntp", "vatid")
        .agg(F.count("*").alias("line_count"), *base_and_vat_totals())
    )
    country_cols = {
        name: F.expr(f"nvl2(route, route.{name}, '{UNRESOLVED}')") for name in _ROUTE
    }
    return (
        lookup_join(party_totals, routes, "custsupid")
        .withColumns(country_cols)
        .groupBy("posting_year", "jrntp", *_ROUTE, "vatid")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("base_total").alias("base_total"),
            total("vat_total").alias("vat_total"),
        )
    )


def foreign_currency_totals(
    lines: DataFrame, header: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Sum monthly base and VAT in local and document currency, with the average exchange rate."""
    has_rate = F.expr("saldo != 0 AND saldo_fx != 0")
    return (
        base_lines(lines, accounts)
        .filter(F.col("curcode") != get_company_row(header).curcode)
        .groupBy(month_start(), "jrntp", "curcode")
        .agg(
            F.count("*").alias("line_count"),
            total("saldo").alias("base_local"),
            total("saldo_vat").alias("vat_local"),
            total("saldo_fx").alias("base_foreign"),
            total(foreign_vat_in_cents()).alias("vat_foreign"),
            safe_divide(
                F.sum(F.when(has_rate, F.abs("saldo_fx"))),
                F.sum(F.when(has_rate, F.abs("saldo"))),
            ).alias("average_rate"),
        )
    )


def cross_border_sales_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report zero-rated foreign sales per quarter and buyer, as required by the tax authority."""
    return cross_border_sales(
        read_lines(spark, folder),
        read_parties(spark, folder),
        read_header(spark, folder),
        accounts,
    )


def trade_flows_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report base and VAT per country pair to identify VAT charged on cross-border trade."""
    return trade_flows(
        read_lines(spark, folder),
        read_parties(spark, folder),
        read_header(spark, folder),
        accounts,
    )


def foreign_currency_totals_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report monthly base and VAT in local and foreign currency, with the average exchange rate."""
    return foreign_currency_totals(
        read_lines(spark, folder), read_header(spark, folder), accounts
    )
