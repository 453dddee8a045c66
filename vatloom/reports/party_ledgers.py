"""Customer and supplier reports: turnover, statements and open items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import (
    TOTAL,
    invoiced_amount,
    net_debit,
    safe_divide,
    total,
)
from vatloom.functions.dates import posting_year
from vatloom.functions.journals import is_invoice
from vatloom.operators.ordered import OrderedRows
from vatloom.plans.parties import deduplicate_parties
from vatloom.sources.tables import read_lines, read_parties

DEFAULT_REPORTING_DATE = date(2024, 12, 31)

_AGE_BAND = """CASE WHEN age_days <= 30 THEN '0-30'
                    WHEN age_days <= 90 THEN '31-90'
                    WHEN age_days <= 365 THEN '91-365'
                    ELSE 'over 365' END"""


def top_parties(
    lines: DataFrame,
    parties: DataFrame,
    top_n: int = 20,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Return each year's top N customers and suppliers by gross turnover, with turnover share."""
    group_cols = ["posting_year", "jrntp"]
    invoices = (
        _party_lines(lines, accounts)
        .filter(is_invoice() & F.isnotnull("trdt"))
        .select("*", posting_year())
    )
    total_turnover = invoices.groupBy(*group_cols).agg(
        total(invoiced_amount()).alias("overall")
    )
    # Spark pushes the limit on `place` down to each task, ahead of this window's shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("turnover"), "custsupid"
    )
    return (
        invoices.groupBy(*group_cols, "custsupid")
        .agg(
            F.count_distinct("nr").alias("transaction_count"),
            total(invoiced_amount()).alias("turnover"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(total_turnover, group_cols)
        .join(deduplicate_parties(parties, "custsupname"), "custsupid", "left")
        .select(
            *group_cols,
            "place",
            "custsupid",
            "custsupname",
            "transaction_count",
            "turnover",
            safe_divide(F.col("turnover"), F.col("overall")).alias("turnover_share"),
        )
    )


def party_entries(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Compute trade account `movement` per party, date and transaction. Debits are positive."""
    return (
        _party_lines(lines, accounts)
        .groupBy("custsupid", "trdt", "nr")
        .agg(
            F.min("docref").alias("docref"),
            F.min("jrntp").alias("jrntp"),
            total(net_debit()).alias("movement"),
        )
    )


def party_statements(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Number each party's transactions by date, nulls last, and add a running balance."""
    entries = party_entries(lines, accounts)
    ordered = OrderedRows.of(
        entries, [F.asc_nulls_last("trdt"), "nr"], group=["custsupid"]
    )
    return ordered.running_sums(
        entry_no=F.lit(1), balance=F.col("movement")
    ).rows.select(
        "custsupid",
        "entry_no",
        "trdt",
        "nr",
        "docref",
        "movement",
        F.col("balance").cast(TOTAL),
    )


def open_items(
    lines: DataFrame, reporting_date: date, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return outstanding invoices and their age as of the reporting date."""
    return (
        _party_lines(lines, accounts)
        .filter(F.col("trdt") <= reporting_date)
        .groupBy("custsupid", "invref")
        .agg(
            total(net_debit()).alias("open_amount"),
            F.min("trdt").alias("opened_on"),
            F.count_distinct("nr").alias("transaction_count"),
        )
        .filter("open_amount != 0")
        .withColumn("age_days", F.datediff(F.lit(reporting_date), "opened_on"))
        .selectExpr(
            "custsupid",
            "invref",
            "open_amount",
            "opened_on",
            "age_days",
            f"{_AGE_BAND} AS age_band",
            "transaction_count",
        )
    )


def _party_lines(lines: DataFrame, accounts: Accounts) -> DataFrame:
    return lines.filter(accounts.is_trade() & F.isnotnull("custsupid"))


def top_parties_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Report each year's top 20 customers and suppliers by turnover."""
    return top_parties(
        read_lines(spark, folder), read_parties(spark, folder), accounts=accounts
    )


def party_statements_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Build a statement with a running balance for every customer and supplier."""
    return party_statements(read_lines(spark, folder), accounts)


def open_items_query(
    spark: SparkSession,
    folder: str,
    reporting_date: date = DEFAULT_REPORTING_DATE,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Report outstanding invoices by age, for use in debt collection."""
    return open_items(read_lines(spark, folder), reporting_date, accounts)
