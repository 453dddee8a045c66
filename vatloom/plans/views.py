"""Temporary views over an audit file, for ad-hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import TOTAL
from vatloom.plans.line_classes import base_lines, gross_lines, vat_lines
from vatloom.plans.signs import signed_lines
from vatloom.plans.vat_table import MasterData, vat_table
from vatloom.sources.tables import (
    read_chart,
    read_header,
    read_lines,
    read_parties,
    read_vat_codes,
)

# Maps each view to its id column and its amount column, if any.
_VIEW_SUMMARY_COLUMNS = {
    "cus": ("custsupid", None),
    "vatc": ("vatid", None),
    "gl": ("accid", None),
    "head": ("custsupid", None),
    "main": ("nr", "saldo"),
    "xg": ("nr", "saldo"),
    "xa": ("nr", "saldo"),
    "xv": ("nr", "saldo"),
    "vat_table": ("OrderID", "VAT_BaseAmount_LocalCurrency"),
}


def create_views(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> None:
    """Create or replace nine temporary views over a data folder.

    `cus`, `vatc` and `gl` are the parties, VAT codes and accounts. `head` is the header joined to
    the parties on company name. `main` is the signed in-scope lines, and `xg`, `xa` and
    `xv` are its gross, base and VAT lines. `vat_table` is the final table.
    """
    lines = read_lines(spark, folder)
    parties = read_parties(spark, folder)
    vat_codes = read_vat_codes(spark, folder)
    header = read_header(spark, folder)
    delivery_addresses = parties.select(
        "custsupid", "custsupname", parties.colRegex("`custtrans.*`")
    )
    views = {
        "cus": parties,
        "vatc": vat_codes,
        "gl": read_chart(spark, folder),
        "head": header.join(
            delivery_addresses, F.expr("maincompanyname = custsupname")
        ),
        "main": signed_lines(lines, accounts),
        "xg": gross_lines(lines, accounts),
        "xa": base_lines(lines, accounts),
        "xv": vat_lines(lines, accounts),
        "vat_table": vat_table(
            lines, MasterData.prepare(parties, vat_codes, header), accounts
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def view_summaries_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the row count, distinct id count and total amount of each ad-hoc SQL view."""
    create_views(spark, folder, accounts)
    summary_queries = (
        f"""SELECT '{view}' AS view_name, count(*) AS row_count, count(DISTINCT {key}) AS id_count,
                   CAST({f"nvl(sum({amount}), 0)" if amount else "NULL"} AS {TOTAL}) AS amount_total
            FROM {view}"""
        for view, (key, amount) in _VIEW_SUMMARY_COLUMNS.items()
    )
    return spark.sql(" UNION ALL ".join(summary_queries))
