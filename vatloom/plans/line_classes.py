"""The three line classes in a VAT record: gross totals, taxable bases and posted VAT."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.journals import is_invoice, is_memo
from vatloom.operators.joins import lookup_join
from vatloom.plans.scope import coded_memo_numbers, memo_scope
from vatloom.plans.signs import SIGNED_COLUMNS, signed_lines, with_signed_amounts
from vatloom.sources.tables import read_lines

# Memo trade lines that match on these columns belong to the same gross total.
_GROSS_GROUP_KEYS = (
    "nr",
    "jrntp",
    "jrnid",
    "jrndesc",
    "periodnumber",
    "sourceid",
    "trdt",
    "effdate",
    "accid",
    "custsupid",
    "vatid",
    "vatperc",
    "vatamnttp",
    "curcode",
)
_SUM_COLUMNS = ("amnt", "vatamnt", "curamnt", *SIGNED_COLUMNS)
_MAX_COLUMNS = ("transnr", "transdesc", "docref", "invref")


def invoice_gross(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Return one gross total per purchase or sales line on a trade account."""
    return with_signed_amounts(
        lines.filter(is_invoice() & accounts.is_trade()), accounts
    ).drop("amnttp")


def memo_gross(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the gross totals of the given memo lines, summing totals split over several lines."""
    return (
        with_signed_amounts(lines.filter(is_memo() & accounts.is_trade()), accounts)
        .groupBy(*by, *_GROSS_GROUP_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            *(F.max(name).alias(name) for name in _MAX_COLUMNS),
        )
    )


def gross_lines(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Return the gross totals of all transactions in VAT scope."""
    return invoice_gross(lines, accounts).unionByName(
        memo_gross(memo_scope(lines), accounts)
    )


def base_lines(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Return the signed in-scope cost and revenue lines. Each occurs once, so summing is safe."""
    return signed_lines(lines, accounts).filter(accounts.is_base())


def vat_lines(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Return the signed in-scope lines on VAT accounts."""
    return signed_lines(lines, accounts).filter(accounts.is_vat())


def classify_lines(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Add `line_class` to every line: gross, vat, base, or the reason the VAT table excludes it."""
    account_class = _account_class(accounts)
    coded_memos = coded_memo_numbers(lines).withColumn("coded", F.lit(True))
    memos = lookup_join(lines.filter(is_memo()), coded_memos, "nr").withColumn(
        "line_class",
        F.when(F.col("coded"), account_class).otherwise("memo_without_vat"),
    )
    non_memos = lines.filter("jrntp IS DISTINCT FROM 'M'").withColumn(
        "line_class", F.when(is_invoice(), account_class).otherwise("other_journal")
    )
    return non_memos.unionByName(memos.drop("coded"))


def _account_class(accounts: Accounts) -> Column:
    return (
        F.when(accounts.is_trade(), "gross")
        .when(accounts.is_vat(), "vat")
        .when(accounts.is_base(), "base")
        .otherwise("unclassified")
    )


def gross_lines_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the gross totals on debtor and creditor accounts, from which VAT records are built."""
    return gross_lines(read_lines(spark, folder), accounts)


def memo_gross_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the gross totals of memos, summing totals split over several lines."""
    return memo_gross(memo_scope(read_lines(spark, folder)), accounts)


def base_lines_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the signed cost and revenue lines, which unlike VAT records are safe to sum."""
    return base_lines(read_lines(spark, folder), accounts)


def vat_lines_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the signed lines on VAT accounts, which show where VAT was posted."""
    return vat_lines(read_lines(spark, folder), accounts)


def classify_lines_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return each line's class in the VAT table, or the reason it is excluded."""
    output_columns = ("nr", "transnr", "jrntp", "accid", "amnttp", "amnt", "line_class")
    return classify_lines(read_lines(spark, folder), accounts).select(*output_columns)
