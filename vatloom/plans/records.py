"""VAT records: the cross product of a transaction's gross totals, base lines and VAT accounts.

Amounts repeat across a transaction's records, so sum `base_lines` instead to avoid double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.plans.sides import combine_sides
from vatloom.sources.schemas import (
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    PERCENTAGE,
    TEXT,
    schema_cast_exprs,
    build_schema,
)
from vatloom.sources.tables import read_lines, read_vat_codes

RECORD_SCHEMA = build_schema(
    custsupid=TEXT,
    RecordID=INT,
    DocumentID=TEXT,
    OrderID=INT,
    DocumentType=TEXT,
    JournalCode=TEXT,
    JournalName=TEXT,
    VAT_TotalAmount_LocalCurrency=MONEY_TOTAL,
    VAT_GrossAmount_LocalCurrency=MONEY_TOTAL,
    VAT_BaseAmount_LocalCurrency=MONEY_TOTAL,
    VAT_Amount_LocalCurrency=MONEY_TOTAL,
    VAT_BaseAmount_ForeignCurrency=MONEY_TOTAL,
    VAT_Amount_ForeignCurrency=MONEY_TOTAL,
    CurrencyCode_ForeignCurrency=TEXT,
    VAT_Amount_Deducted=INT,
    VAT_Percentage=PERCENTAGE,
    PostingDate_Invoice=DATE,
    DocumentDate_Invoice=DATE,
    FinancialYear=INT,
    TransactionDescription=TEXT,
    COST_LedgerAccountCode=LONG,
    VAT_LedgerAccountCode=LONG,
    VAT_ItemGroup=TEXT,
    VAT_Group=TEXT,
    UserID=TEXT,
)


def vat_records(
    lines: DataFrame, vat_codes: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the ledger columns of the VAT table as distinct rows."""
    records = explode_records(combine_sides(lines, accounts), vat_codes)
    return deduplicate_records(
        records.selectExpr(*schema_cast_exprs(RECORD_SCHEMA), "may_repeat")
    )


def explode_records(
    combined: DataFrame, vat_codes: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Explode `combine_sides` output to one row per record. `by` adds join keys for VAT codes."""
    vat_groups = vat_codes.selectExpr(
        *by, "vatid AS VAT_ItemGroup", "vatdesc AS VAT_Group"
    )
    return (
        combined.selectExpr("*", "inline_outer(bases)")
        .join(vat_groups, [*by, "VAT_ItemGroup"], "left")
        .selectExpr(
            "*",
            "explode_outer(vat_accounts) AS VAT_LedgerAccountCode",
            "VAT_BaseAmount_LocalCurrency + VAT_Amount_LocalCurrency"
            " AS VAT_GrossAmount_LocalCurrency",
            "year(PostingDate_Invoice) AS FinancialYear",
            "0 AS VAT_Amount_Deducted",
        )
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records, shuffling only the few rows flagged `may_repeat`."""
    unique = records.filter("NOT may_repeat")
    possible_duplicates = records.filter("may_repeat")
    return unique.drop("may_repeat").union(
        possible_duplicates.drop("may_repeat").distinct()
    )


def vat_records_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the VAT table without company and party details, for ledger-only analysis."""
    return vat_records(
        read_lines(spark, folder), read_vat_codes(spark, folder), accounts
    )


def custom_account_records_query(
    spark: SparkSession,
    folder: str,
    trade_accounts: Sequence[int] = (10000, 16000, 16001, 17000, 36000, 36001),
) -> DataFrame:
    """Return the VAT records of a company that uses custom debtor and creditor accounts."""
    accounts = Accounts(trade=tuple(trade_accounts))
    return vat_records(
        read_lines(spark, folder), read_vat_codes(spark, folder), accounts
    )
