"""The VAT transaction table: VAT records enriched with company and party details."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.operators.joins import find_skewed_keys, lookup_join, salted_left_join
from vatloom.plans.parties import party_details
from vatloom.plans.records import deduplicate_records, explode_records
from vatloom.plans.sides import combine_sides
from vatloom.sources.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    PERCENTAGE,
    TEXT,
    schema_cast_exprs,
    build_schema,
)
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import read_header, read_lines, read_parties, read_vat_codes

VAT_TABLE_SCHEMA = build_schema(
    CompanyID=TEXT,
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
    CurrencyCode_LocalCurrency=TEXT,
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
    VAT_Buyer_VAT_Registration_Nr=TEXT,
    VAT_Seller_VAT_Registration_Nr=TEXT,
    VAT_ItemGroup=TEXT,
    VAT_Group=TEXT,
    UserID=TEXT,
    BuyVendor_SellCustomer_Code=TEXT,
    PayVendor_BillCustomer_Code=TEXT,
    PayVendor_BillCustomer_Name=TEXT,
    PayVendor_BillCustomer_Address=TEXT,
    PayVendor_BillCustomer_City=TEXT,
    PayVendor_BillCustomer_PostCode=TEXT,
    PayVendor_BillCustomer_Country=TEXT,
    Ship_to_Code=TEXT,
    Ship_to_Name=TEXT,
    Ship_to_Address=TEXT,
    Ship_to_City=TEXT,
    Ship_to_PostCode=TEXT,
    Ship_to_Country=TEXT,
    Ship_From_Country=TEXT,
)
BY_TRANSACTION_SCHEMA = build_schema(*VAT_TABLE_SCHEMA, nr=LONG, may_repeat=BOOLEAN)


@dataclass(frozen=True)
class MasterData:
    """Lookup tables needed to build the VAT table. Prepare once and reuse across ledgers.

    `parties` holds the table's company and party columns, as the struct `details`, for each
    `custsupid`. The row with a null id is the fallback for unknown parties.
    """

    parties: DataFrame
    vat_codes: DataFrame
    by: tuple[str, ...]
    heavy_parties: pa.Table

    @classmethod
    def prepare(
        cls,
        parties: DataFrame,
        vat_codes: DataFrame,
        header: DataFrame,
        by: Sequence[str] = (),
    ) -> "MasterData":
        """Build the master data. `by` names the company key, if any, in these tables and the lines.

        For a single company, raises `InputError` unless the header has exactly one row.
        """
        with_fallback = parties.unionByName(
            header.select(*by), allowMissingColumns=True
        )
        details = materialize(party_details(with_fallback, header, by))
        return cls(
            details, vat_codes, tuple(by), find_skewed_keys(details, [*by, "custsupid"])
        )

    def with_details(self, df: DataFrame) -> DataFrame:
        """Join party details on `custsupid`. Rows fan out if a party has several sets of details."""
        joined = salted_left_join(
            df, self.parties, [*self.by, "custsupid"], self.heavy_parties
        )
        with_fallback = self._with_unlisted(joined)
        resolved = with_fallback.withColumn(
            "details", F.coalesce("details", "unlisted")
        )
        return resolved.select(*df.columns, "details.*")

    def _with_unlisted(self, df: DataFrame) -> DataFrame:
        """Add `unlisted`, the fallback details that the row's company uses for unknown parties."""
        fallback_details = self.parties.filter("custsupid IS NULL").selectExpr(
            *self.by, "details AS unlisted"
        )
        if self.by:
            return lookup_join(df, fallback_details, list(self.by))
        return df.withColumn("unlisted", fallback_details.scalar())


def read_master_data(spark: SparkSession, folder: str) -> MasterData:
    """Read and prepare the master data from a data folder."""
    return MasterData.prepare(
        read_parties(spark, folder),
        read_vat_codes(spark, folder),
        read_header(spark, folder),
    )


def vat_table(
    lines: DataFrame,
    master_data: MasterData,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    shuffle_first: bool = False,
) -> DataFrame:
    """Build the deduplicated 42-column VAT table. See `combine_sides` for `shuffle_first`."""
    by_transaction = vat_table_by_transaction(
        lines, master_data, accounts, shuffle_first=shuffle_first
    )
    return merge_transactions(by_transaction, master_data.by)


def vat_table_by_transaction(
    lines: DataFrame,
    master_data: MasterData,
    accounts: Accounts = DEFAULT_ACCOUNTS,
    by: Sequence[str] = (),
    shuffle_first: bool = False,
) -> DataFrame:
    """Build the VAT table rows with their source `nr`, so they can be replaced per transaction.

    Party details, two thirds of a row's width, are added after the last shuffle of the records.
    """
    ledger_keys = (*master_data.by, *by)
    combined = master_data.with_details(
        combine_sides(lines, accounts, ledger_keys, shuffle_first)
    )
    records = explode_records(combined, master_data.vat_codes, master_data.by)
    return records.selectExpr(*ledger_keys, *schema_cast_exprs(BY_TRANSACTION_SCHEMA))


def merge_transactions(by_transaction: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project and deduplicate the output of `vat_table_by_transaction` into the final VAT table."""
    return deduplicate_records(
        by_transaction.select(*by, *VAT_TABLE_SCHEMA.names, "may_repeat")
    )


def duplicate_record_keys(table: DataFrame) -> DataFrame:
    """Return the duplicate record keys in a VAT table, with their row counts."""
    return table.groupBy("RecordID", "DocumentType").count().filter("count > 1")


def vat_table_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the 42-column VAT transaction table."""
    return vat_table(
        read_lines(spark, folder), read_master_data(spark, folder), accounts
    )


def duplicate_record_keys_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return duplicate record keys in the VAT table, whose consumers expect unique keys."""
    return duplicate_record_keys(vat_table_query(spark, folder, accounts))
