"""Buyer, seller and shipping columns for the company and each of its parties.

The company is the buyer for a supplier (type S) and the seller for a customer (type C). For any
other type, and for an unknown party, every column that depends on those roles is set to 'Error'.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join, salted_cross_join
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import InputError, read_header, read_parties

UNRESOLVED = "Error"


def _buyer_expr(company: str, party: str) -> str:
    return f"CASE custsuptp WHEN 'S' THEN {company} WHEN 'C' THEN {party} ELSE '{UNRESOLVED}' END"


def _seller_expr(company: str, party: str) -> str:
    return f"CASE custsuptp WHEN 'C' THEN {company} WHEN 'S' THEN {party} ELSE '{UNRESOLVED}' END"


def _ship_to_expr(delivery: str, billing: str) -> str:
    return f"nvl2(company_delivery_country, {delivery}, {billing})"


# An address is null if either its street or its number is null.
_BILLING_ADDRESS = "custbillingstreetname || ' ' || custbillingnumber"
_DELIVERY_ADDRESS = "custtransstreetname || ' ' || custtransnumber"
_COMPANY_SITE = "coalesce(company_delivery_country, company_country)"
_PARTY_SITE = "coalesce(custtranscountry, custbillingcountry)"

_COMPANY_COLUMNS = (
    "company_name AS CompanyID",
    "company_currency AS CurrencyCode_LocalCurrency",
)
_ROLE_COLUMNS = (
    f"{_buyer_expr('company_vat_number', 'custtaxregident')} AS VAT_Buyer_VAT_Registration_Nr",
    f"{_seller_expr('company_vat_number', 'custtaxregident')} AS VAT_Seller_VAT_Registration_Nr",
    f"{_buyer_expr('company_id', 'custsupid')} AS BuyVendor_SellCustomer_Code",
    f"{_seller_expr('company_id', 'custsupid')} AS PayVendor_BillCustomer_Code",
    "custsupname AS PayVendor_BillCustomer_Name",
    f"{_BILLING_ADDRESS} AS PayVendor_BillCustomer_Address",
    "custbillingcity AS PayVendor_BillCustomer_City",
    "custbillingpostalcode AS PayVendor_BillCustomer_PostCode",
    f"{_buyer_expr('company_country', 'custbillingcountry')} AS PayVendor_BillCustomer_Country",
)
# The ship-to name and address always come from the party, even for suppliers. The party's delivery
# address is used if the company has a delivery country, and its billing address otherwise.
_SHIP_COLUMNS = (
    f"{_buyer_expr(_COMPANY_SITE, _PARTY_SITE)} AS Ship_to_Code",
    f"if(custsuptp IN ('S', 'C'), custsupname, '{UNRESOLVED}') AS Ship_to_Name",
    f"{_ship_to_expr(_DELIVERY_ADDRESS, _BILLING_ADDRESS)} AS Ship_to_Address",
    f"{_ship_to_expr('custtranscity', 'custbillingcity')} AS Ship_to_City",
    f"{_ship_to_expr('custtranspostalcode', 'custbillingpostalcode')} AS Ship_to_PostCode",
    f"{_buyer_expr(_COMPANY_SITE, _PARTY_SITE)} AS Ship_to_Country",
    f"{_seller_expr(_COMPANY_SITE, _PARTY_SITE)} AS Ship_From_Country",
)


def get_company_row(header: DataFrame) -> Row:
    """Return the header row, raising `InputError` unless there is exactly one."""
    rows = header.take(2)
    if len(rows) != 1:
        found = "several" if rows else "none"
        raise InputError(f"company_header must have exactly one row, but has {found}")
    return rows[0]


def company_records(
    parties: DataFrame, header: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the company's details, once per id and delivery country listed under its exact name.

    `by` names the company key columns when the tables hold multiple companies.
    """
    return (
        parties.withColumnRenamed("custsupname", "maincompanyname")
        .join(header, [*by, "maincompanyname"])
        .selectExpr(
            *by,
            "maincompanyname AS company_name",
            "curcode AS company_currency",
            "maintaxregident AS company_vat_number",
            "maintaxregistrationcountry AS company_country",
            "custsupid AS company_id",
            "custtranscountry AS company_delivery_country",
        )
        .distinct()
    )


def join_company_records(
    parties: DataFrame, header: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each party row to its company's records, with nulls if the company isn't listed.

    Without `by`, assumes one company and raises `InputError` unless the header has exactly one row.
    """
    if by:
        # Materialize so Spark knows this side is small, or it sends a company's parties to one task.
        return lookup_join(
            parties, materialize(company_records(parties, header, by)), list(by)
        )
    get_company_row(header)
    return salted_cross_join(parties, company_records(parties, header))


def party_roles(parties: DataFrame, header: DataFrame) -> DataFrame:
    """Return the distinct buyer, seller and billing details of each party."""
    return (
        join_company_records(parties, header)
        .selectExpr("custsupid", *_ROLE_COLUMNS)
        .distinct()
    )


def ship_fields(parties: DataFrame, header: DataFrame) -> DataFrame:
    """Return the distinct ship-to and ship-from details of each party."""
    return (
        join_company_records(parties, header)
        .selectExpr("custsupid", *_SHIP_COLUMNS)
        .distinct()
    )


def party_details(
    parties: DataFrame, header: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each party's distinct `details` structs of the VAT table's company and party columns."""
    details = f"struct({', '.join((*_COMPANY_COLUMNS, *_ROLE_COLUMNS, *_SHIP_COLUMNS))}) AS details"
    return (
        join_company_records(parties, header, by)
        .selectExpr(*by, "custsupid", details)
        .distinct()
    )


def deduplicate_parties(parties: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per party, taking the minimum non-null value of each column."""
    return parties.groupBy("custsupid").agg(
        *(F.min(name).alias(name) for name in columns)
    )


def company_records_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company's own party records, which provide its id and delivery country."""
    return company_records(read_parties(spark, folder), read_header(spark, folder))


def party_roles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the buyer and seller VAT numbers, codes and billing details for each party."""
    return party_roles(read_parties(spark, folder), read_header(spark, folder))


def ship_fields_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ship-from country and the ship-to country and address for each party."""
    return ship_fields(read_parties(spark, folder), read_header(spark, folder))
