"""Reconciliation checks on the amounts within a line or transaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import (
    TOTAL,
    credit,
    debit,
    subtract_amounts,
    net_debit,
    total,
)
from vatloom.functions.journals import is_invoice_or_memo
from vatloom.operators.joins import lookup_join
from vatloom.plans.parties import deduplicate_parties, get_company_row
from vatloom.plans.scope import scoped_count, scoped_sum, scoped_vat_accounts
from vatloom.plans.signs import with_signed_amounts
from vatloom.sources.tables import read_header, read_lines, read_parties


def find_vat_rate_mismatches(lines: DataFrame) -> DataFrame:
    """Find lines whose VAT differs from amount times VAT rate by more than one cent."""
    return (
        lines.select("nr", "transnr", "jrntp", "vatid", "amnt", "vatperc", "vatamnt")
        .filter("amnt IS NOT NULL AND vatperc IS NOT NULL")
        .withColumn(
            "expected_vat", F.expr("round(amnt * vatperc * 0.01, 2)").cast(TOTAL)
        )
        .withColumn(
            "difference", subtract_amounts("zeroifnull(vatamnt)", "expected_vat")
        )
        .filter("abs(difference) > 0.01")
    )


def tie_out_vat_accounts(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions where VAT stated on base lines differs from VAT booked on VAT accounts."""
    stated_vat = F.when(accounts.is_base(), -net_debit("vatamnt", "vatamnttp"))
    booked_vat = F.when(accounts.is_vat(), -net_debit())
    return (
        lines.filter(is_invoice_or_memo())
        .groupBy("nr")
        .agg(
            scoped_sum(stated_vat).cast(TOTAL).alias("stated_vat"),
            scoped_sum(booked_vat).cast(TOTAL).alias("booked_vat"),
            F.size(scoped_vat_accounts(accounts))
            .cast("long")
            .alias("vat_account_count"),
        )
        .withColumn("difference", subtract_amounts("booked_vat", "stated_vat"))
        .filter("difference != 0")
        .select("nr", "stated_vat", "booked_vat", "difference", "vat_account_count")
    )


def tie_out_gross_amounts(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions whose signed gross total differs from their signed base plus VAT."""
    is_trade = accounts.is_trade()
    is_base = accounts.is_base()
    return (
        with_signed_amounts(lines.filter(is_invoice_or_memo()), accounts)
        .groupBy("nr")
        .agg(
            scoped_count(is_trade).alias("gross_line_count"),
            scoped_count(is_base).alias("base_line_count"),
            scoped_sum(F.when(is_trade, F.col("saldo")))
            .cast(TOTAL)
            .alias("gross_total"),
            scoped_sum(F.when(is_base, F.col("saldo"))).cast(TOTAL).alias("base_total"),
            scoped_sum(F.when(is_base, F.col("saldo_vat")))
            .cast(TOTAL)
            .alias("vat_total"),
        )
        .withColumn(
            "difference", subtract_amounts("gross_total", "(base_total + vat_total)")
        )
        .filter("gross_line_count > 0 AND difference != 0")
    )


def find_reverse_charge_gaps(
    lines: DataFrame,
    parties: DataFrame,
    header: DataFrame,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> DataFrame:
    """Find purchases with a foreign billing country where VAT wasn't both declared and claimed.

    Under the reverse charge the buyer books the same VAT as debit and credit. `not_assessed` means
    none was booked. `one_sided` often means foreign VAT is being claimed domestically. Results are
    split by VAT code to distinguish imports, on which customs levy the VAT, from real gaps.
    """
    purchases = lines.filter("jrntp = 'P'")
    foreign_parties = (
        deduplicate_parties(parties, "custbillingcountry")
        .withColumnRenamed("custbillingcountry", "country")
        .filter(
            F.col("country")
            != F.lit(get_company_row(header).maintaxregistrationcountry)
        )
    )
    foreign_purchases = (
        lookup_join(
            purchases.filter(accounts.is_base()), foreign_parties, "custsupid", "inner"
        )
        .groupBy("nr", "custsupid", "country", "vatid")
        .agg(F.min("trdt").alias("trdt"), total(net_debit()).alias("base_total"))
        .filter("base_total != 0")
    )
    booked_vat = (
        purchases.filter(accounts.is_vat())
        .groupBy("nr")
        .agg(total(debit()).alias("vat_debit"), total(credit()).alias("vat_credit"))
    )
    problem_expr = """CASE WHEN vat_debit != vat_credit THEN 'one_sided'
                      WHEN vat_debit = 0 THEN 'not_assessed' END AS problem"""
    return (
        lookup_join(foreign_purchases, booked_vat, "nr")
        .fillna(0, ["vat_debit", "vat_credit"])
        .selectExpr("*", problem_expr)
        .filter("problem IS NOT NULL")
    )


def vat_rate_mismatches_query(spark: SparkSession, folder: str) -> DataFrame:
    """Find lines whose VAT is inconsistent with their amount and VAT rate."""
    return find_vat_rate_mismatches(read_lines(spark, folder))


def vat_account_tie_out_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions whose stated VAT differs from the VAT booked on the VAT accounts."""
    return tie_out_vat_accounts(read_lines(spark, folder), accounts)


def gross_tie_out_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find transactions whose gross total differs from their base plus VAT."""
    return tie_out_gross_amounts(read_lines(spark, folder), accounts)


def reverse_charge_gaps_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Find foreign purchases where the reverse charge is missing or booked on one side only."""
    return find_reverse_charge_gaps(
        read_lines(spark, folder),
        read_parties(spark, folder),
        read_header(spark, folder),
        accounts,
    )
