"""Signed amounts: a normal posting is positive and a reversal negative, in every journal."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.functions.amounts import MONEY, scale_to_cents
from vatloom.plans.scope import fill_amounts, filter_in_scope
from vatloom.sources.tables import read_lines

SIGNED_COLUMNS = ("saldo", "saldo_vat", "saldo_fx", "saldo_vat_fx")


def with_signed_amounts(
    lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Add the signed local, VAT, foreign and foreign VAT amounts to purchase, sales and memo lines.

    A purchase normally credits its trade account and debits the others; sales and memos do the
    reverse. The VAT and foreign amounts follow the sign of `saldo`, where 0 counts as negative.
    """
    credit_is_normal = F.expr("jrntp = 'P'") == accounts.is_trade()
    on_normal_side = credit_is_normal == F.expr("amnttp = 'C'")
    signed_amount = F.when(on_normal_side, F.expr("amnt")).otherwise(F.expr("-amnt"))
    saldo = F.when(
        F.expr("accid IS NOT NULL AND amnttp IN ('C', 'D')"), signed_amount
    ).otherwise(0)
    return (
        fill_amounts(lines)
        .withColumn("saldo", saldo.cast(MONEY))
        .selectExpr(
            "*",
            """if(saldo IS NOT NULL AND vatamnttp IN ('C', 'D'),
                  if(saldo > 0, vatamnt, -vatamnt), 0) AS saldo_vat""",
            "if(saldo <= 0, -curamnt, curamnt) AS saldo_fx",
        )
        .selectExpr(
            "*",
            "double(saldo_vat) * abs(try_divide(double(saldo_fx), double(saldo))) AS saldo_vat_fx",
        )
    )


def foreign_vat_in_cents() -> Column:
    """Compute `saldo_vat_fx` rounded to cents, using the exact amounts rather than the double."""
    return scale_to_cents("saldo_vat", "saldo_fx", "saldo")


def signed_lines(lines: DataFrame, accounts: Accounts = DEFAULT_ACCOUNTS) -> DataFrame:
    """Return the in-scope lines with all their columns and the four signed amounts."""
    return with_signed_amounts(filter_in_scope(lines), accounts)


def signed_amounts_query(
    spark: SparkSession, folder: str, accounts: Accounts = DEFAULT_ACCOUNTS
) -> DataFrame:
    """Return the local, VAT and foreign amounts per line, signed so that reversals are negative."""
    line_columns = (
        "nr",
        "transnr",
        "jrntp",
        "trdt",
        "accid",
        "custsupid",
        "amnttp",
        "vatid",
        "curcode",
    )
    return signed_lines(read_lines(spark, folder), accounts).select(
        *line_columns, *SIGNED_COLUMNS
    )
