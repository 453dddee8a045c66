"""Filters for the ledger lines in VAT scope: purchases, sales, and memos with a VAT code."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import Accounts
from vatloom.functions.journals import is_coded_memo, is_invoice, is_memo
from vatloom.operators.joins import lookup_join
from vatloom.sources.tables import read_lines


def coded_memo_numbers(lines: DataFrame) -> DataFrame:
    """Return the distinct transaction numbers that have a memo line with a VAT code."""
    return lines.filter(is_coded_memo()).select("nr").distinct()


def memo_scope(lines: DataFrame) -> DataFrame:
    """Return all memo lines of transactions in which at least one memo line has a VAT code."""
    return lookup_join(
        lines.filter(is_memo()), coded_memo_numbers(lines), "nr", "left_semi"
    )


def filter_in_scope(lines: DataFrame) -> DataFrame:
    """Return the in-scope lines unchanged. Purchases and sales, the majority, bypass the join."""
    return lines.filter(is_invoice()).unionByName(memo_scope(lines))


def fill_amounts(lines: DataFrame) -> DataFrame:
    """Fill null VAT and foreign amounts with 0. A null `amnt` stays null."""
    return lines.fillna(0, ["vatamnt", "curamnt"])


def vat_scope(lines: DataFrame) -> DataFrame:
    """Return the in-scope lines with null VAT and foreign amounts filled with 0."""
    return fill_amounts(filter_in_scope(lines))


# Aggregates for purchase, sales and memo lines grouped by transaction. They apply the scope within
# the aggregation, so that a per-transaction result takes one scan, one shuffle and no join.


def memo_is_coded() -> Column:
    """Return whether the transaction's memo lines are in scope."""
    return F.bool_or(is_coded_memo())


def scoped_sum(value: Column) -> Column:
    """Sum `value` over the transaction's in-scope lines, returning 0 if there are no values."""
    invoice_total = F.sum(F.when(is_invoice(), value))
    return F.zeroifnull(F.when(memo_is_coded(), F.sum(value)).otherwise(invoice_total))


def scoped_count(condition: Column) -> Column:
    """Count the transaction's in-scope lines that meet the condition."""
    return scoped_sum(condition.cast("long"))


def scoped_vat_accounts(accounts: Accounts) -> Column:
    """Collect the distinct VAT accounts of in-scope lines. The VAT range bounds the set size."""
    vat_account = F.when(accounts.is_vat(), F.col("accid"))
    invoice_accounts = F.collect_set(F.when(is_invoice(), vat_account))
    return F.when(memo_is_coded(), F.collect_set(vat_account)).otherwise(
        invoice_accounts
    )


def vat_scope_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ledger lines in VAT scope: purchases, sales and memos with a VAT code."""
    return vat_scope(read_lines(spark, folder))


def memo_scope_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return all lines of memos that have a VAT code."""
    return memo_scope(read_lines(spark, folder))


def coded_memo_numbers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transaction numbers of memos that have a VAT code and are therefore in scope."""
    return coded_memo_numbers(read_lines(spark, folder))
