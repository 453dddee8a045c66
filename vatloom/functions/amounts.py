"""Monetary column expressions. Amounts stay exact decimals; only ratios become doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls and returning 0 if there are no values."""
    return total_or_zero(F.sum(amount))


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL`, replacing null with 0."""
    return F.zeroifnull(amount).cast(TOTAL)


def debit() -> Column:
    """Return the amount for debit lines, otherwise null."""
    return F.expr("CASE amnttp WHEN 'D' THEN amnt END")


def credit() -> Column:
    """Return the amount for credit lines, otherwise null."""
    return F.expr("CASE amnttp WHEN 'C' THEN amnt END")


def debit_credit_sums() -> list[Column]:
    """Return the `debit_total` and `credit_total` aggregate expressions."""
    return [total(debit()).alias("debit_total"), total(credit()).alias("credit_total")]


def net_debit(amount: str = "amnt", side: str = "amnttp") -> Column:
    """Return the amount for debits (D), its negation for credits (C), otherwise null."""
    return F.expr(f"CASE {side} WHEN 'D' THEN {amount} WHEN 'C' THEN -{amount} END")


def invoiced_amount() -> Column:
    """Return a purchase or sales trade line's contribution to its invoice's gross amount."""
    return F.when(F.expr("jrntp = 'S'"), net_debit()).otherwise(-net_debit())


def subtract_amounts(left: str, right: str) -> Column:
    """Return `left - right`, cast to `TOTAL`."""
    return F.expr(f"CAST({left} - {right} AS {TOTAL})")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def scale_to_cents(amount: str, numerator: str, denominator: str) -> Column:
    """Return `amount * |numerator / denominator|` rounded to cents, half away from zero.

    Decimal division rounds its own result, so double rounding could round up a value just below
    half a cent. To avoid this, half a cent is added to the dividend and the remainder is
    subtracted, making the division exact. The result is null if the denominator is 0 or null.
    """
    dividend = f"(abs({amount} * {numerator}) + abs({denominator}) * 0.005)"
    truncated_dividend = f"({dividend} - {dividend} % (abs({denominator}) * 0.01))"
    return F.expr(f"""
        CASE WHEN coalesce({denominator}, 0) = 0 THEN NULL
             WHEN {amount} = 0 OR {numerator} = 0 THEN 0
             WHEN {numerator} = {denominator} THEN {amount}
             ELSE CAST({truncated_dividend} / if({amount} < 0, -abs({denominator}), abs({denominator}))
                       AS {TOTAL})
        END""")
