"""Case-sensitive predicates on journal type: P purchases, S sales, M memos, B bank, C cash."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_invoice() -> Column:
    return F.expr("jrntp IN ('P', 'S')")


def is_memo() -> Column:
    return F.expr("jrntp = 'M'")


def is_payment() -> Column:
    return F.expr("jrntp IN ('B', 'C')")


def is_invoice_or_memo() -> Column:
    return F.expr("jrntp IN ('P', 'S', 'M')")


def is_coded_memo() -> Column:
    """Match a memo line with a VAT code, which puts all its transaction's memo lines in scope."""
    return F.expr("jrntp = 'M' AND vatid IS NOT NULL")


def is_zero_rated_sale() -> Column:
    return F.expr("jrntp = 'S' AND vatperc = 0")
