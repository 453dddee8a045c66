"""Calendar periods derived from a line's posting date, aliased to the report column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def posting_year() -> Column:
    return F.year("trdt").alias("posting_year")


def quarter_start() -> Column:
    return F.trunc("trdt", "quarter").alias("quarter_start")


def month_start() -> Column:
    return F.trunc("trdt", "month").alias("month_start")
