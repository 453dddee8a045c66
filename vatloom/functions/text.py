"""Normalization and parsing of codes, names and numbers in string columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a-z and leave all other characters unchanged."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)


def clean_code(text: Column | str) -> Column:
    """Keep only ASCII letters and digits, uppercased. Return null if the result is empty."""
    return F.nullif(ascii_upper(F.regexp_replace(text, "[^A-Za-z0-9]+", "")), F.lit(""))


def clean_name(text: Column | str) -> Column:
    """Keep only Unicode letters and decimal digits, and uppercase a-z."""
    return ascii_upper(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", ""))


def is_whole_number(text: Column) -> Column:
    """Match ASCII digits with an optional sign and optional leading or trailing spaces."""
    return text.rlike(r"\A *[+-]?[0-9]+ *\z")


def to_int(text: Column) -> Column:
    """Parse the text as a 32-bit integer, returning null if it is invalid or out of range."""
    return F.when(is_whole_number(text), text.try_cast("int"))
