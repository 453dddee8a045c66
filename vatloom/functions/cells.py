"""Unpivot to one row per cell, so a single narrow aggregation can count values in all columns."""

from collections.abc import Sequence

from pyspark.sql.types import DateType, DecimalType, StringType, StructField


def unpivot_expr(fields: Sequence[StructField]) -> str:
    """Build SQL that emits one row per field, with its `index` and its `text` or `number` value.

    Both are null for a null value. Supports strings, dates, integers and decimals up to 18 digits.
    """
    stack_args = ", ".join(
        f"{index}, {_text_and_number_expr(field)}" for index, field in enumerate(fields)
    )
    return f"stack({len(fields)}, {stack_args}) AS (index, text, number)"


def _text_and_number_expr(field: StructField) -> str:
    """Encode a field as text or bigint. Bigints group much faster than values cast to string."""
    match field.dataType:
        case StringType():
            return f"{field.name}, NULL"
        case DateType():
            return f"NULL, bigint(unix_date({field.name}))"
        case DecimalType(scale=scale):
            return f"NULL, bigint({field.name} * {10**scale})"
        case _:
            return f"NULL, bigint({field.name})"
