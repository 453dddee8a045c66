"""Quarantine ledger lines that would otherwise be silently dropped or zeroed in the VAT table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.sources.publish import publish_parquet
from vatloom.sources.schemas import LINES
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.tables import read_validated, table_path

# Maps each rejection reason to a predicate that valid lines satisfy. Null counts as a failure.
_RULES = {
    "bad_journal_type": "length(jrntp) = 1 AND jrntp BETWEEN 'A' AND 'Z'",
    "no_date": "trdt IS NOT NULL",
    "no_account": "accid IS NOT NULL",
    "bad_side": "amnttp IN ('C', 'D')",
    "no_amount": "amnt IS NOT NULL",
    "bad_vat_side": "zeroifnull(vatamnt) = 0 OR vatamnttp IN ('C', 'D')",
}


@dataclass(frozen=True)
class ValidationResult:
    """The published accepted and quarantine tables. Each input row is in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame


def with_rejection_reasons(lines: DataFrame) -> DataFrame:
    """Add a `reasons` column with each line's failed rules, comma-separated (empty if valid)."""
    reason_exprs = (
        F.expr(f"if({predicate}, NULL, '{reason}')")
        for reason, predicate in _RULES.items()
    )
    return lines.withColumn("reasons", F.concat_ws(",", *reason_exprs))


def validate_ledger(
    spark: SparkSession, lines_path: str, target: str
) -> ValidationResult:
    """Split ledger lines into `accepted` and `quarantine` and publish them unmodified to `target`.

    Raises `InputError` for a missing, extra or mistyped column. Rerunning overwrites both tables.
    """
    checked_df = with_rejection_reasons(
        read_validated(spark, LINES, lines_path, strict=True)
    )

    def publish(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(publish_parquet(df, target, name))

    return ValidationResult(
        accepted=publish(checked_df.filter("reasons = ''").drop("reasons"), "accepted"),
        quarantine=publish(checked_df.filter("reasons != ''"), "quarantine"),
    )


def quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a data folder's lines, writing to scratch space, and return the quarantined rows."""
    target = new_scratch_path(spark, "validation")
    return validate_ledger(spark, table_path(folder, LINES), target).quarantine
