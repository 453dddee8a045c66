"""Column profiling for the ledger and change detection for later deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vatloom.functions.amounts import debit, total
from vatloom.functions.cells import unpivot_expr
from vatloom.functions.keys import fingerprint
from vatloom.operators.joins import lookup_join
from vatloom.sources.schemas import LINES
from vatloom.sources.tables import read_deliveries, read_lines


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per journal type and column."""
    fields = [field for field in LINES.schema if field.name != "jrntp"]
    column_names = F.lit([field.name for field in fields])
    is_string = F.lit([field.dataType == StringType() for field in fields])[
        F.col("index")
    ]
    return (
        lines.selectExpr("jrntp", unpivot_expr(fields))
        .groupBy("jrntp", "index", "text", "number")
        .count()
        .selectExpr("*", "text IS NULL AND number IS NULL AS is_null")
        .groupBy("jrntp", "index")
        .agg(
            column_names[F.col("index")].alias("column_name"),
            F.sum("count").alias("row_count"),
            F.expr("sum(if(is_null, count, 0)) AS null_count"),
            F.expr("count_if(NOT is_null) AS distinct_count"),
            F.when(is_string, F.expr("sum(if(trim(text) = '', count, 0))")).alias(
                "blank_count"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("index")
    )


def diff_deliveries(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each delivered version of a transaction with its previous version.

    A line counts as +1 in its own version's comparison and -1 in the next version's. The net count
    over identical lines is positive for additions and negative for removals.
    """
    version_keys = ["nr", "workdate", "previous_workdate"]
    # Each window partition has only one row per delivery date of a transaction.
    version_window = Window.partitionBy("nr").orderBy("workdate")
    comparisons = (
        deliveries.select("nr", "workdate")
        .distinct()
        .withColumn("previous_workdate", F.lag("workdate").over(version_window))
        .withColumnRenamed("nr", "compared_nr")
        .selectExpr(
            "*", "stack(2, workdate, 1, previous_workdate, -1) AS (compared_date, sign)"
        )
    )
    all_lines = deliveries.unionByName(lines, allowMissingColumns=True).select(
        "nr",
        F.expr("workdate AS own_date"),
        debit().alias("debit"),
        fingerprint(LINES.columns),
    )
    join_condition = F.expr("nr = compared_nr AND own_date <=> compared_date")
    status_expr = """CASE WHEN NOT bool_or(was_there) THEN 'new'
                     WHEN bool_and(surplus = 0) THEN 'unchanged'
                     ELSE 'changed' END AS status"""
    return (
        lookup_join(all_lines, comparisons, join_condition, "inner")
        .groupBy(*version_keys, "fingerprint", "debit")
        .agg(F.sum("sign").alias("surplus"), F.expr("bool_or(sign < 0) AS was_there"))
        .groupBy(*version_keys)
        .agg(
            F.expr(status_expr),
            F.expr("sum(greatest(surplus, 0)) AS lines_added"),
            F.expr("sum(greatest(-surplus, 0)) AS lines_removed"),
            total(F.expr("debit * surplus")).alias("debit_change"),
        )
    )


def column_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """Profile which source columns are populated per journal type, for review before mapping."""
    return profile_columns(read_lines(spark, folder))


def delivery_changes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build an audit trail of the changes each later delivery made to each transaction."""
    return diff_deliveries(read_lines(spark, folder), read_deliveries(spark, folder))
