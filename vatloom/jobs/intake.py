"""Ingest an audit file from another exporter and report the schema changes applied to it."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vatloom.functions.cells import unpivot_expr
from vatloom.sources.partitioned import limit_partition_size, limit_row_group_size
from vatloom.sources.publish import publish_parquet
from vatloom.sources.schemas import AUDIT_FILE_TABLES, TableDefinition
from vatloom.sources.scratch import materialize
from vatloom.sources.tables import (
    fields_by_declared_name,
    validate_schema,
    read_table,
    table_path,
)


def ingest_audit_file(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Conform a data folder's six tables to their declared schemas and publish them to `target`.

    Raises `InputError` before writing anything if a column is missing or its type can't be widened
    losslessly. Rerunning overwrites the tables. Returns one row per source column, with the action
    taken (`kept`, `widened` or `dropped`) and its row, null and distinct counts after publishing.
    """

    def validate_source(table: TableDefinition) -> StructType:
        return validate_schema(spark, table, table_path(source, table))

    def load_table(table: TableDefinition) -> DataFrame:
        publish_parquet(
            read_table(spark, source, table), target, f"{table.name}.parquet"
        )
        return read_table(spark, target, table)

    with limit_row_group_size(spark), ThreadPoolExecutor() as pool:
        source_schemas = list(pool.map(validate_source, AUDIT_FILE_TABLES))
        loaded_dfs = list(pool.map(load_table, AUDIT_FILE_TABLES))
        report = reduce(
            DataFrame.union,
            pool.map(
                _build_intake_report, loaded_dfs, AUDIT_FILE_TABLES, source_schemas
            ),
        )
    with limit_partition_size(*loaded_dfs):
        return materialize(report)


def _build_intake_report(
    loaded: DataFrame, table: TableDefinition, found: StructType
) -> DataFrame:
    def in_column(name: str) -> Column:
        return F.col("index") == table.columns.index(name)

    def count_cells(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    is_null = F.expr("text IS NULL AND number IS NULL")
    row_count = count_cells(in_column(table.columns[0]))

    def profile_column(name: str, source_field: StructField) -> Column:
        is_loaded = name in table.columns
        if is_loaded:
            action = (
                "kept"
                if source_field.dataType == table.schema[name].dataType
                else "widened"
            )
            null_count = count_cells(in_column(name) & is_null)
            distinct_count = F.count_if(in_column(name) & ~is_null)
        else:
            action = "dropped"
            null_count = distinct_count = F.lit(None).cast("long")
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(source_field.name).alias("source_column"),
            F.lit(name if is_loaded else None).cast("string").alias("column_name"),
            F.lit(action).alias("action"),
            row_count.alias("row_count"),
            null_count.alias("null_count"),
            distinct_count.alias("distinct_count"),
        )

    # Unpivot first: a `count_distinct` per column would expand each value into a full-width row.
    unpivoted_df = loaded.selectExpr(unpivot_expr(table.schema.fields))
    value_counts = unpivoted_df.groupBy("index", "text", "number").count()
    column_stats = F.array(
        *(profile_column(*item) for item in fields_by_declared_name(found).items())
    )
    return value_counts.agg(column_stats.alias("columns")).select(F.inline("columns"))
