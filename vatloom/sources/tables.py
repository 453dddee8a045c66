"""Readers for audit-file tables, each stored in a data folder as `<table name>.parquet`."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    ShortType,
    StructField,
    StructType,
)

from vatloom.sources import schemas
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.schemas import INT, LONG, TEXT, TableDefinition, build_schema

_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, INT: 10, LONG: 19}


class InputError(ValueError):
    """Raised when a table or path passed to a job is missing or invalid."""


def scan_table(spark: SparkSession, table: TableDefinition, *paths: str) -> DataFrame:
    """Lazily read Parquet files using the table's declared schema.

    Column names are case-insensitive, and the export name `desc` is accepted for `jrndesc`.
    Narrower numeric types are upcast, and extra columns are not read.
    """
    if "jrndesc" not in table.columns:
        return spark.read.schema(table.schema).parquet(*paths)
    df = spark.read.schema(build_schema(*table.schema, desc=TEXT)).parquet(*paths)
    return df.withColumn("jrndesc", F.expr("coalesce(jrndesc, `desc`)")).drop("desc")


def validate_schema(
    spark: SparkSession, table: TableDefinition, path: str, strict: bool = False
) -> StructType:
    """Validate and return the merged schema of the files at `path`.

    Raises `InputError` if the files are unreadable or `find_schema_mismatches` reports a mismatch.
    """
    table_label = f"{table.name} at {path}"
    try:
        actual_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    except AnalysisException as error:
        raise InputError(f"{table_label} can't be read: {error}") from error
    except Py4JJavaError as error:
        raise InputError(
            f"{table_label} can't be read: {error.java_exception}"
        ) from error
    if mismatches := find_schema_mismatches(table, actual_schema, strict):
        raise InputError(f"{table_label}: {'; '.join(mismatches)}")
    return actual_schema


def fields_by_declared_name(schema: StructType) -> dict[str, StructField]:
    """Return the schema's fields keyed by the library's canonical column names."""
    fields = {field.name.lower(): field for field in schema}
    if "desc" in fields and "jrndesc" not in fields:
        fields["jrndesc"] = fields.pop("desc")
    return fields


def find_schema_mismatches(
    table: TableDefinition, actual_schema: StructType, strict: bool = False
) -> list[str]:
    """List missing columns and types that cannot be safely upcast.

    With `strict`, also report extra columns and any type difference.
    """
    actual_types = {
        name: field.dataType
        for name, field in fields_by_declared_name(actual_schema).items()
    }
    mismatches = [
        f"extra column {name}"
        for name in actual_types
        if strict and name not in table.columns
    ]
    for field in table.schema:
        actual = actual_types.get(field.name)
        if actual is None:
            mismatches.append(f"missing column {field.name}")
        elif actual != field.dataType and (
            strict or not _can_upcast(actual, field.dataType)
        ):
            expected = field.dataType.simpleString()
            mismatches.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
    return mismatches


def _can_upcast(source: DataType, target: DataType) -> bool:
    if source in _INTEGER_PRECISION and target in _INTEGER_PRECISION:
        return _INTEGER_PRECISION[source] <= _INTEGER_PRECISION[target]
    source = (
        DecimalType(_INTEGER_PRECISION[source])
        if source in _INTEGER_PRECISION
        else source
    )
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return False


def read_validated(
    spark: SparkSession, table: TableDefinition, path: str, strict: bool = False
) -> DataFrame:
    """Check the files with `validate_schema`, then read them with `scan_table`."""
    validate_schema(spark, table, path, strict)
    return scan_table(spark, table, path)


def table_path(folder: str, table: TableDefinition) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: TableDefinition) -> DataFrame:
    """Read one table from a data folder."""
    return scan_table(spark, table, table_path(folder, table))


def validate_folder(spark: SparkSession, folder: str) -> str:
    """Validate the schema of each table present in a data folder, and return the folder."""
    paths = {table: table_path(folder, table) for table in schemas.TABLES}
    existing_paths = {
        table: path for table, path in paths.items() if HadoopPath(spark, path).exists()
    }
    if not existing_paths:
        raise InputError(f"{folder} holds none of the audit-file tables")
    for table, path in existing_paths.items():
        validate_schema(spark, table, path)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger lines."""
    return read_table(spark, folder, schemas.LINES)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read complete transactions delivered after the ledger export, with their work date."""
    return read_table(spark, folder, schemas.DELIVERIES)


def read_parties(spark: SparkSession, folder: str) -> DataFrame:
    """Read customers and suppliers. An ID can have multiple rows."""
    return read_table(spark, folder, schemas.PARTIES)


def read_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read the audit file's company header."""
    return read_table(spark, folder, schemas.HEADER)


def read_vat_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Read VAT codes and their descriptions, one row per code."""
    return read_table(spark, folder, schemas.VAT_CODES)


def read_vat_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Read the VAT return rules, one row per VAT code."""
    return read_table(spark, folder, schemas.VAT_RULES)


def read_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Read the chart of accounts, one row per account."""
    return read_table(spark, folder, schemas.CHART)


def read_declared_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the control totals declared by the accounting system, one row per export."""
    return read_table(spark, folder, schemas.DECLARED_TOTALS)
