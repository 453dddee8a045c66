"""Publish DataFrames as named Parquet or CSV outputs.

Each output is a directory of part files written in parallel. Data is staged in `tmp_<name>`,
overwriting any leftovers from an interrupted run, and then renamed into place. Rows are therefore
written only once, a failed job leaves the previous output intact, and the new output can be derived
from the one it replaces. Directories containing unrelated files are rejected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.swap import (
    is_replaceable,
    register_write,
    restore_backup,
    promote_staged_output,
)
from vatloom.sources.tables import InputError, read_lines

# Embedded quotes are doubled. An explicit line separator preserves CRs inside values on read.
_CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}


def publish_parquet(
    table: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Write Parquet to `folder/name`, replacing any previous output, and return the path."""
    writer = table.write.format("parquet").partitionBy(*partition_by)
    return _write_and_publish(table.sparkSession, writer, folder, name)


def publish_staged(
    spark: SparkSession, staging_path: HadoopPath, folder: str, name: str
) -> str:
    """Publish a staged Parquet directory as `folder/name`, copying only across file systems."""
    path = _validated_output_path(spark, folder, name)
    if not staging_path.shares_file_system(output_path := HadoopPath(spark, path)):
        return publish_parquet(spark.read.parquet(str(staging_path)), folder, name)
    promote_staged_output(spark, staging_path, output_path)
    return path


def publish_csv(table: DataFrame, folder: str, name: str, separator: str = "|") -> str:
    """Write UTF-8 CSV to `folder/name`, replacing any previous output, and return the path.

    Every file has a header and values are never trimmed. Nulls are written as empty fields and
    empty strings as `""`.
    """
    writer = table.write.format("csv").options(
        **_CSV_DIALECT,
        sep=separator,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return _write_and_publish(table.sparkSession, writer, folder, name)


def read_published_csv(
    spark: SparkSession, path: str, schema: StructType, separator: str = "|"
) -> DataFrame:
    """Read the output of `publish_csv`, distinguishing nulls from empty strings."""
    # Spark also reads any string equal to `nullValue` as null, so use a sentinel absent from data.
    return (
        spark.read.schema(schema)
        .options(**_CSV_DIALECT)
        .csv(path, sep=separator, multiLine=True, nullValue="\x00\uffff")
    )


def pipe_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the ledger lines through pipe-delimited CSV."""
    lines_df = read_lines(spark, folder)
    csv_path = publish_csv(lines_df, new_scratch_path(spark, "csv"), "ledger.csv")
    return read_published_csv(spark, csv_path, lines_df.schema)


def _write_and_publish(
    spark: SparkSession, writer: DataFrameWriter, folder: str, name: str
) -> str:
    path = _validated_output_path(spark, folder, name)
    output_path = HadoopPath(spark, path)
    staging_path = HadoopPath(
        spark, _validated_output_path(spark, folder, f"tmp_{name}")
    )
    if staging_path.exists():
        restore_backup(output_path)
    writer.save(str(staging_path), mode="overwrite", partitionOverwriteMode="static")
    promote_staged_output(spark, register_write(staging_path), output_path)
    spark.catalog.refreshByPath(path)
    return path


def _validated_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Validate and return `folder/name`, so a typo can only overwrite a previous output."""
    if not folder or name in ("", ".", "..") or "/" in name:
        raise InputError(
            f"an output needs a folder and a plain name, not {folder!r} and {name!r}"
        )
    path = f"{folder.rstrip('/')}/{name}"
    if not is_replaceable(HadoopPath(spark, path)):
        raise InputError(f"{path} is not an earlier output, so it is not replaced")
    return path
