"""Validate the schemas of multiple tables in a single job by reading their Parquet footers."""

import json
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.schemas import TableDefinition
from vatloom.sources.tables import find_schema_mismatches


def resolve_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve a Spark path to a URI that PyArrow can open on an executor."""
    return re.sub("^s3[an]:", "s3:", HadoopPath(spark, path).uri())


def validate_table_paths(
    spark: SparkSession, tables: Mapping[str, TableDefinition]
) -> dict[str, str]:
    """Return an error message for each path that is unreadable or has a schema mismatch."""
    paths = pa.table(
        {
            "path": list(tables),
            "uri": [resolve_pyarrow_uri(spark, path) for path in tables],
        }
    )
    paths_df = spark.createDataFrame(paths).repartition(
        spark.sparkContext.defaultParallelism
    )
    errors = {}
    # Collects only one row per path and distinct schema.
    for row in paths_df.mapInArrow(
        _read_schemas, "path string, found string, error string"
    ).collect():
        table = tables[row.path]
        if row.error:
            errors[row.path] = f"{table.name} at {row.path} can't be read: {row.error}"
        elif mismatches := find_schema_mismatches(
            table, StructType.fromJson(json.loads(row.found))
        ):
            errors[row.path] = f"{table.name} at {row.path}: {'; '.join(mismatches)}"
    return errors


def _read_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    output_schema = pa.schema(dict.fromkeys(("path", "found", "error"), pa.string()))
    for path_row in (row for batch in batches for row in batch.to_pylist()):
        fs, root = FileSystem.from_uri(path_row["uri"])
        try:
            files = ds.dataset(root, filesystem=fs, format="parquet").get_fragments()
            schemas = {from_arrow_schema(file.physical_schema).json() for file in files}
            results = [{"found": schema} for schema in schemas] or [
                {"error": "it holds no files"}
            ]
        except (FileNotFoundError, pa.ArrowInvalid, TypeError) as error:
            results = [{"error": repr(error)}]
        yield pa.RecordBatch.from_pylist(
            [path_row | result for result in results], output_schema
        )
