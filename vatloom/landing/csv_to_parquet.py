"""Convert semicolon-delimited CSV files to Parquet tables, inferring a schema for each file.

Spark reads all files as string columns and infers their types in a single aggregation. Files with
the same inferred schema are then written together. Because fields may contain line breaks, files
are not splittable: each is streamed through a single task, and no records are shuffled.
"""

import csv
import io
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from hashlib import sha224
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.landing.folder import (
    LandingFolder,
    list_file_names,
    limit_listing_parallelism,
    pages,
    path_part,
    commit_outputs,
    ensure_readable_paths,
    parallelize_names,
    write_to_staging,
)
from vatloom.sources.swap import register_write


class _ColumnType(NamedTuple):
    name: str
    kind: str
    test: str


# Candidate column types in order of preference, each with a SQL predicate on a non-null value `$`.
_COLUMN_TYPES = (
    _ColumnType(
        "bigint",
        "integer",
        r"$ RLIKE r'\A[+-]?\d+\z' AND try_cast($ AS bigint) IS NOT NULL",
    ),
    _ColumnType("decimal(38,0)", "integer", r"$ RLIKE r'\A[+-]?\d{1,38}\z'"),
    _ColumnType(
        "double",
        "fractional",
        r"$ RLIKE r'\A[+-]?(\d+|(\d+\.\d*|\.\d+)([eE][+-]?\d+)?)\z'",
    ),
    _ColumnType(
        "date",
        "date",
        r"$ RLIKE r'\A\d{4}-\d\d-\d\d\z' AND try_cast($ AS date) IS NOT NULL",
    ),
    _ColumnType("boolean", "boolean", r"$ RLIKE r'(?i)\A(true|false)\z'"),
    _ColumnType("string", "text", "$ IS NOT NULL"),
)
_NUMBERS = _COLUMN_TYPES[:3]
_TEXT = _COLUMN_TYPES[-1]
# Set `lineSep` explicitly: with auto-detection, Spark also normalizes CRLFs inside quoted fields.
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "multiLine": True,
    "escape": "\\",
    "lineSep": "\n",
}
# The name contains the delimiter, so it is unlikely to collide with a source column.
_FILE_NO_COLUMN = "file;no"
_OUTPUTS_SCHEMA = (
    "part string, output_name string, names array<string>, kinds array<string>"
)

_Schema = tuple[tuple[str, _ColumnType], ...]


@dataclass(frozen=True)
class CsvConversion:
    """Result of a CSV conversion, with output names grouped by schema."""

    spark: SparkSession
    folder: LandingFolder
    outputs: dict[_Schema, list[str]]

    def profile(self) -> DataFrame:
        """Read the outputs and return each column's type category, counts and value checksum."""
        metadata_rows = []
        scans = [self.spark.sql("SELECT '' AS part, array('') AS cells LIMIT 0")]
        for schema, names in self.outputs.items():
            paths = ensure_readable_paths(self.spark, self.folder, names)
            names_and_kinds = [name for name, _ in schema], [
                dtype.kind for _, dtype in schema
            ]
            metadata_rows += [
                (_basename(path), name, *names_and_kinds)
                for path, name in zip(paths, names)
            ]
            scans.append(_read_outputs(self.spark, paths, schema))
        is_numeric = "kinds[i] IN ('integer', 'fractional')"
        return (
            reduce(DataFrame.union, scans)
            .selectExpr("part", "posexplode(cells) AS (i, value)")
            .groupBy("part", "i")
            .agg(
                F.count("*").alias("rows"),
                F.count("value").alias("filled"),
                F.count_distinct("value").alias("different"),
                F.expr("sum(abs(try_cast(value AS double))) AS abs_sum"),
                F.expr("sum(length(value)) AS chars"),
            )
            .join(
                self.spark.createDataFrame(metadata_rows, _OUTPUTS_SCHEMA).selectExpr(
                    "*", "posexplode(names) AS (i, column_name)"
                ),
                ["part", "i"],
                "right",
            )
            .selectExpr(
                "output_name",
                "i + 1 AS column_no",
                "column_name",
                "kinds[i] AS kind",
                "zeroifnull(rows) AS row_count",
                "zeroifnull(rows - filled) AS null_count",
                "zeroifnull(different) AS distinct_count",
                f"if({is_numeric}, zeroifnull(abs_sum), NULL) AS abs_sum",
                "if(kinds[i] = 'text', zeroifnull(chars), NULL) AS text_chars",
            )
        )


def convert_csv_folder(spark: SparkSession, folder: str) -> CsvConversion:
    """Convert each top-level `x.csv` to a sibling `x.parquet`, overwriting any existing output.

    Empty and missing fields become null, extra fields are dropped, and whitespace is preserved. An
    empty file (no header) produces no output, and its previous output is removed.
    """
    landing_folder = LandingFolder.at(spark, folder)
    outputs = defaultdict(list)
    with limit_listing_parallelism(spark):
        for names in pages(list_file_names(spark, landing_folder, ".csv")):
            for schema, converted_names in _convert(
                spark, landing_folder, names
            ).items():
                outputs[schema] += map(_output_name, converted_names)
    return CsvConversion(spark, landing_folder, dict(outputs))


def _convert(
    spark: SparkSession, folder: LandingFolder, names: list[str]
) -> dict[_Schema, list[str]]:
    headers = _read_headers(spark, folder, names)
    paths = dict(zip(headers, ensure_readable_paths(spark, folder, headers)))
    files_by_schema = _group_by_schema(spark, headers, paths) if headers else {}
    commit_outputs(
        spark,
        folder,
        {_output_name(name): None for name in names if name not in headers},
    )

    def write_group(group_id: int, schema: _Schema) -> None:
        _write(
            spark,
            folder,
            {name: paths[name] for name in files_by_schema[schema]},
            schema,
            group_id,
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(write_group, range(len(files_by_schema)), files_by_schema))
    return files_by_schema


def _read_headers(
    spark: SparkSession, folder: LandingFolder, names: list[str]
) -> dict[str, list[str]]:
    """Return the column names of each file that has a header."""

    def read_header(name: str) -> list[str]:
        with io.TextIOWrapper(
            folder.open(name), "utf-8-sig", "replace", newline=""
        ) as stream:
            return next(
                filter(None, csv.reader(stream, delimiter=";", escapechar="\\")), []
            )

    def read_header_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(read_header, batch.to_pylist()), pa.list_(pa.string()))

    headers_df = parallelize_names(spark, names).select(
        "name", F.arrow_udf(read_header_batch, "array<string>")("name")
    )
    return {
        name: _deduplicate_column_names(header)
        for name, header in headers_df.collect()
        if header
    }


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Replace empty names with `_c<index>` and append the index to case-insensitive duplicates."""
    names = [name or f"_c{i}" for i, name in enumerate(header)]
    name_counts = Counter(name.lower() for name in names)
    return [
        f"{name}{i}" if name_counts[name.lower()] > 1 else name
        for i, name in enumerate(names)
    ]


def _fields(spark: SparkSession, paths: list[str], num_columns: int) -> DataFrame:
    """Read the first `num_columns` fields as strings `c0`, `c1`, ..., with the file name as `part`."""
    schema = ", ".join(f"c{i} string" for i in range(num_columns + 1))
    # CRLF line endings leave a trailing CR on the last field, and blank lines parse as a lone CR.
    column_exprs = (
        f"nullif(if(c{i + 1} IS NULL AND endswith(c{i}, '\\r'),"
        f" left(c{i}, length(c{i}) - 1), c{i}), '') AS c{i}"
        for i in range(num_columns)
    )
    raw_df = spark.read.csv(paths, schema, **_CSV_OPTIONS).select("*", path_part(1))
    return raw_df.filter("NOT (c0 <=> '\\r' AND c1 IS NULL)").selectExpr(
        "part", *column_exprs
    )


def _group_by_schema(
    spark: SparkSession, headers: dict[str, list[str]], paths: dict[str, str]
) -> dict[_Schema, list[str]]:
    num_columns = max(map(len, headers.values()))
    when_clauses = " ".join(
        f"WHEN {dtype.test} THEN {1 << bit}" for bit, dtype in enumerate(_COLUMN_TYPES)
    )
    mask_exprs = (
        f"bit_or(CASE {when_clauses} ELSE 0 END)".replace("$", f"c{i}")
        for i in range(num_columns)
    )
    grouped_by_file = _fields(spark, list(paths.values()), num_columns).groupBy("part")
    type_masks = dict(
        grouped_by_file.agg(F.expr(f"array({', '.join(mask_exprs)}) AS seen")).collect()
    )
    files_by_schema = defaultdict(list)
    for name, header in headers.items():
        dtypes = map(
            _common_type, type_masks.get(_basename(paths[name]), [0] * num_columns)
        )
        files_by_schema[tuple(zip(header, dtypes))].append(name)
    return files_by_schema


def _common_type(mask: int) -> _ColumnType:
    """Resolve a type bitmask. Mixed numeric types use the widest; any other mix becomes string."""
    dtypes = [dtype for bit, dtype in enumerate(_COLUMN_TYPES) if mask >> bit & 1]
    return (
        dtypes[-1] if len(dtypes) == 1 or (dtypes and dtypes[-1] in _NUMBERS) else _TEXT
    )


def _write(
    spark: SparkSession,
    folder: LandingFolder,
    paths: dict[str, str],
    schema: _Schema,
    group_id: int,
) -> None:
    """Convert and publish files that share a schema. `paths` maps file names to readable paths."""
    cast_exprs = (
        f"CAST(c{i} AS {dtype.name}) AS {_quote_identifier(name)}"
        for i, (name, dtype) in enumerate(schema)
    )
    # Partition the staged output by a hash of the file name, so tasks don't need the file list.
    typed_df = _fields(spark, list(paths.values()), len(schema)).selectExpr(
        *cast_exprs, f"sha2(part, 224) AS {_quote_identifier(_FILE_NO_COLUMN)}"
    )
    staging_dir = write_to_staging(
        spark,
        folder,
        f"csv-{group_id}",
        typed_df.write.format("parquet").partitionBy(_FILE_NO_COLUMN),
    )
    digests = (sha224(_basename(path).encode()).hexdigest() for path in paths.values())
    partitions = [staging_dir / f"{_FILE_NO_COLUMN}={digest}" for digest in digests]
    if missing_partitions := [
        partition for partition in partitions if not partition.exists()
    ]:
        typed_df.drop(_FILE_NO_COLUMN).limit(0).write.parquet(
            str(staging_dir / "empty")
        )
        register_write(staging_dir / "empty")
        for partition in missing_partitions:
            folder.copy(
                f"{staging_dir.name}/empty",
                folder,
                f"{staging_dir.name}/{partition.name}",
            )
    commit_outputs(spark, folder, dict(zip(map(_output_name, paths), partitions)))
    staging_dir.remove()


def _read_outputs(
    spark: SparkSession, paths: Sequence[str], schema: _Schema
) -> DataFrame:
    schema_ddl = ", ".join(
        f"{_quote_identifier(name)} {dtype.name}" for name, dtype in schema
    )
    # Add zero to normalize -0.0 to 0.0, so these equal values cast to the same string.
    string_exprs = (
        f"string({_quote_identifier(name)}{' + 0' * (dtype.name == 'double')})"
        for name, dtype in schema
    )
    with limit_listing_parallelism(spark):
        df = spark.read.schema(schema_ddl).parquet(*paths)
    return df.select(path_part(2), F.expr(f"array({', '.join(string_exprs)}) AS cells"))


def _output_name(name: str) -> str:
    return name.replace(".csv", ".parquet")


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
