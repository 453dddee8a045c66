"""Export the VAT tables of multiple companies in a single batch.

All folders are scanned together, and `folder_name` is part of every join key. Many small companies
therefore share a single Spark plan, while one large company can still use the whole cluster.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.jobs.layout import Layout, output_name
from vatloom.plans.vat_table import VAT_TABLE_SCHEMA, MasterData, vat_table
from vatloom.session import override_conf
from vatloom.sources.footers import validate_table_paths
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.partitioned import limit_partition_size, use_concurrent_writers
from vatloom.sources.publish import publish_parquet, publish_staged
from vatloom.sources.schemas import (
    HEADER,
    LINES,
    PARTIES,
    TEXT,
    VAT_CODES,
    TableDefinition,
    build_schema,
)
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.stored import empty_table
from vatloom.sources.swap import register_write
from vatloom.sources.tables import scan_table

log = logging.getLogger(__name__)

_COMPANY_KEYS = ("folder_name",)
_INPUT_TABLES = (LINES, PARTIES, VAT_CODES, HEADER)
# Use sort-based aggregation. Otherwise, both the partial and the final set aggregation buffer and
# sort their own copy of the task's rows.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


@dataclass(frozen=True)
class BatchExportResult:
    """Published table paths and failure reasons, each keyed by company folder name."""

    published: dict[str, str]
    failed: dict[str, str]


def export_companies(
    spark: SparkSession,
    layout: Layout,
    folder_names: Sequence[str],
    work_date: date,
    upload_date: date,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> BatchExportResult:
    """Publish each given company's VAT table as Parquet, leaving other companies' outputs intact.

    A company is reported and skipped if an input is missing or has an invalid schema, or if its
    header doesn't have exactly one row.
    """

    def read_input(table: TableDefinition, companies: Sequence[str]) -> DataFrame:
        paths = {name: layout.input_path(name, work_date, table) for name in companies}
        return _with_folder_name(scan_table(spark, table, *paths.values()), paths)

    companies = list(dict.fromkeys(folder_names))
    errors = (
        _find_input_errors(spark, layout, companies, work_date) if companies else {}
    )
    if readable_companies := [name for name in companies if name not in errors]:
        errors |= _find_header_errors(
            read_input(HEADER, readable_companies), readable_companies
        )
    for name, reason in errors.items():
        log.error("%s is skipped: %s", name, reason)
    valid_companies = [name for name in companies if name not in errors]
    if not valid_companies:
        return BatchExportResult({}, errors)

    lines, parties, vat_codes, header = (
        read_input(table, valid_companies) for table in _INPUT_TABLES
    )
    staging_path = new_scratch_path(spark, "companies")
    with limit_partition_size(lines, parties), override_conf(
        spark, _SORT_AGGREGATE_CONF
    ), use_concurrent_writers(spark):
        master_data = MasterData.prepare(parties, vat_codes, header, _COMPANY_KEYS)
        vat_df = vat_table(lines, master_data, accounts, shuffle_first=True)
        vat_df.write.partitionBy(*_COMPANY_KEYS).parquet(staging_path)
    staging_dir = register_write(HadoopPath(spark, staging_path))

    def publish_company(name: str) -> str:
        target = layout.output_folder(name, upload_date), output_name(name, upload_date)
        partition_dir = staging_dir / f"folder_name={name}"
        if partition_dir.exists():
            return publish_staged(spark, partition_dir, *target)
        return publish_parquet(empty_table(spark, VAT_TABLE_SCHEMA), *target)

    return BatchExportResult(_run_in_parallel(valid_companies, publish_company), errors)


def read_exports(spark: SparkSession, published_paths: Mapping[str, str]) -> DataFrame:
    """Read published VAT tables into one DataFrame, with `folder_name` as the first column."""
    if not published_paths:
        return empty_table(
            spark, build_schema(*build_schema(folder_name=TEXT), *VAT_TABLE_SCHEMA)
        )
    vat_df = spark.read.schema(VAT_TABLE_SCHEMA).parquet(*published_paths.values())
    return _with_folder_name(vat_df, published_paths)


def _run_in_parallel(
    companies: Sequence[str], func: Callable[[str], str]
) -> dict[str, str]:
    """Run a lightweight filesystem operation for each company in a thread pool."""
    with ThreadPoolExecutor() as pool:
        return dict(zip(companies, pool.map(func, companies)))


def _find_input_errors(
    spark: SparkSession, layout: Layout, companies: Sequence[str], work_date: date
) -> dict[str, str]:
    inputs = [
        (name, table, layout.input_path(name, work_date, table))
        for name in companies
        for table in _INPUT_TABLES
    ]
    errors_by_path = validate_table_paths(
        spark, {path: table for _, table, path in inputs}
    )
    return {
        name: errors_by_path[path] for name, _, path in inputs if path in errors_by_path
    }


def _find_header_errors(headers: DataFrame, companies: Sequence[str]) -> dict[str, str]:
    row_counts = dict.fromkeys(companies, 0) | dict(
        headers.groupBy(*_COMPANY_KEYS).count().collect()
    )
    return {
        name: f"company_header must have exactly one row, but has {count}"
        for name, count in row_counts.items()
        if count != 1
    }


def _with_folder_name(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Add `folder_name` based on each row's source file. All `paths` must have the same depth."""
    spark = df.sparkSession
    roots = [HadoopPath(spark, path).uri() for path in paths.values()]
    lookup_df = spark.createDataFrame(
        pa.table({"root": roots, "folder_name": list(paths)})
    )
    file_path = df.metadataColumn("_metadata").getField("file_path")
    root = F.substring_index(file_path, "/", roots[0].count("/") + 1)
    return (
        df.withColumn("root", root)
        .join(lookup_df, "root")
        .select(*_COMPANY_KEYS, *df.columns)
    )
