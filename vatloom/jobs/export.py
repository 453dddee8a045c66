"""Build, validate and publish the VAT table for one company's audit file folder."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from vatloom.audit.completeness import reconcile_totals
from vatloom.functions.accounts import DEFAULT_ACCOUNTS, Accounts
from vatloom.jobs.layout import Layout, output_name
from vatloom.plans.vat_table import (
    VAT_TABLE_SCHEMA,
    MasterData,
    duplicate_record_keys,
    vat_table,
)
from vatloom.sources import schemas
from vatloom.sources.publish import publish_csv, publish_parquet
from vatloom.sources.scratch import new_scratch_path
from vatloom.sources.tables import read_validated

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """Output paths and data quality results of an export. `table` reads the published Parquet."""

    parquet_path: str
    csv_path: str
    table: DataFrame
    totals: list[Row]
    duplicate_keys: DataFrame


def export_vat_table(
    spark: SparkSession,
    layout: Layout,
    folder_name: str,
    work_date: date,
    upload_date: date,
    accounts: Accounts = DEFAULT_ACCOUNTS,
) -> ExportResult:
    """Publish the VAT table of the work date's audit file as Parquet and pipe-delimited CSV.

    Raises `InputError` before writing anything if an input is missing or has an invalid schema, or
    if the header doesn't have exactly one row. Mismatches with the declared totals and duplicate
    record keys are logged and returned, but don't fail the job. The table is computed only once:
    the CSV export and the duplicate key check read the published Parquet.
    """

    def read_input(table: schemas.TableDefinition) -> DataFrame:
        return read_validated(
            spark, table, layout.input_path(folder_name, work_date, table)
        )

    lines = read_input(schemas.LINES)
    declared_totals = read_input(schemas.DECLARED_TOTALS)
    master_data = MasterData.prepare(
        read_input(schemas.PARTIES),
        read_input(schemas.VAT_CODES),
        read_input(schemas.HEADER),
    )
    # The VAT table doesn't use the chart of accounts, but an audit file is incomplete without it.
    read_input(schemas.CHART)
    totals = _report_totals(folder_name, lines, declared_totals)

    output_folder = layout.output_folder(folder_name, upload_date)
    name = output_name(folder_name, upload_date)
    parquet_path = publish_parquet(
        vat_table(lines, master_data, accounts), output_folder, name
    )
    published_df = spark.read.schema(VAT_TABLE_SCHEMA).parquet(parquet_path)
    csv_path = publish_csv(published_df, output_folder, f"{name}.csv")

    duplicate_keys = duplicate_record_keys(published_df)
    if duplicate_count := duplicate_keys.count():
        log.warning(
            "%s: %d (RecordID, DocumentType) keys are repeated",
            folder_name,
            duplicate_count,
        )
    return ExportResult(parquet_path, csv_path, published_df, totals, duplicate_keys)


def _report_totals(
    folder_name: str, lines: DataFrame, declared_totals: DataFrame
) -> list[Row]:
    totals = sorted(reconcile_totals(lines, declared_totals).collect())
    for row in totals:
        log.log(
            logging.INFO if row.agrees else logging.WARNING,
            "%s: side %s totals %s, declared %s",
            folder_name,
            row.amnttp,
            row.line_total,
            row.declared_total,
        )
    return totals


def export_vat_table_query(
    spark: SparkSession,
    folder: str,
    folder_name: str = "demo",
    work_date: date = date(2025, 1, 2),
    upload_date: date = date(2025, 1, 3),
) -> DataFrame:
    """Run a trial export of a data folder to scratch space and return the published table."""
    layout = Layout(
        source=folder + "/{table.name}.parquet",
        target=new_scratch_path(spark, "export") + "/{upload_date}",
    )
    return export_vat_table(spark, layout, folder_name, work_date, upload_date).table
