"""Tests that ingestion profiling counts are exact on edge cases and keep per-task load low."""

from datetime import date

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_line, make_party, make_sale, read_rows, write_folder
from tests.tasks import record_tasks
from vatloom.jobs.intake import ingest_audit_file
from vatloom.session import override_conf
from vatloom.sources.schemas import AUDIT_FILE_TABLES

LINE_COUNT = 200_000
UNIQUE_COLUMNS = ("nr", "transnr", "amnt", "transdesc", "docref", "invref")


@pytest.fixture(scope="module")
def varied_folder(tmp_path_factory):
    lines = [
        make_line(
            n,
            80000,
            "C",
            n,
            transnr=f"{n}",
            transdesc=f"T{n}",
            docref=f"D{n}",
            invref=f"I{n}",
        )
        for n in range(LINE_COUNT)
    ]
    return write_folder(tmp_path_factory.mktemp("varied"), transaction_lines=lines)


def test_counts_are_exact_for_nulls_duplicates_boundary_values_and_empty_tables(
    spark, tmp_path
):
    # Synthetic lines with values that could be conflated with each other or with null.
    amounts = [None, 0, "0.01", "-0.01", "9999999999999999.98", "9999999999999999.99"]
    lines = [
        *make_sale(1) * 2,
        {"nr": 0},
        *(make_line(2**63 - 1, -(2**63), "D", amount) for amount in amounts),
        *(
            make_line(2**63 - 2, 0, text, 1, docref=text)
            for text in (None, "", " ", "0", "a", "A")
        ),
        *(
            make_line(3, None, "C", 1, trdt=day)
            for day in (None, date(1970, 1, 1), date(9999, 12, 31))
        ),
    ]
    parties = [make_party("D1"), make_party("D1"), make_party("D1", ""), {}]
    source = write_folder(
        tmp_path / "source", transaction_lines=lines, customer_supplier=parties
    )

    expected = [
        (table.name, name, len(values), values.count(None), len(set(values) - {None}))
        for table in AUDIT_FILE_TABLES
        for name in table.columns
        for values in [[row[name] for row in read_rows(source, table)]]
    ]
    report_df = ingest_audit_file(spark, source, f"{tmp_path}/loaded").drop(
        "source_column", "action"
    )
    assert_same_rows(collect_rows(report_df), expected)


def test_distinct_counts_use_bounded_memory_per_value(spark, varied_folder, tmp_path):
    with record_tasks(spark, tmp_path) as tasks:
        report_rows = ingest_audit_file(
            spark, varied_folder, f"{tmp_path}/loaded"
        ).collect()
    unique_columns = {
        row.column_name for row in report_rows if row.distinct_count == LINE_COUNT
    }
    assert unique_columns == set(UNIQUE_COLUMNS)
    assert max(task.peak_bytes for task in tasks) < 200 * LINE_COUNT * len(
        UNIQUE_COLUMNS
    )
    assert not any(task.spilled_bytes for task in tasks)


def test_single_file_ledger_is_profiled_across_many_tasks(
    spark, varied_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr("vatloom.sources.partitioned._MAX_TASK_BYTES", 1 << 20)
    scaled_down_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    original_conf = spark.conf.getAll
    with override_conf(spark, scaled_down_conf), record_tasks(spark, tmp_path) as tasks:
        ingest_audit_file(spark, varied_folder, f"{tmp_path}/loaded").collect()
    value_count = LINE_COUNT * len(UNIQUE_COLUMNS)
    assert max(task.rows_shuffled for task in tasks) < value_count / 3
    assert max(task.rows_received for task in tasks) < value_count / 10
    assert spark.conf.getAll == original_conf
