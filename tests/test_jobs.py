"""Tests for job outputs on disk: naming, reruns and failure recovery."""

import os
from contextlib import suppress
from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward import WORK_DATES
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.rows import (
    COMPANY,
    get_file_mtimes,
    make_df,
    make_line,
    make_sale,
    to_arrow,
    write_company,
    write_files,
)
from vatloom.jobs.backfill import YearlyVatTable
from vatloom.jobs.export import export_vat_table
from vatloom.jobs.incremental import StoredLedger, StoredVatTable
from vatloom.jobs.layout import Layout
from vatloom.jobs.many_companies import export_companies, read_exports
from vatloom.jobs.validation import validate_ledger
from vatloom.plans.vat_table import VAT_TABLE_SCHEMA, read_master_data
from vatloom.sources.hadoop import HadoopPath
from vatloom.sources.publish import publish_csv, publish_parquet, read_published_csv
from vatloom.sources.schemas import DELIVERIES, LINES
from vatloom.sources.tables import InputError, read_deliveries, read_lines, table_path
from vatloom.specs import load_spec_sql

WORK_DATE = date(2025, 1, 2)
UPLOAD_DATE = date(2025, 1, 3)


def test_publish_overwrites_table_and_stale_staging_data(spark, tmp_path):
    publish_parquet(spark.range(3).toDF("earlier"), str(tmp_path), "table")
    spark.range(4).toDF("leftover").write.parquet(f"{tmp_path}/tmp_table")
    output_path = publish_parquet(spark.range(2), str(tmp_path), "table")
    assert os.listdir(tmp_path) == ["table"]
    assert_same_rows(
        collect_rows(spark.read.parquet(output_path, mergeSchema=True)), [(0,), (1,)]
    )


def fail_on_nth_rename(monkeypatch, n, on_rename=lambda: None):
    """Simulate a crash by raising OSError from the nth rename (1-based) onwards."""
    original_move_to = HadoopPath.move_to
    rename_counter = count(1)

    def move_or_fail(source, target):
        if next(rename_counter) >= n:
            raise OSError("stopped")
        original_move_to(source, target)
        on_rename()

    monkeypatch.setattr(HadoopPath, "move_to", move_or_fail)


@pytest.mark.parametrize("stop, shown", [(1, []), (2, [None]), (3, [None, 50])])
def test_publish_never_exposes_partial_table(spark, tmp_path, monkeypatch, stop, shown):
    def count_visible_rows():
        return (
            pq.read_table(output_path).num_rows if os.path.exists(output_path) else None
        )

    output_path = publish_parquet(spark.range(3), str(tmp_path), "table")
    observed_counts = []
    with monkeypatch.context() as patch, suppress(OSError):
        fail_on_nth_rename(
            patch, stop, lambda: observed_counts.append(count_visible_rows())
        )
        publish_parquet(spark.range(50), str(tmp_path), "table")
    assert observed_counts == shown
    publish_parquet(spark.range(7), str(tmp_path), "table")
    assert count_visible_rows() == 7
    assert os.listdir(tmp_path) == ["table"]


def test_publish_backs_up_externally_written_partitioned_table(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS odd").write.parquet(
        f"{tmp_path}/t", None, "odd"
    )
    assert (
        spark.read.parquet(publish_parquet(spark.range(1), str(tmp_path), "t")).count()
        == 1
    )
    (backup_path,) = tmp_path.glob(".t.replaced-*")
    assert pq.read_table(backup_path).num_rows == 4


def test_failed_job_preserves_previous_table(spark, tmp_path):
    output_path = publish_parquet(spark.range(3), str(tmp_path), "table")
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        publish_parquet(failing_df, str(tmp_path), "table")
    assert spark.read.parquet(output_path).count() == 3


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    output_path = publish_parquet(spark.range(3), str(tmp_path), "table")
    publish_parquet(
        spark.read.parquet(output_path).filter("id > 0"), str(tmp_path), "table"
    )
    assert_same_rows(collect_rows(spark.read.parquet(output_path)), [(1,), (2,)])


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_publish_rejects_empty_or_path_like_output_names(spark, tmp_path, name):
    for publish in (publish_parquet, publish_csv):
        with pytest.raises(ValueError, match="plain name"):
            publish(spark.range(1), str(tmp_path), name)


@pytest.mark.parametrize("publish", [publish_parquet, publish_csv])
def test_publish_refuses_to_overwrite_unrelated_files(spark, tmp_path, publish):
    write_files(tmp_path, {"ledger/part-00000.csv": "1", "ledger/notes.txt": "keep"})
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(InputError, match="not an earlier output"):
        publish(spark.range(1), str(tmp_path), "ledger")
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_csv_part_files_have_headers_and_are_overwritten_on_rerun(spark, tmp_path):
    publish_csv(spark.range(50), str(tmp_path), "out.csv")
    df = spark.range(0, 2, 1, 2).selectExpr(
        "id", "1.50 AS amount", "DATE'2024-03-01' AS day"
    )
    publish_csv(df, str(tmp_path), "out.csv", separator=";")
    assert sorted(path.read_text() for path in tmp_path.glob("out.csv/part-*")) == [
        f"id;amount;day\n{row_id};1.50;2024-03-01\n" for row_id in (0, 1)
    ]


def test_export_publishes_both_formats_and_reports_issues_without_failing(
    spark, tmp_path
):
    layout = Layout.under(str(tmp_path))
    write_company(layout, "demo", WORK_DATE, make_sale(9))
    export_vat_table(spark, layout, "demo", WORK_DATE, UPLOAD_DATE)
    write_company(
        layout, "demo", WORK_DATE, [*make_sale(1), make_line(1, 15010, "C", 1)]
    )
    export = export_vat_table(spark, layout, "demo", WORK_DATE, UPLOAD_DATE)

    assert sorted(os.listdir(tmp_path / "gold_demo/source/2025-01-03")) == [
        "VAT_Table_Output_2025-01-03_demo",
        "VAT_Table_Output_2025-01-03_demo.csv",
    ]
    assert collect_rows(export.table.select("OrderID")) == [(1,), (1,)]
    csv_df = read_published_csv(spark, export.csv_path, VAT_TABLE_SCHEMA)
    assert_same_rows(collect_rows(csv_df), collect_rows(export.table))
    assert [(total.amnttp, total.difference) for total in export.totals] == [
        ("C", 1),
        ("D", 0),
    ]
    assert collect_rows(export.duplicate_keys) == [(12, "S", 2)]


def test_export_writes_nothing_without_exactly_one_header_row(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    write_company(layout, "demo", WORK_DATE, make_sale(1), company_header=[])
    with pytest.raises(InputError, match="exactly one row"):
        export_vat_table(spark, layout, "demo", WORK_DATE, UPLOAD_DATE)
    assert os.listdir(tmp_path) == ["silver_demo"]


def test_company_exports_are_isolated_and_failures_are_reported(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    write_company(layout, "a", WORK_DATE, make_sale(1, 100))
    write_company(layout, "a b", WORK_DATE, make_sale(1, 200))
    write_company(layout, "dormant", WORK_DATE, [])
    write_company(
        layout, "twice", WORK_DATE, make_sale(1), company_header=[COMPANY] * 2
    )
    write_company(layout, "mistyped", WORK_DATE, [])
    wrong_type_table = to_arrow(LINES, make_sale(1)).set_column(
        0, "nr", pa.array(["1"] * 3)
    )
    pq.write_table(wrong_type_table, layout.input_path("mistyped", WORK_DATE, LINES))

    names = ["a", "a b", "dormant", "twice", "mistyped", "absent"]
    exports = export_companies(spark, layout, names, WORK_DATE, UPLOAD_DATE)
    assert list(exports.published) == names[:3]
    assert "exactly one row" in exports.failed["twice"]
    assert "nr is string" in exports.failed["mistyped"]
    assert "can't be read" in exports.failed["absent"]
    exported_df = read_exports(spark, exports.published).select(
        "folder_name", "VAT_BaseAmount_LocalCurrency", "VAT_Group", "Ship_to_Name"
    )
    assert sorted(collect_rows(exported_df)) == [
        ("a", 100, "code of a", "customer of a"),
        ("a b", 200, "code of a b", "customer of a b"),
    ]

    mtimes_before = get_file_mtimes(tmp_path / "gold_a b")
    write_company(layout, "a", WORK_DATE, make_sale(2))
    rerun_exports = export_companies(
        spark, layout, ["a", "mistyped"], WORK_DATE, UPLOAD_DATE
    )
    assert collect_rows(
        read_exports(spark, rerun_exports.published).select("OrderID")
    ) == [(2,)]
    assert get_file_mtimes(tmp_path / "gold_a b") == mtimes_before


def test_backfill_streams_rows_to_disk_without_buffering(spark, tmp_path, monkeypatch):
    def generate_two_year_batches(_):
        posting_dates = pa.array([date(2023, 1, 1), date(2024, 1, 1)] * 20_000)
        for _ in range(50):
            part_file_counts = pa.repeat(
                len(list(tmp_path.rglob("part-*"))), len(posting_dates)
            )
            yield pa.record_batch(
                {"PostingDate_Invoice": posting_dates, "files_begun": part_file_counts}
            )

    schema = "PostingDate_Invoice date, files_begun long"
    vat_df = spark.range(1, numPartitions=1).mapInArrow(
        generate_two_year_batches, schema
    )
    monkeypatch.setattr("vatloom.jobs.backfill.vat_table", lambda *_: vat_df)
    original_conf = spark.conf.getAll
    years = YearlyVatTable(spark, str(tmp_path)).backfill(
        make_df(spark, make_sale(1)), None
    )
    assert years == ["2023", "2024"]
    grouped_by_year = spark.read.parquet(str(tmp_path)).groupBy("year")
    counts_df = grouped_by_year.agg(F.count("*"), F.max("files_begun"))
    assert_same_rows(
        collect_rows(counts_df), [(2023, 1_000_000, 2), (2024, 1_000_000, 2)]
    )
    assert spark.conf.getAll == original_conf


def test_backfill_writes_all_rows_when_partitions_exceed_open_file_limit(
    spark, empty_folder, tmp_path
):
    lines = [
        row
        for nr in range(60)
        for row in make_sale(nr, trdt=date(1990 + nr % 30, 1, 1))
    ]
    table = YearlyVatTable(spark, str(tmp_path))
    table.backfill(make_df(spark, lines), read_master_data(spark, empty_folder))
    published_rows = collect_rows(table.read().select("OrderID", "FinancialYear"))
    assert_same_rows(published_rows, [(nr, 1990 + nr % 30) for nr in range(60)])
    assert len(table.complete_years()) == 30


def test_spark_job_count_does_not_grow_with_company_count(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    sc = spark.sparkContext

    def count_export_jobs(names):
        for name in names:
            write_company(layout, name, WORK_DATE, make_sale(1))
        sc.setLocalProperty("spark.jobGroup.id", names)
        export_companies(spark, layout, list(names), WORK_DATE, UPLOAD_DATE)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(names))

    # With adaptive query execution, the job count can vary slightly between runs.
    assert count_export_jobs("ab") + 2 >= count_export_jobs("abcdefghijkl")


def test_ledger_handles_out_of_order_and_duplicate_deliveries_across_compaction(
    spark, awkward_folder, tmp_path
):
    deliveries_df = read_deliveries(spark, awkward_folder)
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.initialize(read_lines(spark, awkward_folder))
    assert ledger.apply_delivery(deliveries_df, WORK_DATES[2]) == [WORK_DATES[2]]
    assert ledger.apply_delivery(deliveries_df, WORK_DATES[2]) == []
    ledger.compact()
    assert ledger.catch_up(deliveries_df) == WORK_DATES[:2]
    assert_matches_sql(ledger.read(), load_spec_sql("current_ledger"), awkward_folder)
    ledger.compact()
    assert all("/snapshots/" in path for path in ledger.read().inputFiles())
    assert_matches_sql(ledger.read(), load_spec_sql("current_ledger"), awkward_folder)


def test_partially_written_delivery_is_invisible_until_restart_completes_it(
    spark, tmp_path
):
    delivery_df = make_df(spark, make_sale(1, 200, workdate=WORK_DATES[0]), DELIVERIES)
    ledger = StoredLedger(spark, str(tmp_path))
    ledger.initialize(make_df(spark, make_sale(1, 100)))
    partial_df = delivery_df.limit(1).withColumn("placeholder", F.lit(False))
    partial_df.write.parquet(f"{tmp_path}/changes/version=20250106")
    assert sorted(row.amnt for row in ledger.read().collect()) == [21, 100, 121]

    StoredLedger(spark, str(tmp_path)).catch_up(delivery_df)
    assert sorted(row.amnt for row in ledger.read().collect()) == [42, 200, 242]


def test_delivery_updates_only_its_records_without_rewriting_files(
    spark, small_folder, tmp_path
):
    table = StoredVatTable(spark, str(tmp_path), read_master_data(spark, small_folder))
    table.initialize(
        make_df(
            spark,
            make_sale(1, 100) + make_sale(2, 200, jrntp="M") + make_sale(2**40, 300),
        )
    )
    mtimes_before = get_file_mtimes(tmp_path)
    delivered_lines = (
        make_sale(2, jrntp="M", vatid=None) + make_sale(2**40, 400) + make_sale(3, 500)
    )
    deliveries_df = make_df(
        spark, [row | {"workdate": WORK_DATE} for row in delivered_lines], DELIVERIES
    )
    table.apply_delivery(deliveries_df, WORK_DATE)

    amounts_df = table.read().select("VAT_BaseAmount_LocalCurrency")
    assert sorted(collect_rows(amounts_df)) == [(100,), (400,), (500,)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_union_of_accepted_and_quarantined_lines_equals_input(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        result = validate_ledger(
            spark, table_path(awkward_folder, LINES), str(tmp_path)
        )
    assert sorted(os.listdir(tmp_path)) == ["accepted", "quarantine"]
    combined_df = result.accepted.union(result.quarantine.drop("reasons"))
    assert_matches_sql(combined_df, load_spec_sql("ledger_lines"), awkward_folder)


@pytest.mark.parametrize(
    "damage, message",
    [
        (lambda lines: lines.drop_columns("vatid"), "missing column vatid"),
        (lambda lines: lines.append_column("note", lines["nr"]), "extra column note"),
        (
            lambda lines: lines.set_column(0, "nr", lines["jrntp"]),
            "nr is string, not bigint",
        ),
    ],
)
def test_schema_mismatch_raises_descriptive_error(spark, tmp_path, damage, message):
    pq.write_table(damage(to_arrow(LINES, make_sale(1))), tmp_path / "lines.parquet")
    with pytest.raises(InputError, match=message):
        validate_ledger(spark, f"{tmp_path}/lines.parquet", f"{tmp_path}/out")


def test_validation_accepts_source_column_aliases(spark, tmp_path):
    expected_table = to_arrow(LINES, make_sale(1, jrndesc="Sales"))
    renamed_table = expected_table.rename_columns({"jrndesc": "desc", "accid": "accID"})
    pq.write_table(renamed_table, tmp_path / "lines.parquet")
    accepted_df = validate_ledger(
        spark, f"{tmp_path}/lines.parquet", f"{tmp_path}/out"
    ).accepted
    assert accepted_df.toArrow().to_pylist() == expected_table.to_pylist()
