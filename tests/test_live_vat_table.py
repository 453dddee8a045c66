"""Tests that the streaming VAT table limits repeated scans and excludes superseded records."""

import random

import pytest

from tests.compare import collect_rows
from tests.rows import make_sale
from tests.tasks import record_tasks
from tests.test_streaming import stream_batches, delete_last_commit
from vatloom.plans.vat_table import read_master_data
from vatloom.session import override_conf
from vatloom.sources.schemas import LINES
from vatloom.streaming.history import History
from vatloom.streaming.vat import LiveVatTable


def open_table(spark, folder, tmp_path):
    return LiveVatTable(spark, f"{tmp_path}/table", read_master_data(spark, folder))


def collect_base_amounts(table):
    return sorted(
        collect_rows(table.read().select("OrderID", "VAT_BaseAmount_LocalCurrency"))
    )


def test_read_scans_each_record_once_with_minimal_shuffle(
    spark, empty_folder, tmp_path
):
    lines = [
        row
        for nr in range(4_000)
        for row in make_sale(nr if nr % 100 else 2**40 + nr, nr + 1)
    ]
    table = open_table(spark, empty_folder, tmp_path)
    stream_batches(
        spark, table, tmp_path / "inbox", LINES, lines[:6_004], lines[6_004:]
    )
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "2k"}
    with override_conf(spark, broadcast_conf), record_tasks(spark, tmp_path) as tasks:
        assert len(collect_rows(table.read())) == 4_000
    assert sum(task.rows_read for task in tasks) < 4_010
    assert sum(task.rows_shuffled for task in tasks) < 100


def test_memo_totals_do_not_rescan_batch_invoices(spark, empty_folder, tmp_path):
    lines = [
        row
        for nr in range(25_000)
        for row in make_sale(nr, jrntp="S" if nr % 10 else "M")
    ]
    table = open_table(spark, empty_folder, tmp_path)
    with record_tasks(spark, tmp_path) as tasks:
        stream_batches(spark, table, tmp_path / "inbox", LINES, lines)
    # Expect three full scans: one each to store, count and group the lines.
    assert sum(task.rows_read for task in tasks) < 3.5 * len(lines)
    assert table.read().count() == 25_000


def test_failure_during_batch_replay_does_not_expose_superseded_records(
    spark, empty_folder, tmp_path, monkeypatch
):
    def failing_write(batch, rows):
        History.write(
            table._revised, batch, rows.selectExpr("bigint(raise_error('stopped')) nr")
        )

    table = open_table(spark, empty_folder, tmp_path)
    for lines in (make_sale(1)[:1], make_sale(1)[1:]):
        stream_batches(spark, table, tmp_path / "inbox", LINES, lines)
    delete_last_commit(tmp_path / "table")
    monkeypatch.setattr(table._revised, "write", failing_write)
    with pytest.raises(Exception, match="stopped"):
        stream_batches(spark, table, tmp_path / "inbox", LINES)
    assert collect_base_amounts(table) == [(1, 100)]


def test_resumes_table_created_without_revision_history(
    spark, empty_folder, tmp_path, monkeypatch
):
    table = open_table(spark, empty_folder, tmp_path)
    write_records = table._records.write
    with monkeypatch.context() as patch:
        patch.setattr(table._revised, "write", lambda *_: None)
        patch.setattr(
            table._records, "write", lambda batch, rows, **_: write_records(batch, rows)
        )
        stream_batches(
            spark,
            table,
            tmp_path / "inbox",
            LINES,
            make_sale(1)[:1] + make_sale(2, 200),
        )
    stream_batches(spark, table, tmp_path / "inbox", LINES, make_sale(1)[1:])
    assert collect_base_amounts(table) == [(1, 100), (2, 200)]
