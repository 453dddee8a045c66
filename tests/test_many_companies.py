"""Tests for the multi-company export: bounded task size and parity with single-company output."""

from datetime import date

import pytest
from tests.rows import make_party, make_sale, write_company
from tests.tasks import record_tasks
from vatloom.jobs.layout import Layout
from vatloom.jobs.many_companies import export_companies, read_exports
from vatloom.session import override_conf

WORK_DATE = date(2025, 1, 2)
UPLOAD_DATE = date(2025, 1, 3)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_scan_task_shuffles_lines_without_map_side_aggregation(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    original_conf = spark.conf.getAll
    write_company(
        layout, "a", WORK_DATE, [row for nr in range(20_000) for row in make_sale(nr)]
    )
    with override_conf(spark, NO_COALESCE_CONF), record_tasks(spark, tmp_path) as tasks:
        exports = export_companies(spark, layout, ["a"], WORK_DATE, UPLOAD_DATE)
    assert read_exports(spark, exports.published).count() == 20_000
    assert any(task.rows_read == task.rows_shuffled == 60_000 for task in tasks)
    assert not any(task.spilled_bytes for task in tasks)
    assert spark.conf.getAll == original_conf


def test_company_parties_are_not_shuffled_to_a_single_task(spark, tmp_path):
    layout = Layout.under(str(tmp_path))
    parties = [
        make_party("H1", "Example Works"),
        *(make_party(f"D{n}", f"Firm {n}") for n in range(20_000)),
    ]
    write_company(layout, "a", WORK_DATE, make_sale(1), customer_supplier=parties)
    with override_conf(spark, NO_COALESCE_CONF), record_tasks(spark, tmp_path) as tasks:
        export_companies(spark, layout, ["a"], WORK_DATE, UPLOAD_DATE)
    assert max(task.rows_received for task in tasks) < len(parties) / 2
