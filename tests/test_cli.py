from datetime import date

import pytest

from tests.compare import assert_matches_sql
from tests.rows import (
    make_line,
    make_sale,
    write_company,
    write_files,
    write_folder,
    write_table,
)
from vatloom.catalog import QUERIES
from vatloom.cli import main
from vatloom.jobs.incremental import StoredLedger
from vatloom.jobs.layout import Layout
from vatloom.sources.schemas import LINES
from vatloom.specs import load_spec_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_export_with_custom_trade_accounts(spark, tmp_path):
    write_company(
        Layout.under(str(tmp_path)),
        "demo",
        date(2025, 1, 2),
        [make_line(7, 17000, "D", 1)],
    )
    options = ["--upload-date", "2025-01-03", "--trade-accounts", "17000,36000"]
    assert main(["export", str(tmp_path), "demo", "2025-01-02", *options]) == 0
    output_path = (
        f"{tmp_path}/gold_demo/source/2025-01-03/VAT_Table_Output_2025-01-03_demo"
    )
    assert [row.OrderID for row in spark.read.parquet(output_path).collect()] == [7]


def test_invalid_input_logs_error_and_returns_exit_code_1(tmp_path, caplog):
    assert main(["export-many", str(tmp_path), "absent", "2025-01-02"]) == 1
    assert "not exported: absent" in caplog.text
    assert main(["query", "vat_return", str(tmp_path)]) == 1
    assert "holds none of the audit-file tables" in caplog.text


def test_query_prints_or_publishes_result(spark, small_folder, tmp_path, capsys):
    assert main(["query", "reconciled_totals", small_folder]) == 0
    assert "declared_total" in capsys.readouterr().out
    assert (
        main(["query", "vat_return", small_folder, "--out", f"{tmp_path}/return"]) == 0
    )
    published_df = spark.read.parquet(f"{tmp_path}/return")
    assert_matches_sql(published_df, load_spec_sql("vat_return"), small_folder)


def test_query_accepts_trade_accounts_and_reporting_date(spark, tmp_path):
    data_folder = write_folder(
        tmp_path / "data", transaction_lines=[make_line(1, 17000, "D", 5)]
    )
    options = ["--trade-accounts", "17000", "--reporting-date", "2024-03-11"]
    assert (
        main(
            ["query", "open_items", data_folder, *options, "--out", f"{tmp_path}/items"]
        )
        == 0
    )
    assert [
        row.age_days for row in spark.read.parquet(f"{tmp_path}/items").collect()
    ] == [10]


def test_help_lists_every_query_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


def test_update_applies_single_delivery_then_catches_up(spark, small_folder, tmp_path):
    command = ["update", "ledger", small_folder, str(tmp_path)]
    assert main([*command, "--work-date", "2025-02-03"]) == 0
    assert main([*command, "--compact"]) == 0
    ledger_df = StoredLedger(spark, str(tmp_path)).read()
    assert_matches_sql(ledger_df, load_spec_sql("current_ledger"), small_folder)


def test_convert_and_list_commands(tmp_path, capsys):
    folder = write_files(tmp_path, {"a.csv": "x\n1\n", "b.json": '[{"x": 1}]'})
    for command in ("convert-csv", "convert-json", "list"):
        assert main([command, folder]) == 0
    assert "a.parquet" in capsys.readouterr().out
    assert [part.read_bytes() for part in tmp_path.glob("b.json.csv/part-*")] == [
        b"x\n1\n"
    ]


def test_stream_processes_available_files_and_exits(spark, tmp_path):
    write_table(tmp_path / "inbox/1.parquet", LINES, make_sale(1))
    paths = [f"{tmp_path}/inbox", f"{tmp_path}/table", "--out", f"{tmp_path}/totals"]
    assert main(["stream", "vat_return", *paths]) == 0
    assert [
        row.vat_total for row in spark.read.parquet(f"{tmp_path}/totals").collect()
    ] == [21]
