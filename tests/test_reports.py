"""Tests for reports and related jobs, using inputs small enough to verify by hand."""

import os
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.rows import COMPANY, make_df, make_line, make_party, make_sale, write_folder
from vatloom.audit.completeness import find_number_gaps
from vatloom.cli import main
from vatloom.jobs import compaction
from vatloom.jobs.compaction import LedgerHistory
from vatloom.jobs.export import export_vat_table_query
from vatloom.jobs.intake import ingest_audit_file
from vatloom.plans.deliveries import vat_table_changes_query
from vatloom.plans.views import create_views
from vatloom.reports.filing import declared_lines, deductible_proportion, file_returns
from vatloom.reports.foreign_trade import trade_flows
from vatloom.reports.vat_returns import vat_return_corrections
from vatloom.sources.schemas import (
    AUDIT_FILE_TABLES,
    DELIVERIES,
    HEADER,
    PARTIES,
    VAT_RULES,
)
from vatloom.sources.tables import InputError

RULES = [
    dict(zip(VAT_RULES.columns, rule))
    for rule in [
        ("S21", "sale", "standard", "A1"),
        ("S00", "sale", "exempt", "A3"),
        ("P21", "purchase", "standard", "D1"),
        ("PEU", "purchase", "reverse_charge", "C1", 21),
    ]
]
QUARTER_LINES = [
    *make_sale(1, 300),
    make_line(2, 80000, "C", 100, vatid="S00"),
    make_line(3, 40000, "D", 100, "M", vatid="P21", vatamnt=21, vatamnttp="D"),
    make_line(4, 40000, "D", "50.50", "P", vatid="PEU"),
    make_line(5, 80000, "C", 7, vatid="new"),
]


def with_work_date(rows, day):
    return [row | {"workdate": date(2025, 1, day)} for row in rows]


def test_filing_is_partitioned_by_quarter_and_overwritten_on_rerun(spark, tmp_path):
    rules_df = make_df(spark, RULES, VAT_RULES)
    file_returns(
        make_df(spark, make_sale(9, trdt=date(2020, 1, 1))), rules_df, str(tmp_path)
    )
    filing = file_returns(
        make_df(spark, QUARTER_LINES + make_sale(6, trdt=None)), rules_df, str(tmp_path)
    )
    quarter_start = date(2024, 1, 1)
    assessed_vat = Decimal("10.61")
    expected = [
        (quarter_start, "A1", 1, 300, 63, 0, 42),
        (quarter_start, "A3", 1, 100, 0, 0, 42),
        (quarter_start, "D1", 1, 100, 0, 21, 42),
        (quarter_start, "C1", 1, Decimal("50.50"), assessed_vat, assessed_vat, 42),
        (quarter_start, None, 1, 7, 0, 0, 42),
        (None, "A1", 1, 100, 21, 0, 21),
    ]
    assert_same_rows(collect_rows(filing.returns), expected)
    reasons = collect_rows(filing.review.select("nr", "reason"))
    assert sorted(reasons) == [(5, "no_rule_for_code"), (6, "no_date")]
    assert sorted(os.listdir(tmp_path)) == ["returns", "review"]
    assert len(list(tmp_path.glob("returns/quarter_start=*"))) == 2


def test_input_vat_is_deductible_by_the_taxed_share_of_turnover(spark):
    declared_df = declared_lines(
        make_df(spark, QUARTER_LINES), make_df(spark, RULES, VAT_RULES)
    )
    expected = (2024, 300, 100, 0.75, Decimal("31.61"), Decimal("23.71"), 1)
    assert collect_rows(deductible_proportion(declared_df)) == [expected]


def test_table_changes_and_return_corrections_use_latest_delivered_versions(
    spark, tmp_path
):
    lines = make_sale(1, 100) + make_sale(2, 200)
    deliveries = with_work_date(make_sale(1, 999), 5) + with_work_date(
        make_sale(1, 150) + make_sale(2, 200) + make_sale(3, 10), 6
    )
    folder = write_folder(tmp_path, transaction_lines=lines, line_deliveries=deliveries)
    changes_df = vat_table_changes_query(spark, folder)
    actual = collect_rows(changes_df.select("change", "VAT_BaseAmount_LocalCurrency"))
    assert sorted(actual) == [("added", 10), ("added", 150), ("removed", 100)]
    (row,) = vat_return_corrections(
        make_df(spark, lines), make_df(spark, deliveries, DELIVERIES)
    ).collect()
    assert (row.base_before, row.base_after, row.vat_change) == (
        300,
        360,
        Decimal("12.60"),
    )


def test_goods_flow_from_the_seller_to_the_buyers_delivery_country(spark):
    foreign_customer = make_party("D1", custbillingcountry="DE", custtranscountry="AT")
    parties_df = make_df(
        spark, [make_party("H1", "Example Works"), foreign_customer], PARTIES
    )
    lines_df = make_df(
        spark, make_sale(1) + make_sale(2) + make_sale(3, custsupid="unlisted")
    )
    flows_df = trade_flows(lines_df, parties_df, make_df(spark, [COMPANY], HEADER))
    assert sorted(row[2:] for row in collect_rows(flows_df)) == [
        ("Error", "Error", "S21", 1, 100, 21),
        ("NL", "AT", "S21", 2, 200, 42),
    ]


def test_finds_gaps_between_booked_numbers(spark):
    booked_df = make_df(spark, [row for nr in (1, 2, 6, 8) for row in make_sale(nr)])
    deliveries_df = make_df(
        spark,
        with_work_date(make_sale(3) + make_sale(5) + make_sale(6) + make_sale(20), 5),
        DELIVERIES,
    )
    assert sorted(collect_rows(find_number_gaps(booked_df, deliveries_df))) == [
        (3, 5, 3, 2),
        (7, 7, 1, 0),
    ]


def test_views_read_from_most_recently_opened_folder(spark, tmp_path, capsys):
    create_views(
        spark, write_folder(tmp_path / "a", transaction_lines=make_sale(1, 100))
    )
    other_folder = write_folder(tmp_path / "b", transaction_lines=make_sale(1, 200))
    assert (
        main(
            [
                "sql",
                other_folder,
                "SELECT xg.saldo - xa.saldo FROM xg JOIN xa USING (nr)",
            ]
        )
        == 0
    )
    assert "42.00" in capsys.readouterr().out


def test_schema_variant_ingests_and_exports_like_the_original(spark, tmp_path):
    tables = {
        "transaction_lines": make_sale(1, jrndesc="Sales"),
        "general_ledger": [{"accid": 7}],
    }
    original, variant = (
        write_folder(tmp_path / name, **tables) for name in ("original", "other")
    )
    for table in AUDIT_FILE_TABLES:
        arrow_table = pq.read_table(f"{original}/{table.name}.parquet")
        narrower_types = {"accid": pa.int32(), "amnt": pa.decimal128(9, 2)}
        columns = {
            name.removeprefix("jrn" * (name == "jrndesc"))
            .upper(): arrow_table[name]
            .cast(dtype)
            for name in arrow_table.column_names
            for dtype in [narrower_types.get(name, arrow_table[name].type)]
        }
        pq.write_table(
            pa.table(columns | {"REMARK": arrow_table[0]}),
            f"{variant}/{table.name}.parquet",
        )

    report_df = ingest_audit_file(spark, variant, f"{tmp_path}/loaded").filter(
        "action = 'widened'"
    )
    assert sorted(row.source_column for row in report_df.collect()) == [
        "ACCID",
        "ACCID",
        "AMNT",
    ]
    for name in (f"{table.name}.parquet" for table in AUDIT_FILE_TABLES):
        assert pq.read_table(f"{tmp_path}/loaded/{name}") == pq.read_table(
            f"{original}/{name}"
        )
    exported = [
        collect_rows(export_vat_table_query(spark, folder))
        for folder in (original, variant)
    ]
    assert exported[0] == exported[1] != []

    pq.write_table(pa.table({"ACCID": [1.5]}), f"{variant}/general_ledger.parquet")
    with pytest.raises(
        InputError, match="accid is double, not bigint; missing column accdesc"
    ):
        ingest_audit_file(spark, variant, f"{tmp_path}/refused")
    assert not (tmp_path / "refused").exists()


def test_compaction_is_crash_safe_and_retryable(spark, tmp_path, monkeypatch):
    def collect_base_amounts():
        return sorted(
            row.amnt for row in history.read().filter("accid = 80000").collect()
        )

    def simulate_failure(*_):
        raise OSError("stopped")

    lines_df = make_df(spark, make_sale(1, 100) + make_sale(2, 200))
    deliveries = (
        with_work_date(make_sale(1, 110), 5)
        + with_work_date(make_sale(1, 120), 6)
        + with_work_date(make_sale(2, 210), 9)
    )
    history = LedgerHistory(spark, str(tmp_path))
    history.catch_up(lines_df, make_df(spark, deliveries, DELIVERIES))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(compaction, "retire", simulate_failure)
        history.compact(date(2025, 1, 6))
    assert collect_base_amounts() == [120, 200, 210]

    assert main(["compact", str(tmp_path), "2025-01-06"]) == 0
    history.catch_up(lines_df, make_df(spark, deliveries, DELIVERIES))
    assert collect_base_amounts() == [120, 200, 210]
    assert os.listdir(tmp_path) == ["compaction-000002"]
