"""Tests for approximate aggregates, suggestions on held-out lines, and anomaly detection."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.brute_force import is_base
from tests.compare import assert_same_rows, collect_rows
from tests.rows import make_df, make_line, make_party, make_sale, read_rows
from vatloom.models.forecast import vat_forecast
from vatloom.models.suggestions import (
    DEFAULT_LEARN_BEFORE,
    suggest_cost_accounts,
    suggest_cost_accounts_query,
    suggest_vat_codes,
    suggest_vat_codes_query,
)
from vatloom.models.unusual import detect_anomalous_bookings, unusual_bookings_query
from vatloom.reports.estimates import active_parties, amount_quantiles
from vatloom.sources.schemas import PARTIES
from vatloom.sources.tables import read_lines, read_parties, read_vat_codes

LATER_DATE = date(2024, 9, 1)


@pytest.fixture(scope="module")
def many_lines(awkward_folder):
    """Return the edge-case lines plus one group too large for a sketch to represent exactly."""
    large_group = [
        make_line(
            10_000 + n,
            80000,
            "C",
            n * 7919 % 100_003,
            vatid="S21",
            custsupid=f"P{n % 30_000}",
        )
        for n in range(60_000)
    ]
    return (
        read_rows(awkward_folder)
        + large_group
        + [make_line(1, 2500, "C", "9999999999999999.99")]
    )


def test_approx_distinct_counts_are_within_five_percent(spark, many_lines):
    groups = defaultdict(list)
    for row in many_lines:
        if row["trdt"] and row.get("vatid") is not None:
            for period in (f"{row['trdt']:%Y-%m}", f"{row['trdt']:%Y}", "all"):
                groups[row["vatid"], period].append(row)
    estimates = collect_rows(active_parties(make_df(spark, many_lines)))
    line_counts = [(*key, len(rows)) for key, rows in groups.items()]
    assert sorted(row[:3] for row in estimates) == sorted(line_counts)
    for vatid, period, _, party_count, transaction_count in estimates:
        for estimate, column in [(party_count, "custsupid"), (transaction_count, "nr")]:
            exact = len({row[column] for row in groups[vatid, period]} - {None})
            assert estimate == pytest.approx(exact, rel=0.05)


def test_quantiles_are_booked_amounts_within_rank_tolerance(spark, many_lines):
    groups = defaultdict(list)
    for row in many_lines:
        if (
            row["jrntp"] in ("P", "S")
            and is_base(row["accid"])
            and row["amnt"] is not None
        ):
            groups[row["jrntp"], row["accid"]].append(abs(Decimal(row["amnt"])))
    estimates = collect_rows(amount_quantiles(make_df(spark, many_lines)))
    assert len(estimates) == len(groups)
    for jrntp, accid, count, *quantiles, max_amount in estimates:
        values = sorted(groups[jrntp, accid])
        assert (count, max_amount) == (len(values), values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.002) * count + 1
            assert bisect_right(values, value) >= (probability - 0.002) * count - 1


def test_vat_code_suggestions_are_accurate_on_held_out_lines(spark, medium_folder):
    vat_codes_df = read_vat_codes(spark, medium_folder)
    rows = (
        suggest_vat_codes_query(spark, medium_folder)
        .join(vat_codes_df, "vatid")
        .collect()
    )
    assert sum(row.suggested_vatid == row.vatid for row in rows) / len(rows) > 0.9


def test_cost_account_suggestions_are_accurate_and_calibrated_on_held_out_lines(
    spark, medium_folder
):
    rows = suggest_cost_accounts_query(spark, medium_folder).collect()
    accuracy = sum(row.suggested_accid == row.accid for row in rows) / len(rows)
    assert accuracy > 0.75
    assert sum(row.confidence for row in rows) / len(rows) == pytest.approx(
        accuracy, abs=0.1
    )


def test_every_non_training_line_gets_a_vat_code_suggestion(spark, awkward_folder):
    def is_training_row(row):
        is_before_cutoff = row["trdt"] and row["trdt"] < DEFAULT_LEARN_BEFORE
        return is_before_cutoff and row["vatid"] in ("S21", "S00", "")

    lines = [row for row in read_rows(awkward_folder) if row["jrntp"] in ("P", "S")]
    expected = [
        row["nr"] for row in lines if is_base(row["accid"]) and not is_training_row(row)
    ]
    rows = suggest_vat_codes_query(spark, awkward_folder).collect()
    assert sorted(row.nr for row in rows) == sorted(expected)
    assert all(row.suggested_vatid in ("S21", "S00", "") for row in rows)
    assert all(0 < row.confidence <= 1 for row in rows)


def test_held_out_vat_columns_do_not_leak_into_suggestions(spark, small_folder):
    lines_df = read_lines(spark, small_folder)
    is_before_cutoff = F.col("trdt") < DEFAULT_LEARN_BEFORE
    masked_df = lines_df.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name))
            for name in ("vatid", "vatperc", "vatamnt", "vatamnttp")
        }
    )
    lookup_dfs = read_parties(spark, small_folder), read_vat_codes(spark, small_folder)
    with_vat, without_vat = (
        collect_rows(
            suggest_vat_codes(input_df, *lookup_dfs, DEFAULT_LEARN_BEFORE).drop("vatid")
        )
        for input_df in (lines_df, masked_df)
    )
    assert_same_rows(without_vat, with_vat)


def test_cost_account_suggestions_use_full_description_and_ignore_case(spark):
    training_lines = [make_line(1, 41000, "D", 1, "P", transdesc="office rent")] * 3
    training_lines += [make_line(2, 43000, "D", 1, "P", transdesc="copy paper")] * 2
    descriptions = [
        "copy paper",
        "  COPY Paper ",
        "filler " * 2000 + "copy paper",
        "",
        None,
    ]
    new_lines = [
        make_line(
            nr, 2000, "D", 1, "P", trdt=LATER_DATE, custsupid="unseen", transdesc=text
        )
        for nr, text in enumerate(descriptions)
    ]
    rows = sorted(
        suggest_cost_accounts(
            make_df(spark, training_lines + new_lines), DEFAULT_LEARN_BEFORE
        ).collect()
    )
    assert [row.suggested_accid for row in rows] == [43000, 43000, 43000, 41000, 41000]
    assert rows[0].confidence == rows[1].confidence

    untrained_df = suggest_cost_accounts(
        make_df(spark, new_lines), DEFAULT_LEARN_BEFORE
    )
    assert collect_rows(untrained_df.select("suggested_accid", "confidence")) == [
        (None, None)
    ] * len(new_lines)


def test_forecast_extrapolates_from_linear_trend_and_single_month(spark):
    def collect_forecasts(months):
        lines = [
            row for n in months for row in make_sale(n, 100 * n, trdt=date(2024, n, 9))
        ]
        return collect_rows(
            vat_forecast(make_df(spark, lines), 2).select("month_start", "forecast")
        )

    expected_trend = [(date(2024, 12, 1), 252.0), (date(2025, 1, 1), 273.0)]
    assert_same_rows(collect_forecasts([9, 10, 11]), expected_trend)
    assert_same_rows(
        collect_forecasts([1]), [(date(2024, 2, 1), 21.0), (date(2024, 3, 1), 21.0)]
    )


def test_only_injected_anomalies_are_flagged(spark):
    normal_sales = [row for nr in range(300) for row in make_sale(nr, 200 + nr)]
    amount_outlier = make_sale(1001, 900_000)
    undercharged = [row | {"vatamnt": 3} for row in make_sale(1002, 300)]
    # Duplicates of a single transaction must not make it part of the baseline.
    other_account = [make_sale(1003, 300)[1] | {"accid": 45000}] * 1000
    lines_df = make_df(
        spark, normal_sales + amount_outlier + undercharged + other_account
    )
    anomalies_df = detect_anomalous_bookings(
        lines_df, make_df(spark, [make_party("D1")], PARTIES)
    )
    assert sorted(collect_rows(anomalies_df.select("place", "nr", "reasons"))) == [
        (1, 1001, "amount_for_account,amount_for_party"),
        (2, 1002, "rate_for_vat_code"),
        (3, 1003, "account_for_party"),
    ]


def test_unusual_bookings_are_ranked_without_gaps(spark, as_if_large, medium_folder):
    rows = sorted(unusual_bookings_query(spark, medium_folder).collect())
    assert [row.place for row in rows] == list(range(1, len(rows) + 1))
    assert [row.score for row in rows] == sorted(
        (row.score for row in rows), reverse=True
    )
