"""Test the bookkeeping rules on small datasets that can be verified by hand."""

from decimal import Decimal

import pytest

from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.rows import COMPANY, make_df, make_line, make_party, make_sale, read_rows
from vatloom.audit.amounts import monetary_unit_sample
from vatloom.audit.completeness import find_unbalanced_transactions
from vatloom.audit.documents import reversal_pairs
from vatloom.functions.accounts import Accounts
from vatloom.plans.line_classes import classify_lines, gross_lines
from vatloom.plans.records import vat_records
from vatloom.plans.scope import vat_scope
from vatloom.plans.signs import foreign_vat_in_cents, with_signed_amounts
from vatloom.plans.vat_table import (
    VAT_TABLE_SCHEMA,
    MasterData,
    duplicate_record_keys,
    vat_table,
)
from vatloom.sources.schemas import HEADER, PARTIES, VAT_CODES
from vatloom.sources.tables import InputError

OWN_COMPANY_PARTY = make_party("H1", COMPANY["maincompanyname"], custtranscountry="BE")


def make_vat_table(spark, lines, parties=(OWN_COMPANY_PARTY,), header=(COMPANY,)):
    master_data = MasterData.prepare(
        make_df(spark, parties, PARTIES),
        make_df(spark, [], VAT_CODES),
        make_df(spark, header, HEADER),
    )
    return vat_table(make_df(spark, lines), master_data)


def collect_column(df, column):
    return [row[column] for row in df.orderBy("nr").collect()]


def test_normal_booking_is_positive_and_reversal_is_negative(spark):
    cases = [
        ("P", 36000, "C", 5),
        ("P", 36000, "D", -5),
        ("P", 40000, "D", 5),
        ("P", 40000, "C", -5),
        ("S", 16000, "D", 5),
        ("S", 16000, "C", -5),
        ("M", 80000, "C", 5),
        ("M", 80000, "D", -5),
        ("S", None, "C", 0),
        ("S", 80000, "c", 0),
        ("S", 80000, None, 0),
    ]
    lines = [
        make_line(nr, accid, side, 5, jrntp)
        for nr, (jrntp, accid, side, _) in enumerate(cases)
    ]
    assert collect_column(with_signed_amounts(make_df(spark, lines)), "saldo") == [
        case[-1] for case in cases
    ]


def test_vat_and_fx_amounts_use_line_sign_with_zero_as_negative(spark):
    lines = [
        make_line(nr, 80000, "C", amount, vatamnt=1, vatamnttp=side, curamnt=8)
        for nr, (amount, side) in enumerate(
            [(4, "D"), (-4, "C"), (0, "C"), (None, "C"), (4, "X")]
        )
    ]
    signed_lines = with_signed_amounts(make_df(spark, lines))
    assert collect_column(signed_lines, "saldo_vat") == [1, -1, -1, 0, 0]
    assert collect_column(signed_lines, "saldo_fx") == [8, -8, -8, 8, 8]
    assert collect_column(signed_lines, "saldo_vat_fx") == [2.0, -2.0, None, None, 0.0]


def test_foreign_vat_is_rounded_once_from_exact_amounts(spark):
    largest = "9999999999999999.99"
    next_largest = "9999999999999999.98"
    cases = [
        ("C", "2", "0.01", "1", "0.01"),
        ("D", "2", "0.01", "1", "-0.01"),
        ("C", "2", "2.01", "1", "1.01"),
        ("C", "200000000.01", "0.01", "100000000", "0.00"),
        ("C", largest, largest, next_largest, next_largest),
    ]
    lines = [
        make_line(
            nr, 80000, side, amount, vatamnt=vat, vatamnttp="C", curamnt=fx_amount
        )
        for nr, (side, amount, vat, fx_amount, _) in enumerate(cases)
    ]
    rounded = with_signed_amounts(make_df(spark, lines)).withColumn(
        "cents", foreign_vat_in_cents()
    )
    assert collect_column(rounded, "cents") == [Decimal(case[-1]) for case in cases]


def test_scope_includes_entire_memo_when_any_memo_line_has_vat_code(spark):
    lines = [
        make_line(1, 80000, "C", 1, "M", vatid=""),
        make_line(1, 80000, "C", 1, "M", vatid="S21"),
        make_line(1, 16000, "D", 2, "M"),
        make_line(2, 80000, "C", 1, "M"),
        make_line(2, 80000, "C", 1, "S", vatid="S21"),
        make_line(3, 80000, "C", 1, "B", vatid="S21"),
    ]
    scoped_lines = vat_scope(make_df(spark, lines))
    assert collect_column(scoped_lines, "jrntp") == ["M", "M", "M", "S"]
    assert_same_rows(collect_rows(vat_scope(scoped_lines)), collect_rows(scoped_lines))


def test_classifies_accounts_at_range_boundaries(spark):
    expected_classes = {
        14998: "base",
        14999: "unclassified",
        15000: "vat",
        15999: "vat",
        16000: "gross",
        16002: "base",
        None: "unclassified",
    }
    lines = [make_line(nr, accid, "C", 1) for nr, accid in enumerate(expected_classes)]
    assert collect_column(classify_lines(make_df(spark, lines)), "line_class") == list(
        expected_classes.values()
    )


def test_gross_lines_are_aggregated_for_memos_but_not_invoices(spark):
    lines = [
        make_line(nr, 38360, side, amount, jrntp, transnr=transnr, vatid="S21")
        for nr, jrntp in [(1, "M"), (2, "S")]
        for side, amount, transnr in [("D", 30, "9"), ("C", 10, "10")]
    ]
    gross = gross_lines(make_df(spark, lines)).select("nr", "transnr", "amnt", "saldo")
    assert_same_rows(
        collect_rows(gross), [(1, "9", 40, 20), (2, "9", 30, 30), (2, "10", 10, -10)]
    )


def test_trade_account_below_vat_range_is_also_base_account(spark):
    lines = make_df(spark, [make_line(1, 4000, "D", 7)])
    vat_codes = make_df(spark, [], VAT_CODES)
    (record,) = vat_records(lines, vat_codes, Accounts(trade=(4000,))).collect()
    assert (
        record.VAT_TotalAmount_LocalCurrency == record.VAT_BaseAmount_LocalCurrency == 7
    )


def test_records_fan_out_on_distinct_lines_but_not_duplicates(spark):
    extra_lines = [
        make_line(1, 16001, "D", 5),
        make_line(1, 80100, "C", 5, transnr="9"),
        make_line(1, 15010, "C", 0),
    ]
    table = make_vat_table(
        spark, make_sale(1) + extra_lines + make_sale(2) * 3, [OWN_COMPANY_PARTY] * 2
    )
    assert table.schema.simpleString() == VAT_TABLE_SCHEMA.simpleString()
    assert dict(collect_rows(table.groupBy("OrderID").count())) == {1: 8, 2: 1}
    assert_same_rows(
        collect_rows(duplicate_record_keys(table)), [(12, "S", 4), (9, "S", 4)]
    )


def test_party_type_determines_buyer_and_seller(spark):
    party_types = {"D1": "C", "K1": "S", "B1": "B"}
    parties = [
        make_party(party_id, "n", party_type, custbillingcountry="DE")
        for party_id, party_type in party_types.items()
    ]
    lines = [
        row
        for nr, party_id in enumerate([*party_types, "unlisted"])
        for row in make_sale(nr, custsupid=party_id)
    ]
    roles = make_vat_table(spark, lines, [OWN_COMPANY_PARTY, *parties]).select(
        "OrderID",
        "BuyVendor_SellCustomer_Code",
        "PayVendor_BillCustomer_Code",
        "Ship_From_Country",
        "Ship_to_Country",
    )
    assert sorted(collect_rows(roles)) == [
        (0, "D1", "H1", "BE", "DE"),
        (1, "H1", "K1", "DE", "BE"),
        (2, *["Error"] * 4),
        (3, *["Error"] * 4),
    ]


@pytest.mark.parametrize(
    "own_ids, expected",
    [([], [(None, None)]), (["H1", "H2"], [("EUR", "H1"), ("EUR", "H2")])],
    ids=["not listed", "listed twice"],
)
def test_own_company_is_looked_up_in_parties(spark, own_ids, expected):
    parties = [
        make_party("D1"),
        *(OWN_COMPANY_PARTY | {"custsupid": party_id} for party_id in own_ids),
    ]
    table = make_vat_table(spark, make_sale(1), parties)
    actual = table.select("CurrencyCode_LocalCurrency", "PayVendor_BillCustomer_Code")
    assert_same_rows(collect_rows(actual), expected)


def test_party_with_many_addresses_produces_one_row_per_address(spark):
    addresses = [make_party("D1", custtranscity=f"City {i}") for i in range(2500)]
    table = make_vat_table(
        spark,
        make_sale(1) + make_sale(2, custsupid="unlisted"),
        [OWN_COMPANY_PARTY, *addresses],
    )
    expected = [(1, row["custtranscity"]) for row in addresses] + [(2, None)]
    assert_same_rows(collect_rows(table.select("OrderID", "Ship_to_City")), expected)


@pytest.mark.parametrize("header", [[], [COMPANY, COMPANY]], ids=["no row", "two rows"])
def test_header_must_have_exactly_one_row(spark, header):
    with pytest.raises(InputError, match="exactly one row"):
        make_vat_table(spark, make_sale(1), header=header)


def test_reversal_pairs_match_brute_force(spark, as_if_large, awkward_folder):
    sides = "CDDCDCCCDDDDCDCCCCCD" * 30
    skewed_lines = [
        make_line(1000 + i, 16000, side, 25) for i, side in enumerate(sides)
    ]
    lines = read_rows(awkward_folder) + skewed_lines
    pairs = reversal_pairs(make_df(spark, lines))
    assert_same_rows(collect_rows(pairs), brute_force.find_reversal_pairs(lines))


def test_lines_with_nulls_in_different_columns_are_not_duplicates(spark):
    references = [
        {"docref": "A"},
        {"invref": "A"},
        {"invref": "A", "docref": ""},
        {"invref": "A"},
    ]
    lines = make_df(
        spark, [make_line(1, 80000, "C", 1, **fields) for fields in references]
    )
    assert collect_column(find_unbalanced_transactions(lines), "repeated_lines") == [1]


def test_sampling_point_on_boundary_selects_earlier_transaction(spark):
    lines = [
        make_line(nr, 80000, "C", 1, vatamnt=vat)
        for nr, vat in [(1, 1), (2, -1), (3, 6)]
    ]
    sample = monetary_unit_sample(make_df(spark, lines), points=4)
    assert_same_rows(collect_rows(sample.select("nr", "hits")), [(1, 1), (3, 3)])
