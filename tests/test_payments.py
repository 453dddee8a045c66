"""Tests for payments and reverse-charge VAT, using inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal

from tests.compare import collect_rows
from tests.rows import COMPANY, make_df, make_line, make_party, make_sale
from vatloom.audit.tie_outs import find_reverse_charge_gaps
from vatloom.reports.payments import (
    bad_debt_relief,
    cash_basis_vat_return,
    payment_allocation,
)
from vatloom.sources.schemas import HEADER, PARTIES


def make_receipt(nr, amount, month, invref="A", year=2024):
    return make_line(
        nr, 16000, "C", amount, "B", invref=invref, trdt=date(year, month, 1)
    )


def get_vat_due_by_quarter(spark, lines):
    returns = cash_basis_vat_return(make_df(spark, lines)).collect()
    return {row.quarter_start.month: row.vat_total for row in returns}


def test_vat_on_partial_payments_sums_exactly_to_invoice_vat(spark):
    invoice = make_sale(1, invref="A", vatamnt=10)
    payments = [
        make_receipt(2, "40.33", 4),
        make_receipt(3, "40.34", 7),
        make_receipt(4, "40.33", 10),
    ]
    expected = {4: Decimal("3.33"), 7: Decimal("3.34"), 10: Decimal("3.33")}
    assert get_vat_due_by_quarter(spark, invoice + payments) == expected


def test_overpayment_adds_no_vat_and_refund_reverses_vat(spark):
    payments = [
        make_receipt(2, 121, 4),
        make_receipt(3, 121, 7),
        make_receipt(4, -242, 10),
    ]
    assert get_vat_due_by_quarter(spark, make_sale(1, invref="A") + payments) == {
        4: 21,
        10: -21,
    }


def make_correction(nr, net, original_docref, month):
    """Build a reissued invoice (or a credit note if `net` is negative) with docref `doc<nr>`."""
    rows = make_sale(
        nr,
        abs(net),
        docref=f"doc{nr}",
        invref=original_docref,
        trdt=date(2024, month, 1),
    )
    return rows if net > 0 else swap_debit_credit(rows)


def swap_debit_credit(rows):
    return [row | {"amnttp": "C" if row["amnttp"] == "D" else "D"} for row in rows]


def test_credit_note_and_refund_do_not_change_filed_quarter(spark):
    paid = [*make_sale(1, docref="doc1", invref="A"), make_receipt(2, 121, 3)]
    reversal = [
        *make_correction(3, -100, "doc1", 8),
        make_receipt(4, -121, 9, invref="doc3"),
    ]
    assert get_vat_due_by_quarter(spark, paid + reversal) == {1: 21, 7: -21}


def test_purchase_credit_note_reduces_amount_due(spark):
    booked = swap_debit_credit(
        [*make_sale(1, docref="doc1", invref="A"), *make_correction(2, -40, "doc1", 5)]
    )
    lines = [*(row | {"jrntp": "P"} for row in booked), make_receipt(3, "-72.60", 7)]
    assert get_vat_due_by_quarter(spark, lines) == {7: Decimal("12.60")}


def test_vat_that_cannot_be_settled_is_reported_as_unmatched(spark):
    lines_df = make_df(
        spark,
        make_sale(1, jrntp="M", invref="A")
        + make_sale(2, 200)
        + make_sale(3, invref="B")[1:],
    )
    result_df = cash_basis_vat_return(lines_df).select("jrntp", "basis", "vat_total")
    assert sorted(collect_rows(result_df)) == [
        ("M", "unmatched", 21),
        ("S", "unmatched", 63),
    ]


def test_bad_debt_relief_uses_balance_after_corrections(spark):
    cancelled = [
        *make_sale(1, docref="doc1", invref="A"),
        *make_correction(2, -100, "doc1", 4),
    ]
    cancelled += [
        *make_correction(3, 100, "doc2", 5),
        *make_correction(4, -100, "doc3", 6),
    ]
    reduced = [
        *make_sale(5, docref="doc5", invref="B"),
        *make_correction(6, -40, "doc5", 4),
    ]
    claims_df = bad_debt_relief(make_df(spark, cancelled + reduced), date(2026, 1, 1))
    assert collect_rows(claims_df.select("invref", "claimable_vat")) == [
        ("B", Decimal("12.60"))
    ]


def test_prepayment_has_negative_days_open(spark):
    lines_df = make_df(spark, [make_receipt(1, 121, 2), *make_sale(2)])
    allocations_df = payment_allocation(lines_df).select(
        "debit_jrntp", "credit_jrntp", "days_open"
    )
    assert collect_rows(allocations_df) == [("S", "B", -29)]


def test_vat_on_unpaid_balance_is_claimable_one_year_after_invoice(spark):
    half_paid = [
        *make_sale(1, invref="A"),
        make_receipt(2, "60.50", 4),
        make_receipt(3, 60, 4, year=2025),
    ]
    paid = [*make_sale(4, invref="B"), make_receipt(5, 121, 4, invref="B")]
    lines_df = make_df(spark, half_paid + paid)
    assert bad_debt_relief(lines_df, date(2025, 2, 28)).collect() == []
    claims_df = bad_debt_relief(lines_df, date(2025, 3, 1)).select(
        "invref", "claimable_vat"
    )
    assert collect_rows(claims_df) == [("A", Decimal("10.50"))]


def test_payments_settle_the_oldest_invoices_first(spark):
    invoices = [
        make_line(nr, 16000, "D", 100, trdt=date(2024, nr, 1)) for nr in (1, 2, 3)
    ]
    lines_df = make_df(
        spark,
        [
            *invoices,
            make_receipt(4, 150, 4),
            make_receipt(5, 50, 5),
            make_receipt(6, 30, 6),
        ],
    )
    allocations_df = payment_allocation(lines_df).select(
        "debit_nr", "credit_nr", "amount", "days_open"
    )
    expected = [(1, 4, 100, 91), (2, 4, 50, 60), (2, 5, 50, 90), (3, 6, 30, 92)]
    assert sorted(collect_rows(allocations_df)) == expected


def test_foreign_purchase_requires_matching_debit_and_credit_vat(spark):
    def make_purchase(nr, supplier, vat_sides):
        bookings = [(40000, "D", 100), *((15200, side, 21) for side in vat_sides)]
        return [
            make_line(nr, *booking, "P", custsupid=supplier) for booking in bookings
        ]

    cases = [("DE", "DC"), ("DE", "D"), ("DE", ""), ("NL", "D"), ("unlisted", "D")]
    lines_df = make_df(
        spark,
        [row for nr, case in enumerate(cases) for row in make_purchase(nr, *case)],
    )
    parties_df = make_df(
        spark,
        [make_party(country, custbillingcountry=country) for country in ("DE", "NL")],
        PARTIES,
    )
    gaps_df = find_reverse_charge_gaps(
        lines_df, parties_df, make_df(spark, [COMPANY], HEADER)
    )
    assert sorted(collect_rows(gaps_df.select("nr", "problem"))) == [
        (1, "one_sided"),
        (2, "not_assessed"),
    ]
