"""Generate a synthetic audit file with a high density of edge cases.

Values are sampled from small pools to cover combinations of nulls, ties, duplicates and boundaries.
"""

import random
from datetime import date

from tests.rows import COMPANY, make_line, make_party, make_sale
from vatloom.sources.schemas import PARTIES

WORK_DATES = [date(2025, 1, 6), date(2025, 1, 20), date(2025, 2, 3)]
LARGE_TRANSACTION_NR = 77

_NUMBERS = [
    *range(-6, 330),
    2**31 - 1,
    2**31,
    -(2**31) - 1,
    2**40,
    2**40 + 1,
    2**40 + 7,
]
_AMOUNTS = [None, *"0 0.01 -0.05 3 10 10 10 -10 12.10 100 123456789.99".split()]
_SIDES = ["C", "D"] * 6 + [None, "c", "X"]
_DATES = [
    None,
    date(2021, 12, 31),
    date(2023, 1, 1),
    date(2023, 3, 31),
    date(2024, 1, 1),
    date(2024, 10, 2),
    date(2024, 12, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
]
_PARTY_IDS = ["D1"] * 8 + [
    "D2",
    "D3",
    "D4",
    "D5",
    "D6",
    "D7",
    "d1",
    "",
    "unlisted",
    None,
]
_DOCUMENTS = [None, "", "--", "F-1", "f 1", "F-1", "É", "\U0001f600", "～"]
_TEXTS = [
    None,
    "",
    " ",
    " paper ",
    "a|b",
    'say "so"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "\ttab",
    "#1",
    "null",
    "café \U0001f600",
    "café",
    "long " * 1200,
]
_LINE_POOLS = {
    "transnr": [
        None,
        "",
        "9",
        "10",
        " 010 ",
        "+7",
        "-0",
        "7\n",
        "\t7",
        "1.0",
        "1e3",
        "L1",
        "٣",
    ]
    + ["2147483647", "2147483648", "-2147483648", "0" * 30 + "5", "9" * 30],
    "jrntp": ["P", "S", "M"] * 5 + ["B", None, "s", "P ", "É"],
    "jrnid": ["J1", "J1", "J2", None],
    "jrndesc": ["Journal", "Journal", None],
    "periodnumber": [1, 1, 13, None],
    "sourceid": ["U1", "U1", "u1", None],
    "trdt": _DATES,
    "effdate": _DATES,
    "accid": [
        None,
        2000,
        10000,
        14998,
        14999,
        15000,
        15010,
        15999,
        16002,
        17000,
        40000,
        80000,
    ]
    + [16000, 16000, 16001, 36000, 36001, 38360],
    "custsupid": _PARTY_IDS,
    "amnttp": _SIDES,
    "amnt": _AMOUNTS,
    "vatid": [None] * 9 + ["S21", "S00", "P55", "s21", ""],
    "vatperc": [None, None, "0", "0", "5.50", "21"],
    "vatamnt": _AMOUNTS,
    "vatamnttp": _SIDES,
    "curcode": [None, "EUR", "USD", "USD", "eur"],
    "curamnt": _AMOUNTS,
    "transdesc": _TEXTS,
    "docref": _DOCUMENTS + [f"X{i}" for i in range(90)],
    "invref": _DOCUMENTS * 9 + [f"X{i}" for i in range(120)],
}
# Columns whose values are usually the same for all lines of a transaction.
_SHARED_COLUMNS = "jrntp jrnid jrndesc periodnumber sourceid trdt effdate custsupid curcode docref invref"
_PARTY_POOLS = {
    "custsupname": [
        None,
        "",
        "Short",
        "Müller Supplies",
        "MÜLLER supplies",
        "Muller Supplies",
    ]
    + [
        "Müller-Supplies.",
        "Müller Supply",
        "\U00020000 Trading House",
        "Trading House",
    ],
    "custsuptp": ["C", "C", "C", "S", "S", "B", "c", None],
    "custtaxregident": [
        None,
        "",
        "n/a",
        "de zz.12",
        "DEZZ12345",
        "dezz-12345",
        "12345678",
        "FR1",
    ],
    "custbillingcountry": [None, "", "NL", "DE", "DE", "FR"],
    "custtranscountry": [None, None, "", "BE"],
}
_REVERSE_CHARGE = {"kind": "reverse_charge", "assessperc": "5.5"}


def generate_audit_file(seed=1):
    """Return generated rows keyed by table name."""
    rng = random.Random(seed)
    transaction_nrs = sorted(rng.sample(_NUMBERS[:-6], 290) + _NUMBERS[-6:])
    lines_by_nr = {nr: _generate_transaction(rng, nr) for nr in transaction_nrs}
    deliveries = [
        row | {"workdate": work_date}
        for work_date in WORK_DATES
        for nr in rng.sample(_NUMBERS[::3] + [2**40 + 7, 2**50], 40)
        for row in _generate_next_version(rng, nr, lines_by_nr.get(nr, []))
    ]
    lines = [
        row for rows in lines_by_nr.values() for row in rows
    ] + _build_edge_case_lines()
    rng.shuffle(lines)
    return {
        "transaction_lines": lines,
        "line_deliveries": deliveries,
        "customer_supplier": _generate_parties(rng),
        "company_header": [COMPANY],
        "vat_code_rules": [
            {
                "vatid": "S21",
                "direction": "sale",
                "kind": "standard",
                "returnbox": "A1",
            },
            {"vatid": "S00", "direction": "sale", "kind": "exempt"},
            {"vatid": "P55", "direction": "purchase", "returnbox": "A1"}
            | _REVERSE_CHARGE,
            {"vatid": "s21", "direction": "purchase", "returnbox": "D1"},
            {"vatid": "", "direction": "Sale", "returnbox": "A1"},
        ],
        "vat_codes": [
            {"vatid": "S21", "vatdesc": "a | b"},
            {"vatid": "S00"},
            {"vatid": ""},
        ],
        "general_ledger": _build_chart_of_accounts(),
        "transactions_total": _generate_exports(rng),
    }


def _generate_transaction(rng, nr):
    shared_values = {
        name: rng.choice(_LINE_POOLS[name]) for name in _SHARED_COLUMNS.split()
    }
    rows = []
    for _ in range(rng.randint(1, 7)):
        row = {"nr": nr} | {
            name: rng.choice(pool) for name, pool in _LINE_POOLS.items()
        }
        rows.append(
            row
            | {
                name: value
                for name, value in shared_values.items()
                if rng.random() < 0.9
            }
        )
    varying_columns = ("amnt", "transnr", "docref")
    split_line = rows[0] | {
        name: rng.choice(_LINE_POOLS[name]) for name in varying_columns
    }
    return rows + rng.choice([[], [], [split_line], [rows[-1]], [rows[0], rows[0]]])


def _generate_next_version(rng, nr, exported_rows):
    without_vatid = [row | {"vatid": None} for row in exported_rows]
    return rng.choice(
        [exported_rows, exported_rows[1:], without_vatid, []]
    ) or _generate_transaction(rng, nr)


def _build_edge_case_lines():
    large_sale = make_sale(LARGE_TRANSACTION_NR) + [
        make_line(LARGE_TRANSACTION_NR, 80000, "C", i % 9, transnr=str(i % 700))
        for i in range(1100)
    ]
    # Two transactions without an OrderID that produce identical records.
    identical_sales = [
        row | {"nr": nr} for nr in (2**45, 2**45 + 1) for row in make_sale(1)
    ]
    duplicate_invoices = [
        make_line(nr, 36000, "C", 50, "P", invref=invref, trdt=day)
        for nr, invref, day in [
            (401, "a-1", None),
            (402, "A1", _DATES[3]),
            (403, "a 1", _DATES[2]),
        ]
    ]
    reference_chain = [
        make_line(500 + step, 16000, "D", 1, docref=f"C{step}", invref=f"C{step - 1}")
        for step in range(11)
    ]
    # Two gross lines that differ only in a party id that does not appear in the VAT table.
    unmatched_parties = make_sale(600, custsupid="unlisted") + make_sale(
        600, custsupid=None
    )
    # The same base line in a sale and a memo with the same transaction number.
    cross_journal = make_sale(601) + make_sale(601, jrntp="M")
    partially_paid = make_sale(610, invref="I-1", trdt=_DATES[2]) + [
        make_line(nr, 16000, side, amount, "B", invref="I-1", trdt=day)
        for nr, side, amount, day in [
            (611, "C", 200, _DATES[3]),
            (612, "D", 160, _DATES[5]),
        ]
    ]
    return (
        large_sale
        + identical_sales
        + duplicate_invoices
        + reference_chain
        + unmatched_parties
        + cross_journal
        + partially_paid
    )


def _generate_parties(rng):
    def generate_party(custsupid):
        pools = {
            name: _PARTY_POOLS.get(name, [None, "", "a", "b 1"])
            for name in PARTIES.columns
        }
        return {name: rng.choice(pool) for name, pool in pools.items()} | {
            "custsupid": custsupid
        }

    party_ids = ["", "D1", "D2", "D2"] + [f"D{n}" for n in range(40)]
    rows = [generate_party(custsupid) for custsupid in party_ids]
    company_name = COMPANY["maincompanyname"]
    return [
        *rows,
        *rows[5:8],
        make_party("d1", "Abroad", custbillingcountry="DE", custtaxregident="fr 12 34"),
        make_party("H1", company_name, custtranscountry="BE"),
        make_party(
            "H1", company_name, custtranscountry="BE", custtranscity="Elsewhere"
        ),
        make_party("H2", company_name, "S"),
        make_party("H3", company_name.upper()),
    ]


def _build_chart_of_accounts():
    parents = {
        2000: 1,
        1: 2,
        2: 3,
        3: 4,
        4: 5,
        5: None,
        40000: 2000,
        80000: 404,
        14999: 14999,
    }
    cyclic_parents = {15000: 15010, 15010: 15999, 15999: 15000, 16000: 15000}
    return [
        {
            "accid": accid,
            "parentaccid": parent,
            "accdesc": f"n{accid}" if accid % 3 else None,
        }
        for accid, parent in (parents | cyclic_parents).items()
    ]


def _generate_exports(rng):
    ranges = [(rng.choice(_NUMBERS), rng.choice(_NUMBERS)) for _ in range(25)]
    ranges += [(-(2**63), 2**63 - 1), (77, 77), (900, 999)]
    zero_totals = {"linescount": 0, "totaldebit": 0, "totalcredit": 0}
    return [
        {"exportid": export_id, "firstnr": first_nr, "lastnr": last_nr, **zero_totals}
        for export_id, (first_nr, last_nr) in enumerate(ranges)
    ]
