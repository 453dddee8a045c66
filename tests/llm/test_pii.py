"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    write_tables,
    collect_records,
    read_texts,
    with_conflicting_columns,
)
from vatloom.llm.pii.boosting import BoostedTrees
from vatloom.llm.pii.detector import detect_pii, redact
from vatloom.llm.pii.examples import generate_synthetic_examples
from vatloom.llm.pii.rules import find_rule_based_spans
from vatloom.llm.pii.training import train_detector
from vatloom.llm.queries import personal_data_query

FRAGMENTS = [
    *"@.-+ ()aé0",
    "b.c",
    "255",
    "256",
    "1.2.",
    "4111 1111",
    "1" * 10,
    "4" + "1" * 15,
]
LONG_RUNS = "a" * 300_000 + " " + "1" * 300_000


@pytest.fixture(scope="module")
def detector(spark):
    return train_detector(generate_synthetic_examples(spark))


def brute_force_pii_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card_number(value):
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(value)))
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(luhn_digits)) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=60).map("".join))
def test_rule_based_spans_match_brute_force(text):
    assert find_rule_based_spans(text) == brute_force_pii_spans(text)


def test_boosted_trees_learn_two_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 4))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > -0.2)
    model = BoostedTrees.fit(features[:2000], labels[:2000], n_trees=20)
    assert np.mean((model.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_detects_held_out_examples_with_calibrated_probabilities(spark, detector):
    rows = detect_pii(
        generate_synthetic_examples(spark, 3000, seed=1), detector
    ).collect()
    detections = [
        (finding, finding[:3] in map(tuple, row.spans))
        for row in rows
        for finding in row.findings
    ]
    predictions = np.array(
        [
            (finding.chance, is_correct)
            for finding, is_correct in detections
            if not finding.certain
        ]
    )
    mean_probability, precision = predictions.mean(axis=0)
    assert precision > 0.95 and abs(mean_probability - precision) < 0.03
    assert sum(is_correct for _, is_correct in detections) > 0.95 * sum(
        len(row.spans) for row in rows
    )


def test_redaction_depends_on_context(spark, detector):
    expected_redactions = {
        "Write to jo@example.com or +1 (202) 555-0147.": "Write to [EMAIL] or [PHONE].",
        "\U0001f600 jo [at] example [dot] com": "\U0001f600 [EMAIL]",
        "Please call 2025550147 today": "Please call [PHONE] today",
        "born 1984-03-12 in the north": "born [BIRTH_DATE] in the north",
        f'token = "{"0123456789abcdef" * 2}" ok': 'token = "[SECRET]" ok',
        "from 2001:db8::8a2e:370:7334 and 192.0.2.1": "from [IP] and [IP]",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "Jo lives at 12 Example Hill Road now": "Jo lives at [ADDRESS] now",
        "Jo wohnt in der Musterstraße 7b.": "Jo wohnt in der [ADDRESS].",
        "Adresse : 3 rue des Exemples, merci": "Adresse : [ADDRESS], merci",
        "Jo vive en Calle Ejemplo 21 ahora": "Jo vive en [ADDRESS] ahora",
        f"{LONG_RUNS} x@example.org": f"{LONG_RUNS} [EMAIL]",
    }
    non_pii_texts = [
        "Your order 2025550147 has shipped",
        "published 1984-03-12 in the north",
        f"commit {'0123456789abcdef' * 2} fixes it",
        "After the 1929 Wall Street crash, prices fell",
        "In 1990-2010 about 1,250,000 people left at 12:30:45, see version 2.0.",
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = collect_records(
        redact(
            with_conflicting_columns(
                spark, make_documents([*expected_redactions, *non_pii_texts])
            ),
            detector,
        )
    )
    assert [row["text"] for row in rows] == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]
    assert_conflicting_columns_preserved(rows)


def test_summary_includes_all_rule_based_spans_and_ignores_plain_prose(
    spark, small_folder, tmp_path
):
    texts = [
        *read_texts(small_folder),
        *EDGE_CASE_TEXTS,
        "é +4111 1111 1111 1111 a@1.2.3.4",
    ]
    rows = collect_records(
        personal_data_query(
            spark, write_tables(tmp_path, documents=make_documents(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        spans = brute_force_pii_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"] == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in formatted_spans
        ] == formatted_spans
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)
        assert re.search("[0-9@]", text or "") or not row["spans"]
