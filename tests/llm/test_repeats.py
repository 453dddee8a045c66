from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    apply_random_edits,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from vatloom.llm.repeats import remove_duplicate_substrings
from vatloom.llm.suffix_array import suffix_array


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed spans and the retained bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_length + 1):
            if substring_counts[data[i : i + min_length]] > 1:
                removal_mask[i : i + min_length] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.item)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield spans, np.frombuffer(data, np.uint8)[~removal_mask].tobytes()


def assert_matches_brute_force(rows, min_length):
    actual = [(row["removed_spans"], row["kept_bytes"]) for row in rows]
    assert actual == list(
        brute_force_remove_repeats([row["text"] for row in rows], min_length)
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([1, 2, 3]), max_size=60), st.sampled_from([1, 1 << 22]))
def test_suffixes_are_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


def test_removes_all_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = generate_prose(100, 1)
    long_text = generate_prose(20_000, 2)
    duplicate_text = generate_prose(90, 3)
    at_threshold = generate_prose(99, 4)[:400]
    below_threshold = generate_prose(99, 5)[:399]
    split_text = generate_prose(120, 6)[:500]
    texts = [
        *(
            f"{generate_prose(30, 10 + n)} {passage} {generate_prose(n, 50 + n)}"
            for n in range(20)
        ),
        *(
            f"{marker}{text}{marker}"
            for text in (at_threshold, below_threshold)
            for marker in "12"
        ),
        *(split_text[:250], split_text[250:], split_text),
        *("a" * 400 + "b", "c" * 401, "é" * 3000, "ab" * 150 + "x" + "ab" * 150),
        *(long_text, apply_random_edits(long_text, 200, 7)),
        *("é" + generate_prose(90, 8) + "é", "ũ" + generate_prose(90, 8) + "è"),
        *EDGE_CASE_TEXTS,
        *(duplicate_text, duplicate_text, generate_prose(90, 9), passage),
    ]
    ids = [*range(len(texts) - 4), 0, 0, None, None]
    rows = collect_records(
        remove_duplicate_substrings(
            with_conflicting_columns(spark, make_documents(texts, doc_id=ids))
        )
    )
    assert len(rows) == len(texts)
    assert_matches_brute_force(rows, 400)
    assert_conflicting_columns_preserved(rows)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_oversized_partitions_finds_all_duplicates(spark):
    rng = Random(1)
    random_texts = [
        "".join(rng.choices("ab", (9, 1), k=rng.randint(0, 150))) for _ in range(150)
    ]
    docs_df = spark.createDataFrame(
        make_documents(
            [*random_texts, *(generate_prose(3, n) + "=" * n for n in range(60))]
        )
    )
    assert_matches_brute_force(
        collect_records(remove_duplicate_substrings(docs_df, 24, max_part_bytes=60)), 24
    )
