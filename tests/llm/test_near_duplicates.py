from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    apply_random_edits,
    generate_prose,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from vatloom.llm.minhash import SimilarityConfig, shingle_sets, signatures
from vatloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def make_shingles(text, shingle_size):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_duplicates(texts, shingle_size, threshold_percent):
    shingles, components = [make_shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingles), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingles[i]),
            "component_id": component,
            "kept": component == i,
        }
        for i, component in enumerate(components)
    ]


@pytest.mark.parametrize("n_words", [8, 60, 3000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(n_words):
    texts = [
        generate_prose(n_words, 1),
        apply_random_edits(generate_prose(n_words, 1), n_words // 8, 2),
    ]
    a, b = (make_shingles(text, 3) for text in texts)
    signature_a, signature_b = signatures(shingle_sets(pa.array(texts), 3), 2048)
    assert signature_a.all() and signature_b.all()
    assert np.mean(signature_a == signature_b) == pytest.approx(
        len(a & b) / len(a | b), abs=0.05
    )


def test_groups_match_brute_force_when_centre_is_dissimilar_to_members(spark):
    base_text = generate_prose(120, 1)
    shared_prefix = generate_prose(150, 2)
    numbers = [str(n) for n in range(22)]
    edit_chain = [generate_prose(200, 3)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 4, step))
    texts = [
        *(
            apply_random_edits(base_text, n_edits, 50 * n_edits + seed)
            for n_edits in (4, 3, 2)
            for seed in range(25)
        ),
        *(apply_random_edits(base_text, 1, seed) for seed in range(3)),
        *(f"{shared_prefix} {generate_prose(12 + seed, seed)}" for seed in range(30)),
        *edit_chain[::-1],
        # These share 17 of 20 shingles, which is exactly the threshold.
        *(" ".join(numbers), " ".join(numbers[:19])),
        *(
            generate_prose(60_000, 4),
            apply_random_edits(generate_prose(60_000, 4), 500, 5).upper(),
        ),
        *EDGE_CASE_TEXTS * 2,
        "two\twords",
    ]
    docs = with_conflicting_columns(spark, make_documents(texts))
    groups = near_duplicate_groups(docs, SimilarityConfig(3, 85), block_shingles=1500)
    assert collect_records(groups) == brute_force_duplicates(texts, 3, 85)


def test_deduplicates_skewed_group_and_identical_rows(spark):
    base_text = generate_prose(300, 1)
    other_text = generate_prose(80, 2)
    texts = [other_text, other_text, other_text, None, "", *[base_text] * 500]
    texts += [apply_random_edits(base_text, 1, seed) for seed in range(500)]
    docs = with_conflicting_columns(
        spark, make_documents(texts, doc_id=[1, 1, None, *range(3, len(texts))])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = collect_records(deduplicated_df)
    assert [row["doc_id"] for row in rows] == [1, 3, 4, 5, None]
    assert_conflicting_columns_preserved(rows)
