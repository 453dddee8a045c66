"""Tests for the quality rules. The low-quality and mojibake samples are synthetic."""

from collections import Counter
from math import log2

import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    collect_records,
    read_texts,
    with_conflicting_columns,
    split_words,
)
from vatloom.llm.fertility import QualityRules, drop_low_quality, evaluate_quality
from vatloom.llm.queries import quality_verdicts_query
from vatloom.llm.vocabularies import SENTENCE_PIECES, read_vocabulary

ENGLISH = """The harbour was quiet when the first boats came in, and the market had not opened yet.
A few early buyers stood near the scales, talking about the weather and the price of fuel. By noon
most of the catch would be sold, packed in ice and driven inland, while the crews slept or mended
their nets for another night at sea."""
RUSSIAN = "Вчера вечером мы долго гуляли по старому парку и разговаривали о прочитанных книгах."
CHINESE = "昨天晚上我们在老公园里散步，谈论夏天读过的书。 天气很暖和，街上几乎没有人。"


def expected_metrics(text, tokeniser):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    token_counts = Counter(token for word in tokeniser.encode(words) for token in word)
    n_tokens = token_counts.total() or 1
    n_chars = sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        "chars_per_token": n_chars / n_tokens,
        "fallback_share": sum(
            n for token, n in token_counts.items() if tokeniser.is_byte(token)
        )
        / n_tokens,
        "token_entropy": -sum(
            n / n_tokens * log2(n / n_tokens) for n in token_counts.values()
        ),
    }


def test_quality_metrics_match_brute_force(spark, small_folder):
    tokeniser = sentencepiece.SentencePieceProcessor(
        model_proto=read_vocabulary(SENTENCE_PIECES)
    )
    texts = [
        *read_texts(small_folder),
        *EDGE_CASE_TEXTS * 2,
        "a a a a",
        CHINESE,
        generate_prose(100_000, 1),
    ]
    rules = QualityRules(vocabularies=[SENTENCE_PIECES])
    rows = collect_records(
        evaluate_quality(spark.createDataFrame(make_documents(texts)), rules)
    )
    for text, row in zip(texts, rows, strict=True):
        expected = expected_metrics(text, tokeniser)
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert not (row["kept"] and row["base_failed"])


def test_applies_bands_by_script_and_language(spark):
    cases = [
        (ENGLISH, "en", "latin", None),
        (ENGLISH, None, "latin", None),
        (RUSSIAN, "en", "cyrillic", None),
        (CHINESE, "zh", "cjk", None),
        (CHINESE.encode().decode("latin-1"), "fr", "latin", "byte_fallback"),
        (
            " ".join(f"x{n * 7919:x}q{n}#" for n in range(80)),
            "en",
            "latin",
            "short_tokens",
        ),
        (" | ".join(generate_prose(120, 1).split()), "en", "latin", "low_entropy"),
    ]
    texts, languages, _, _ = zip(*cases)
    docs = spark.createDataFrame(make_documents(texts, lang=languages))
    rows = collect_records(evaluate_quality(docs, QualityRules(min_words=1)))
    assert [(row["script"], row["rejected_for"]) for row in rows] == [
        case[2:] for case in cases
    ]


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, medium_folder):
    verdicts = quality_verdicts_query(spark, medium_folder).toArrow()
    rows = verdicts.join(
        pq.read_table(f"{medium_folder}/labels.parquet"), "doc_id"
    ).to_pylist()
    assert all(
        row["kept"] for row in rows if row["quality"] == 1 and not row["base_failed"]
    )
    low_quality_kept = [row["kept"] for row in rows if row["quality"] == 0]
    assert sum(low_quality_kept) < 0.15 * len(low_quality_kept)


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark):
    table = make_documents(
        [ENGLISH] * 3 + [None, ""], doc_id=[1, 1, None, 2, 3], lang=[None] * 5
    )
    docs = with_conflicting_columns(spark, table)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    rows = collect_records(filtered_df)
    assert [row["doc_id"] for row in rows] == [1, 1, None]
    assert_conflicting_columns_preserved(rows)
