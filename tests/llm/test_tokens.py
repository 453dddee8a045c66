"""Tests for byte-level BPE and token attribution against an independent reference encoder."""

from hashlib import sha256
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    write_tables,
    generate_prose,
    collect_records,
    read_texts,
    with_conflicting_columns,
)
from vatloom.llm.attribution import count_tokens, join_fields
from vatloom.llm.bpe import BytePairCodec, decode_documents, encode_documents
from vatloom.llm.queries import token_digests_query
from vatloom.llm.vocabularies import MULTILINGUAL_RANKS, SPLIT_PATTERN, read_ranks

EDGE_CASE_TEXT = st.text(" \n\t\xa0\x1c\x85 'stremvld1²é日\U0001f600.́", max_size=30)
ASSIGNED_UNICODE_TEXT = st.text(st.characters(exclude_categories=["Cn", "Cs"]))


@pytest.fixture(scope="module")
def encoder():
    ranks = read_ranks(MULTILINGUAL_RANKS)
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(read_ranks(MULTILINGUAL_RANKS))


@settings(database=None, deadline=None, max_examples=150)
@given(st.lists(EDGE_CASE_TEXT | ASSIGNED_UNICODE_TEXT, max_size=30))
def test_encoding_matches_reference_and_round_trips(codec, encoder, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == list(map(encoder.encode_ordinary, texts))
    assert codec.decode(ids).to_bytes().to_pylist() == [text.encode() for text in texts]


def test_encodes_full_vocabulary_and_varying_piece_lengths(codec, encoder):
    texts = [token.decode(errors="ignore") for token in read_ranks(MULTILINGUAL_RANKS)]
    texts += [
        unit * count
        for unit in ("a", "ab", " ", "=", "日")
        for count in range(1, 600, 7)
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(encoder.encode_ordinary, texts))


def test_token_digests_for_typical_edge_case_and_long_texts(
    spark, encoder, small_folder, tmp_path
):
    long_texts = [generate_prose(500_000, 1), generate_prose(9000, 2).replace(" ", "")]
    texts = [*read_texts(small_folder), *EDGE_CASE_TEXTS * 2, *long_texts]
    rows = collect_records(
        token_digests_query(
            spark, write_tables(tmp_path, documents=make_documents(texts))
        )
    )
    for text, row in zip(texts, rows, strict=True):
        ids = encoder.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == sha256((text or "").encode()).hexdigest()


def test_standalone_decoding_skips_unknown_token_ids(spark):
    encoded_df = encode_documents(
        with_conflicting_columns(spark, make_documents(EDGE_CASE_TEXTS))
    )
    corrupted_ids = F.expr(
        "if(text IS NULL, NULL, concat(array(-1, NULL), token_ids, array(999999)))"
    )
    rows = collect_records(
        decode_documents(encoded_df.withColumn("token_ids", corrupted_ids))
    )
    assert [row["decoded"].decode() for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert_conflicting_columns_preserved(rows)


def brute_force_counts(encoder, text, entries, rule):
    byte_to_char = [
        char_index
        for char_index, character in enumerate(text)
        for _ in character.encode()
    ]
    char_to_section = [
        n
        for n, entry in enumerate(entries)
        for _ in range(entry["start"], entry["end"])
    ]
    assert len(char_to_section) == len(text)
    counts = [[0, 0, 0.0] for _ in entries]
    token_lengths = map(len, encoder.decode_tokens_bytes(encoder.encode_ordinary(text)))
    for start, end in pairwise(accumulate(token_lengths, initial=0)):
        token_sections = char_to_section[
            byte_to_char[start] : byte_to_char[end - 1] + 1
        ]
        max_overlap_section = max(token_sections, key=token_sections.count)
        section_by_rule = {
            "first": token_sections[0],
            "last": token_sections[-1],
            "largest": max_overlap_section,
        }
        counts[section_by_rule[rule]][0] += 1
        counts[section_by_rule[rule]][1] += token_sections[0] != token_sections[-1]
        for section in token_sections:
            counts[section][2] += 1 / len(token_sections)
    return counts


def assert_counts_match(encoder, rows, rule):
    for row in rows:
        entries = row["section_counts"]
        expected = brute_force_counts(encoder, row["text"] or "", entries, rule)
        actual = [
            [entry["n_tokens"], entry["n_crossing"], entry["token_share"]]
            for entry in entries
        ]
        assert actual == list(map(pytest.approx, expected))
        assert row["n_tokens"] == sum(entry["n_tokens"] for entry in entries)


def get_section_bounds(row):
    return [
        (entry["name"], entry["start"], entry["end"]) for entry in row["section_counts"]
    ]


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
def test_tokens_spanning_sections_follow_attribution_rule(spark, encoder, rule):
    sections = F.expr(
        """array(('late', 20, 9999), ('a', -5, 2), ('b', 2, 3), ('c', 3, 9), ('overlap', 7, 12),
                 ('inside', 8, 9), ('open', 13, NULL), ('backwards', 16, 14), NULL)"""
    )
    texts = [
        "international organisations 日本語 \U0001f600 meet",
        generate_prose(40, 1),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_records(
        count_tokens(
            with_conflicting_columns(spark, make_documents(texts)), sections, rule
        )
    )
    assert_counts_match(encoder, rows, rule)
    assert_conflicting_columns_preserved(rows, replaced=["n_tokens"])
    assert get_section_bounds(rows[0])[:3] == [("a", 0, 2), ("b", 2, 3), ("c", 3, 9)]
    assert get_section_bounds(rows[0])[3:] == [
        ("overlap", 9, 12),
        (None, 12, 20),
        ("late", 20, 38),
    ]
    assert any(entry["n_crossing"] for entry in rows[0]["section_counts"])


def test_sections_default_to_lines(spark, encoder):
    texts = [
        "\nHead\n\n  body\nend",
        *EDGE_CASE_TEXTS * 2,
        generate_prose(30_000, 1).replace("ly ", "\n"),
    ]
    rows = collect_records(count_tokens(spark.createDataFrame(make_documents(texts))))
    assert_counts_match(encoder, rows, "largest")
    assert get_section_bounds(rows[0])[:2] == [(None, 0, 1), ("title", 1, 7)]
    assert get_section_bounds(rows[0])[2:] == [
        ("paragraph", 7, 14),
        ("paragraph", 14, 17),
    ]


def test_joined_fields_are_tokenised_as_one_text(spark):
    text, sections = join_fields(["question", "hint", "answer"], separator=" ")
    df = spark.sql(
        "SELECT 'Why not' AS question, string(NULL) AS hint, 'Because' AS answer"
    )
    (row,) = count_tokens(df.withColumn("text", text), sections).collect()
    counts = [(entry.name, entry.n_tokens) for entry in row.section_counts]
    assert counts == [("question", 2), (None, 1), ("answer", 1)]
