"""Tests for the LLM queries over a data folder and for the corpus pipeline."""

from collections import Counter
from hashlib import sha256
from inspect import getmembers

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    apply_random_edits,
    write_tables,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from vatloom.llm import queries
from vatloom.sources.scratch import materialize
from vatloom.specs import load_spec_sql

QUERIES = {
    name: query for name, query in getmembers(queries) if name.endswith("_query")
}


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "archived_pages", "nearest_vectors"]
)
def test_queries_match_spec_sql(spark, medium_folder, name):
    result_df = QUERIES[f"{name}_query"](spark, medium_folder)
    assert_matches_sql(result_df, load_spec_sql(name), medium_folder)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, small_folder, tmp_path, query):
    tables = {
        name: pq.read_schema(f"{small_folder}/{name}.parquet").empty_table()
        for name in ("documents", "embeddings", "pages")
    }
    assert query(spark, write_tables(tmp_path, **tables)).collect() == []


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"nearest_vectors_query"}))
def test_queries_handle_invalid_utf8(spark, tmp_path, name):
    # The corrupted texts and the email address are synthetic test data.
    corrupted = [
        b"caf\xe9 jo@example.com \xff",
        generate_prose(300, 0).encode() + b" a \xe2\x82",
        b"\x80",
    ]
    texts = pa.array(corrupted).view(pa.string())
    pages = pa.table({"page_id": range(3), "url": texts, "html": texts})
    result_df = QUERIES[name](
        spark, write_tables(tmp_path, documents=make_documents(texts), pages=pages)
    )
    rows = collect_records(result_df, result_df.columns[0])
    assert {row[result_df.columns[0]] for row in rows} == {0, 1, 2}

    sanitized = [data.decode(errors="replace").encode() for data in corrupted]
    expected = {
        "decoded_sha256": [sha256(data).hexdigest() for data in sanitized],
        "kept_sha256": [sha256(data).hexdigest() for data in corrupted],
        "payload_bytes": list(map(len, corrupted)),
        "spans": ["email:5:19", "", ""],
        "n_words": [3, 302, 1],
    }
    for column in expected.keys() & set(result_df.columns):
        assert [row[column] for row in rows] == expected[column]


def test_duplicate_substring_threshold_counts_bytes_not_words(spark, tmp_path):
    many_words = generate_prose(99, 1)[:399]
    one_word = generate_prose(150, 2).replace(" ", "")[:400]
    assert len(many_words.split()) > 50
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (many_words, one_word)
        for marker in "12"
    ]
    result_df = queries.removed_repeats_query(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    rows = collect_records(result_df)

    counts = [(row["n_bytes"], row["n_removed"], row["n_spans"]) for row in rows]
    assert counts == [(401, 0, 0), (401, 0, 0), (402, 400, 1), (402, 400, 1)]
    digests = [
        sha256(retained_text.encode()).hexdigest()
        for retained_text in (*texts[:2], "11", "22")
    ]
    assert [row["kept_sha256"] for row in rows] == digests


@pytest.mark.usefixtures("as_if_large")
def test_sequence_numbers_follow_training_mix_order(spark, small_folder):
    mixed_df = corpus_pipeline.mix_training_data(
        spark, queries.read_documents(spark, small_folder), ""
    )
    expected_order = mixed_df.toArrow()["doc_id"].to_pylist()
    materialized_df = materialize(mixed_df)
    assert len(materialized_df.inputFiles()) > 4
    for docs_df in (materialized_df, mixed_df):
        rows = collect_records(
            corpus_pipeline.tokenise(spark, docs_df, ""), "sequence_no"
        )
        assert [(row["sequence_no"], row["doc_id"]) for row in rows] == list(
            enumerate(expected_order)
        )


def test_each_pipeline_stage_produces_expected_output(spark):
    clean_texts = [generate_prose(300, seed) for seed in range(30)]
    # The email address is synthetic test data.
    pii_text = f"{generate_prose(150, 50)} jo@example.com {generate_prose(150, 51)}"
    texts = [
        *clean_texts,
        pii_text,
        clean_texts[0],
        apply_random_edits(clean_texts[1], 2, 0),
        "buy now " * 90,
        *EDGE_CASE_TEXTS,
    ]
    sources = [("books", "web", None)[i % 3] for i in range(len(texts))]
    table = make_documents(texts, source=sources, lang=[None] * len(texts))
    docs_df = with_conflicting_columns(
        spark, table.append_column("n_chars", pa.nulls(len(texts), pa.int64()))
    )

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(collect_records(docs_df))
    filtered, deduplicated, redacted, mixed, tokenised = stage_outputs

    assert [row["doc_id"] for row in filtered] == list(range(33))
    assert [row["doc_id"] for row in deduplicated] == list(range(31))
    redacted_text = pii_text.replace("jo@example.com", "[EMAIL]")
    assert [row["text"] for row in redacted] == [*clean_texts, redacted_text]
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    assert Counter(row["source"] for row in mixed) == {"books": 22, "web": 16, None: 8}
    assert_conflicting_columns_preserved(mixed)
    assert [row["doc_id"] for row in tokenised] == [row["doc_id"] for row in mixed]
    assert all(row["round_trips"] and row["n_tokens"] > 300 for row in tokenised)
