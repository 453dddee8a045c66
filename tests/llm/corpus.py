"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    """computed row doc spans unit key size count kept slot moment position repeat_no
    redacted n_tokens _slice _own a.b""".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\xa0break em\x1cfile\x85next \x00 nul",
    "ÀÉ İ ß 日本語 \U0001f600 é <|endoftext|>",
    "same line\nsame line\n\n \n \nsame line\r\n",
]


def generate_prose(n_words, seed):
    rng = Random(seed)
    syllables = "th re an er on in es ti ou st ing tion the and ly ble sh ea".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(24):x}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(texts, **columns):
    """Build an Arrow table of documents, with ids starting at 0 unless `doc_id` is given."""
    n_docs = len(texts)
    defaults = {
        "doc_id": range(n_docs),
        "lang": ["en"] * n_docs,
        "source": ["web"] * n_docs,
    }
    return pa.table({**defaults, "text": texts, **columns}, DOCUMENT_SCHEMA)


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table)


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def read_texts(folder):
    return (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_records(df, order_by="doc_id"):
    return df.toArrow().sort_by(order_by).to_pylist()
