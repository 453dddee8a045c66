from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    write_tables,
    collect_records,
    with_conflicting_columns,
)
from vatloom.llm.queries import document_shards_query
from vatloom.llm.sharding import assign_shards, write_shards


def assert_slots_are_contiguous(rows):
    for shard, count in Counter(row["shard"] for row in rows).items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(
            range(count)
        )


@pytest.mark.usefixtures("as_if_large")
def test_shards_are_balanced_and_only_hot_key_is_split(spark, tmp_path):
    rng = Random(1)
    texts = [f"{n} " + "é" * int(rng.expovariate(1 / 40)) for n in range(10_000)]
    texts += [*texts[:2000], *["hot " * 30] * 6000, *EDGE_CASE_TEXTS]
    sharded_df = document_shards_query(
        spark, write_tables(tmp_path, documents=make_documents(texts))
    )
    rows = collect_records(sharded_df)
    assert "Python" not in get_physical_plan(sharded_df)
    assert_slots_are_contiguous(rows)

    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for text, row in zip(texts, rows, strict=True):
        data = (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, crc32(data))
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[text].add(row["shard"])
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(40), shard_sizes.total() / 40), rel=0.025
    )
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        "hot " * 30
    ]


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "x" * 1_000_000, "same", "same", "no id"]
    docs_df = with_conflicting_columns(
        spark, make_documents(texts, doc_id=[*range(len(texts) - 3), 99, 99, None])
    )
    sharded_df = assign_shards(docs_df, 30, F.octet_length("text"), F.col("text"))
    rows = collect_records(sharded_df)
    assert [row["text"] for row in rows] == texts
    assert all(0 <= row["shard"] < 30 for row in rows)
    assert_slots_are_contiguous(rows)
    assert_conflicting_columns_preserved(rows, replaced=["slot"])

    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard, count in Counter(row["shard"] for row in rows).items():
        shard_table = pq.read_table(f"{tmp_path}/shards/shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(count))
