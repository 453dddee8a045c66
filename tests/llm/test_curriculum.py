from collections import Counter
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from vatloom.llm.curriculum import mix_sources, with_sequence_no
from vatloom.llm.queries import training_mix


def expected_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            s: 2 * sizes[s] for s in uncapped if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def make_schedule(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


@pytest.mark.usefixtures("as_if_large")
def test_sources_reach_capped_targets_regardless_of_row_order(spark):
    sources = ["hot"] * 400 + ["Z", "a", "é", "￿", "\U0001f600", None] * 20
    texts = [generate_prose(5 + i % 40, i) for i in range(len(sources))]
    sources += ["odd"] * len(EDGE_CASE_TEXTS) + ["wordless", "long"]
    texts += [*EDGE_CASE_TEXTS, "", generate_prose(3000, 0)]
    table = make_documents(texts, source=sources)
    shares = training_mix(spark.createDataFrame(table)).shares()
    rows = collect_records(shares)
    assert "Python" not in get_physical_plan(shares)
    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]

    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        assert row["taken"] in (0, row["size"], 2 * row["size"])
    for source, target in expected_capped_targets(sizes).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    assert (
        collect_records(
            training_mix(spark.createDataFrame(table[::-1]).repartition(3)).shares()
        )
        == rows
    )


def test_positions_follow_inverse_cdf_of_source_weights(spark):
    sources = ["flat", "rising", "late", "unlisted"] * 50
    docs = with_conflicting_columns(
        spark, make_documents([f"word {n}" for n in range(200)], source=sources)
    )
    weights = make_schedule(
        spark, flat=[1.0, 1.0], rising=[0.0, 2.0], late=[0.0, 0.0, 4.0]
    )
    rows = mix_sources(docs, weights, 1.5, 2).in_training_order().toArrow().to_pylist()
    assert_conflicting_columns_preserved(rows, replaced=["position"])
    assert rows == sorted(rows, key=lambda row: row["position"])
    assert Counter(row["source"] for row in rows) == {
        "flat": 100,
        "rising": 100,
        "late": 100,
    }

    inverse_cdfs = {"flat": float, "rising": sqrt, "late": lambda p: (1 + sqrt(p)) / 2}
    for source, inverse_cdf in inverse_cdfs.items():
        source_rows = [row for row in rows if row["source"] == source]
        expected = [inverse_cdf((i + 0.5) / 100) for i in range(100)]
        assert [row["position"] for row in source_rows] == pytest.approx(expected)
        assert [row["epoch"] for row in source_rows] == [0] * 50 + [1] * 50


def test_preserves_duplicate_rows_and_null_ids(spark):
    docs = spark.createDataFrame(
        make_documents(["a b", "a b", "c", "d"], doc_id=[1, 1, None, None])
    )
    mixed_df = mix_sources(
        docs, make_schedule(spark, web=[1.0, 1.0])
    ).in_training_order(False)
    assert collect_records(mixed_df, "text") == collect_records(docs, "text")


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="none negative"):
        mix_sources(
            spark.createDataFrame(make_documents(["a"])),
            make_schedule(spark, web=[1.0, -1.0]),
        )


@pytest.mark.usefixtures("as_if_large")
def test_sequence_no_follows_write_order_when_largest_file_is_read_first(
    spark, tmp_path
):
    offset = 0
    for part, n_rows in {
        "00000": 2,
        "00001": 0,
        "00002": 900,
        "99999": 30,
        "100000": 400,
    }.items():
        table = pa.table({"id": pa.array(range(offset, offset + n_rows), pa.int64())})
        pq.write_table(table, tmp_path / f"part-{part}.parquet", row_group_size=100)
        offset += n_rows
    numbered_df = with_sequence_no(spark.read.parquet(str(tmp_path)))
    assert collect_records(numbered_df, "id") == [
        {"id": n, "sequence_no": n} for n in range(offset)
    ]


def test_sequence_no_follows_row_order_for_in_memory_input(spark):
    docs = with_conflicting_columns(
        spark, make_documents(EDGE_CASE_TEXTS * 2)
    ).withColumn("_metadata", F.lit("own"))
    numbered_df = with_sequence_no(docs.orderBy(F.desc("doc_id")))
    rows = collect_records(numbered_df, "sequence_no")
    assert numbered_df.columns == [*docs.columns, "sequence_no"]
    assert [row["text"] for row in rows] == (EDGE_CASE_TEXTS * 2)[::-1]
    assert_conflicting_columns_preserved(rows)
