import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from vatloom.llm.impact_search import ImpactIndex, ShardSearcher, quantise

INT64_LIMITS = np.iinfo(np.int64)


def make_vector_df(spark, rows):
    ids, vectors = zip(*rows)
    return spark.createDataFrame(pa.table({"id": ids, "vector": vectors}))


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = {
            (
                -max(
                    min(sum(x * y for x, y in zip(query, vector)), INT64_LIMITS.max),
                    INT64_LIMITS.min,
                ),
                vector_id,
            )
            for vector_id, vector in rows
            if vector_id != query_id
        }
        for rank, (negated_score, vector_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vector_id, -negated_score


def test_top_k_matches_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.integers(-90, 90, (300, 8)).tolist(),
        *rng.integers(-1, 2, (100, 8)).tolist(),
        *[[70] * 8] * 200,
        *([0] * 8, [], [-5], [1] * 20, [2**40, -(2**40) + 1], [INT64_LIMITS.min, 3]),
    ]
    rows = list(enumerate(vectors, -50))
    queries = rows[::25] + rows[-5:]
    invalid_rows = [(None, [99] * 8), (9001, None), (9002, [99, None])]
    index = ImpactIndex.build(
        make_vector_df(spark, rows + rows[:9] + invalid_rows), shard_cells=2000
    )
    hits = index.top_k(
        make_vector_df(spark, queries + invalid_rows), 5, True, block_queries=10
    )
    assert index.n_shards > 4
    assert_same_rows(collect_rows(hits), brute_force_top_k(rows, queries, 5))


def test_reloaded_index_matches_brute_force(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-90, 90, (200, 8)).tolist())
    )
    ImpactIndex.build(make_vector_df(spark, rows), shard_cells=200).save(
        f"{tmp_path}/index"
    )
    hits = ImpactIndex.load(spark, f"{tmp_path}/index").top_k(
        make_vector_df(spark, rows), 3, True
    )
    assert_same_rows(collect_rows(hits), brute_force_top_k(rows, rows, 3))


def test_returns_all_rows_when_k_exceeds_index_size(spark):
    vectors = make_vector_df(spark, [(1, [2]), (2, [-3])]).withColumn(
        "shard", F.lit("extra")
    )
    hits = ImpactIndex.build(vectors).top_k(vectors.filter("id = 1"), 5)
    assert_same_rows(collect_rows(hits), [(1, 1, 1, 4), (1, 2, 2, -6)])


def test_score_bounds_prune_most_candidates(spark):
    vectors = np.random.default_rng(2).normal(0, 32, (4000, 64)).astype(int)
    index = ImpactIndex.build(make_vector_df(spark, list(enumerate(vectors.tolist()))))
    candidates = ShardSearcher(index.shards.toArrow()).possible_members(
        vectors[0], 5, np.arange(4000)
    )
    assert 5 <= len(candidates) < 1600


def test_quantise_rounds_down_and_rejects_non_finite_values(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        [1.0, float("nan")],
        [float("-inf")],
        [None],
        None,
    ]
    df = make_vector_df(spark, list(enumerate(vectors))).orderBy("id")
    quantised = collect_rows(df.select(quantise(F.col("vector"), 256)))
    assert [vector for (vector,) in quantised] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]
