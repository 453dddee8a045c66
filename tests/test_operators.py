import random
import statistics
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.compare import assert_same_rows, max_partition_share, collect_rows
from vatloom.operators import joins, ranges
from vatloom.operators.graphs import ancestors, connected_components, find_roots
from vatloom.operators.joins import lookup_join, salted_cross_join, salted_left_join
from vatloom.operators.ordered import OrderedRows, exact_medians
from vatloom.operators.ranges import covering_ranges, filter_by_keys
from vatloom.operators.similarity import find_similar_pairs
from vatloom.session import override_conf


def table(spark, rows, columns):
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))


@pytest.fixture
def half_on_one_key(spark):
    return spark.range(0, 40_000, 1, 16).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS value"
    )


def test_lookup_join_avoids_skew_of_plain_join(half_on_one_key, as_if_large):
    counts_df = half_on_one_key.groupBy("key").count()
    assert (
        max_partition_share(
            half_on_one_key.join(counts_df, "key").filter("value + count > 0")
        )
        > 0.5
    )
    assert (
        max_partition_share(
            lookup_join(half_on_one_key, counts_df, "key").filter("value + count > 0")
        )
        < 0.2
    )


@pytest.mark.parametrize(
    "value", ["value", "0L AS value"], ids=["different rows", "copies"]
)
def test_salted_join_distributes_skewed_right_key(
    spark, half_on_one_key, as_if_large, value
):
    left_df = spark.range(-3, 40_000).selectExpr(
        "id AS key", "explode(array(1, 2)) AS copy"
    )
    right_df = half_on_one_key.selectExpr("key", value)
    joined_df = salted_left_join(left_df, right_df, ["key"])
    assert max_partition_share(joined_df) < 0.3
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key", "left"))
    )


def test_salt_buckets_are_distributed_even_if_right_side_is_broadcastable(
    spark, half_on_one_key
):
    single_row_df = spark.range(-1, 0, 1, 1).toDF("key")
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            max_partition_share(
                salted_left_join(single_row_df, half_on_one_key, ["key"])
            )
            < 0.5
        )


def test_skewed_keys_beyond_salting_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(joins, "_ROWS_PER_LANE", 1)
    monkeypatch.setattr(joins, "_MAX_SALTED_KEYS", 2)
    left_df = spark.range(7).selectExpr("nullif(id, 6) AS key")
    right_df = spark.range(50).selectExpr("nullif(id % 5, 4) AS key", "id")
    expected = collect_rows(left_df.join(right_df, "key", "left"))
    assert_same_rows(
        collect_rows(salted_left_join(left_df, right_df, ["key"])), expected
    )


def test_covering_ranges_exclude_widest_gaps():
    spans = [(50, 50), (1, 2), (4, 9), (1000, 1001)]
    assert covering_ranges(spans, 9) == sorted(spans)
    assert covering_ranges(spans, 2) == [(1, 50), (1000, 1001)]
    assert covering_ranges([], 2) == []


@pytest.mark.parametrize("max_blocks", [3, 1000], ids=["too scattered", "as ranges"])
def test_filter_by_keys_matches_all_sparse_keys(spark, monkeypatch, max_blocks):
    monkeypatch.setattr(ranges, "_MAX_BLOCKS", max_blocks)
    keys = [-(2**63), 2**63 - 1, *(n**7 for n in range(-99, 100))]
    source_df = table(spark, [(n,) for n in keys + [2, 2**40, None]], "nr")
    filtered_df = filter_by_keys(
        source_df, table(spark, [(n,) for n in keys * 2 + [None]], "nr"), "nr"
    )
    assert sorted(collect_rows(filtered_df)) == [(n,) for n in sorted(keys)]


def test_salted_cross_join_returns_cartesian_product(spark):
    joined_df = salted_cross_join(
        spark.range(300), table(spark, [("a",), ("b",), (None,)], "label")
    )
    expected = [(number, label) for number in range(300) for label in ("a", "b", None)]
    assert_same_rows(collect_rows(joined_df), expected)


def test_running_aggregates_carry_across_slices(spark, as_if_large):
    rng = random.Random(2)
    keys = ["big"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(keys), position, rng.choice([None, -4, 0, 7, position]))
        for position in range(600)
    ]
    ordered = OrderedRows.of(
        table(spark, rows, "key position value"), ["position"], ["key"]
    )
    assert not ordered.has_one_slice
    result = ordered.running_sums(so_far=F.col("value")).greatest_before(
        best=F.col("value")
    )

    seen, expected = defaultdict(list), []
    for key, position, value in rows:
        previous_max = max(seen[key], default=None)
        seen[key] += [] if value is None else [value]
        expected.append(
            (key, position, value, sum(seen[key]) if seen[key] else None, previous_max)
        )
    assert_same_rows(collect_rows(result.rows), expected)


def test_medians_are_exact(spark, as_if_large):
    rng = random.Random(3)
    sizes = [*range(1, 12), 900]
    groups = {size: [float(rng.randrange(size)) for _ in range(size)] for size in sizes}
    df = table(
        spark, [(key, value) for key in groups for value in groups[key]], "key value"
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(collect_rows(exact_medians(df, ["key"], "value")), expected)


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [
        (1000, 1001),
        (1001, 1002),
        (1002, 1000),
        (1003, 1000),
        (2000, 2001),
        (2001, 2000),
    ]
    roots_df = find_roots(table(spark, chain + cycles, "node parent"))
    expected = [(*edge, 0, edge[0]) for edge in chain] + [
        (*edge, None, None) for edge in cycles
    ]
    assert_same_rows(collect_rows(roots_df), expected)


def test_ancestors_handles_chain_ending_in_cycle(spark):
    parents = {node: node + 1 for node in range(20)} | {20: 18}
    expected = {
        (node, ancestor)
        for node in parents
        for ancestor in range(min(node + 1, 18), 21)
    }
    assert_same_rows(
        collect_rows(ancestors(table(spark, parents.items(), "node parent"))), expected
    )


def test_connected_components_handles_long_path_star_and_small_cycles(spark):
    path = [(node, node + 1) for node in range(400)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycles = [(2000, 2001), (2001, 2000), (3000, 3001), (3001, 3002), (3002, 3000)]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(table(spark, path + star + cycles, "a b"))
    ):
        members[component].add(node)
    expected = [
        set(range(401)),
        set(range(1000, 1300)),
        {2000, 2001},
        {3000, 3001, 3002},
    ]
    assert sorted(members.values(), key=min) == expected


@pytest.mark.parametrize("crowd", [2, 1000], ids=["split to the end", "never split"])
def test_finds_all_pairs_within_edit_distance(spark, crowd):
    rng = random.Random(4)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            inserted = rng.choice(["", "A", "\U00020000"])
            text = text[:position] + inserted + text[position + rng.randint(0, 1) :]
        return text

    stems = "ABABA AAAAAAAAAA BRANCH0000012 BRANCH0000345 SOMELONGERNAMEWITHACOMMONENDING".split()
    texts = sorted({apply_random_edits(stem) for stem in stems for _ in range(25)})
    pairs = [(a, b, edit_distance(a, b)) for a, b in combinations(texts, 2)]
    result_df = find_similar_pairs(
        table(spark, [(text,) for text in texts], "text"), crowd
    )
    assert_same_rows(collect_rows(result_df), [pair for pair in pairs if pair[2] <= 2])
