"""Exact similarity self-join: find all text pairs within edit distance 2 without a cross join.

Split the shorter text of such a pair into segments: two edits affect at most two of them, and the
rest appear in the other text, shifted by at most one position. Each text is therefore bucketed by
a hash of all but two segments, for every choice of the two, and only texts in the same bucket are
compared. If a bucket is oversized because many texts share a long substring, it is split again on
the two excluded segments, until it is small enough or its texts cannot be split any further.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize_with_metrics

_FIRST_SEGMENTS = 6
_LATER_SEGMENTS = 12


def find_similar_pairs(texts: DataFrame, max_bucket_size: int = 64) -> DataFrame:
    """Return the unique pairs (a, b, distance) of distinct `text` values at edit distance 1 or 2.

    Texts must have at least two characters. `max_bucket_size` is the threshold above which
    splitting a bucket is cheaper than comparing its texts; it doesn't affect the result.
    """
    # A text owns the buckets for its own length and probes those for lengths one or two shorter.
    entries = texts.selectExpr(
        "text", "explode(sequence(greatest(length(text) - 2, 2), length(text))) AS size"
    ).selectExpr(
        "text", "text AS rest", "size", "size AS bucket", "size = length(text) AS owner"
    )
    # Bucketing multiplies the rows, so Spark would pick too few partitions based on input size.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    candidates = []
    num_segments = _FIRST_SEGMENTS
    has_oversized_buckets = True
    while has_oversized_buckets:
        bucketed = _bucket_by_segments(
            entries.repartition(num_partitions), num_segments
        )
        shared, metrics = materialize_with_metrics(
            _filter_shared_buckets(bucketed, max_bucket_size),
            any_crowded=F.bool_or("crowded"),
        )
        candidates.append(_candidate_pairs(shared.filter("NOT crowded")))
        entries = shared.filter("crowded")
        num_segments = _LATER_SEGMENTS
        has_oversized_buckets = metrics["any_crowded"]

    return (
        reduce(DataFrame.union, candidates)
        .selectExpr(
            "least(a, b) AS a",
            "greatest(a, b) AS b",
            "levenshtein(a, b, 2) AS distance",
        )
        .filter("distance > 0")
        .distinct()
    )


def _bucket_by_segments(entries: DataFrame, num_segments: int) -> DataFrame:
    """Rebucket each entry once per pair of excluded segments `i < j` and per shift between them.

    `size` is the length of `rest` for bucket owners; for probe entries it is longer by `extra`.
    """
    shifts = "if(j = i + 1, array(0), sequence(extra - 1, 1))"
    bounds = {
        "cut1": "i * size DIV parts",
        "cut2": "(i + 1) * size DIV parts + shift",
        "cut3": "j * size DIV parts + shift",
        "cut4": "(j + 1) * size DIV parts + extra",
    }
    key_parts = (
        "left(rest, cut1), substr(rest, cut2 + 1, cut3 - cut2), substr(rest, cut4 + 1)"
    )
    return (
        entries.selectExpr(
            "*", f"least(size, {num_segments}) AS parts", "length(rest) - size AS extra"
        )
        .selectExpr("*", "explode(sequence(0, parts - 2)) AS i")
        .selectExpr("*", "explode(sequence(i + 1, parts - 1)) AS j")
        .selectExpr("*", f"explode({shifts}) AS shift")
        .selectExpr("*", *(f"int({bound}) AS {name}" for name, bound in bounds.items()))
        .selectExpr(
            "text",
            "substr(rest, cut1 + 1, cut2 - cut1) || substr(rest, cut3 + 1, cut4 - cut3) AS rest",
            "cut2 - cut1 + cut4 - cut3 - extra AS size",
            f"xxhash64(bucket, i, j, {key_parts}) AS bucket",
            "owner AND shift = 0 AS owner",
        )
    )


def _filter_shared_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.expr("bool_or(owner) AND count(*) > 1 AS shared"),
            F.expr(
                f"count_if(owner) > {max_bucket_size:d} AND min(size) > 2 AS crowded"
            ),
        )
        .filter("shared")
        .drop("shared")
    )
    return lookup_join(entries, buckets, "bucket", "inner")


def _candidate_pairs(entries: DataFrame) -> DataFrame:
    owners = entries.filter("owner").selectExpr("bucket", "text AS a")
    return lookup_join(
        entries.selectExpr("bucket", "text AS b"), owners, "bucket", "inner"
    )
