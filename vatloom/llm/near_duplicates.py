"""Near-duplicate document clustering using MinHash LSH and star graphs of candidate edges.

1. Deduplicate documents by shingle set, so a group of exact duplicates costs a single row.
2. Use each bucket's minimum doc_id as the centre of a star graph. This gives one candidate edge per
   member instead of one per pair. Verify the candidates against the full shingle sets.
3. Two members can match each other without matching their centre. Compare the members of buckets
   that still span multiple stars, in tiles of bounded size, until no link can be missing.
4. Compute connected components over the verified edges.

Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from vatloom.llm.arrays import Ragged, factorize
from vatloom.llm.batches import (
    Columns,
    release_memory,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from vatloom.llm.minhash import SimilarityConfig, band_buckets, shingle_sets
from vatloom.operators.graphs import connected_components
from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize, materialize_with_metrics

BLOCK_SHINGLES = 500_000
_LARGE_TILE_BYTES = 1 << 20


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept per input row.

    `component_id` is the minimum doc_id in the connected component, and that document is kept.
    Texts that are null or have no words are never matched. Neither are rows with a null doc_id,
    which get a null component and are kept. Duplicate rows get the same result, and different texts
    with the same doc_id can share edges. Each task compares two blocks of about `block_shingles`
    shingles at a time.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty(text_col).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    representatives = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    members = materialize(_shared_buckets(representatives))
    # Shingle sets are larger than their texts, so recompute them for the few candidate documents.
    candidates = lookup_join(
        texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    doc_shingles = materialize(_compute_shingle_sets(candidates, similarity))

    edges = materialize(_initial_star_edges(members, doc_shingles, similarity))
    unresolved, metrics = materialize_with_metrics(
        _unresolved_members(members, edges), count=F.count("*")
    )
    if metrics["count"]:
        tiles = _build_tiles(
            materialize(
                _filter_by_shingle_overlap(unresolved, doc_shingles, similarity)
            ),
            block_shingles,
        )
        edges = edges.unionByName(
            materialize(_cross_star_edges(tiles, doc_shingles, similarity))
        )

    components = connected_components(edges)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("least"))
    groups = lookup_join(
        representatives, lookup_join(components, min_nodes, "component"), "node"
    )
    return (
        lookup_join(
            sketches, groups.select("fingerprint", "node", "least"), "fingerprint"
        )
        .withColumn(
            "component_id", F.expr("nvl2(doc_id, coalesce(least, node, doc_id), NULL)")
        )
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, deduplicated by doc_id and text."""
    groups = near_duplicate_groups(docs, similarity, text_col)
    duplicate_ids = (
        groups.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("NOT kept")
    )
    dedup_window = Window.partitionBy("doc_id", F.xxhash64(text_col)).orderBy(F.lit(0))
    row_number_col = unique_column_name(docs, "repeat_no")
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        doc_shingles = shingle_sets(batch, similarity.shingle_words)
        return {
            "n_shingles": doc_shingles.lengths,
            "fingerprint": [xxh3_128_digest(shingles) for shingles in doc_shingles],
            "buckets": band_buckets(doc_shingles, similarity).to_lists(),
        }

    sketch_schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return with_computed_columns(
        texts, lambda: sketch_batch, sketch_schema, F.col("text")
    ).drop("text")


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> Columns:
        doc_shingles = shingle_sets(batch, similarity.shingle_words)
        signed_shingles = Ragged(
            doc_shingles.values.view(np.int64), doc_shingles.offsets
        )
        return {"size": doc_shingles.lengths, "shingles": signed_shingles.to_lists()}

    shingle_schema = "size long, shingles array<long>"
    return with_computed_columns(
        texts, lambda: shingle_batch, shingle_schema, F.col("text")
    ).drop("text")


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return bucket, doc_id, centre and n_members for buckets with more than one member."""
    members = representatives.selectExpr("explode(buckets) AS bucket", "node AS doc_id")
    centres = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("n_members")
    )
    return lookup_join(members, centres.filter("n_members > 1"), "bucket", "inner")


def _initial_star_edges(
    members: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the edges from centre `a` to member `b` that meet the similarity threshold."""
    edges = (
        members.filter("doc_id != centre")
        .selectExpr("centre AS a", "doc_id AS b")
        .distinct()
    )
    for endpoint in ("b", "a"):
        edges = lookup_join(
            edges,
            doc_shingles.toDF(endpoint, f"size_{endpoint}", f"shingles_{endpoint}"),
            endpoint,
            "inner",
        )
    intersection_size = F.size(F.array_intersect("shingles_a", "shingles_b")).cast(
        "long"
    )
    # Use `exists` to compute the intersection once, although the predicate references it twice.
    is_similar = F.exists(
        F.array(intersection_size),
        lambda n: similarity.holds(n, F.col("size_a"), F.col("size_b")),
    )
    return edges.filter(is_similar).select("a", "b")


def _unresolved_members(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return bucket, doc_id and star for a bucket's non-centre members if they span multiple stars."""
    stars = edges.groupBy(F.col("b").alias("doc_id")).agg(F.min("a").alias("star"))
    non_centres = lookup_join(
        members.filter("n_members > 2 AND doc_id != centre"), stars, "doc_id"
    )
    non_centres = non_centres.selectExpr(
        "bucket", "doc_id", "coalesce(star, doc_id) AS star"
    )
    bucket_flags = non_centres.groupBy("bucket").agg(
        F.expr("min(star) < max(star) AS divided")
    )
    return lookup_join(
        non_centres, bucket_flags.filter("divided"), "bucket", "left_semi"
    )


def _filter_by_shingle_overlap(
    unresolved: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other stars to possibly match, and add `size`.

    This prunes, in linear time, the many documents that collide only because of a shared passage.
    """
    shingles = lookup_join(
        doc_shingles, unresolved.select("doc_id", "star").distinct(), "doc_id", "inner"
    )
    shingles = shingles.selectExpr(
        "doc_id", "star", "size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(star) < max(star) AS shared")
    )
    candidates = (
        lookup_join(shingles, shingle_flags.filter("shared"), "shingle", "left_semi")
        .groupBy("doc_id", "size")
        .count()
        .filter(similarity.holds(F.col("count"), F.col("size"), F.col("count")))
    )
    return lookup_join(unresolved, candidates.drop("count"), "doc_id", "inner")


def _build_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks and pair the blocks into tiles for comparison.

    Blocks outside the bucket's largest star (`stray_blocks`) are paired with every block in the
    bucket. Members of the largest star are already connected, so its blocks are not paired with each
    other. Buckets with identical members, which can occur once per band, produce the same tiles.
    """
    bucket_stats = (
        members.groupBy("bucket", "star")
        .agg(
            F.sum("size").alias("size"),
            F.bit_xor(F.xxhash64("doc_id", "size")).alias("crowd"),
        )
        .groupBy("bucket")
        .agg(
            F.bit_xor("crowd").alias("crowd"),
            F.max(F.struct("size", "star"))["star"].alias("main_star"),
            F.ceil(F.max("size") / block_shingles).alias("main_blocks"),
            F.ceil((F.sum("size") - F.max("size")) / block_shingles).alias(
                "stray_blocks"
            ),
        )
    )
    block_expr = """if(star = main_star, stray_blocks + pmod(xxhash64(doc_id), main_blocks),
                  pmod(xxhash64(doc_id), stray_blocks))"""
    partners_expr = (
        "sequence(0L, stray_blocks + if(star = main_star, 0, main_blocks) - 1)"
    )
    return (
        lookup_join(members, bucket_stats.filter("stray_blocks > 0"), "bucket", "inner")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "xxhash64(crowd, least(block, partner), greatest(block, partner)) AS tile",
            "doc_id",
            "star",
            "block <= partner AS is_centre",
        )
        .distinct()
    )


def _cross_star_edges(
    tiles: DataFrame, doc_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def merge_tile_stars(tile: pa.Table) -> pa.Table:
        edges = _merge_stars(similarity, tile)
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        return edges

    tiles_with_shingles = lookup_join(tiles, doc_shingles, "doc_id", "inner")
    return tiles_with_shingles.groupBy("tile").applyInArrow(
        merge_tile_stars, "a long, b long"
    )


def _merge_stars(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare each `is_centre` row with the rest of the tile and return one edge per merged star."""
    doc_shingles = Ragged.from_lists(tile["shingles"])
    doc_shingles = Ragged(factorize(doc_shingles.values), doc_shingles.offsets)
    sizes = doc_shingles.lengths
    initial_stars = tile["star"].to_numpy()
    stars = initial_stars.copy()
    in_centre = np.zeros(len(doc_shingles.values), np.int32)
    for centre in np.flatnonzero(tile["is_centre"].to_numpy()):
        if (stars == stars[centre]).all():
            break
        in_centre[doc_shingles[centre]] = 1
        intersection_sizes = np.add.reduceat(
            in_centre[doc_shingles.values], doc_shingles.offsets[:-1], dtype=np.int32
        )
        in_centre[doc_shingles[centre]] = 0
        matched_stars = stars[
            similarity.holds(intersection_sizes.astype(np.int64), sizes, sizes[centre])
        ]
        stars[np.isin(stars, matched_stars)] = matched_stars.min()
    a, b = np.unique(
        np.stack([stars, initial_stars])[:, stars != initial_stars], axis=1
    )
    return pa.table({"a": a, "b": b})
