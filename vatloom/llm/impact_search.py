"""Exact top-k inner product search over integer vectors, using score-at-a-time evaluation.

Vectors are hash-partitioned into shards of bounded size. A shard's index holds a posting list per
dimension, split into segments of rows with the same quantised impact. A query reads the segments in
descending order of maximum score contribution and accumulates upper bounds. It terminates early
once those bounds leave only a few top-k candidates, which are then scored exactly.

Queries are hash-partitioned into blocks, and each task searches one shard for one block. Nothing is
broadcast.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatloom.llm.arrays import Ragged, lengths_to_offsets, find_run_starts
from vatloom.sources.scratch import materialize_with_metrics

SHARD_CELLS = 1 << 19
# The index is replicated for every query block, so blocks are sized to roughly match shards.
BLOCK_QUERIES = 1 << 13
_BLOCK_CELLS = 1 << 22
_IMPACT_QUANTISATION_LEVELS = 32
# Check for early termination after reading these fractions of a query's postings.
_EARLY_TERMINATION_FRACTIONS = (1 / 16, 1 / 4, 1 / 2)
# Bounds are summed as doubles. This leaves a wide margin for floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9
_INT64_INFO = np.iinfo(np.int64)
_SHARD_COLUMNS = """shard long, ids array<long>, components array<long>, dimensions array<long>,
    impacts array<double>, segment_sizes array<long>, postings array<int>"""


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(scale * x), clamped to the int64 range.

    Return null if the vector is null or any component is null or non-finite.
    """
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class ImpactIndex:
    """Impact-ordered inverted index with one row of vectors and posting segments per shard.

    Shard ids are less than `n_shards`. Vectors and queries are DataFrames of (id, vector). Rows with
    a null id, vector or component are dropped, and identical rows are deduplicated. Shorter vectors
    are zero-padded.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def build(cls, vectors: DataFrame, shard_cells: int = SHARD_CELLS) -> "ImpactIndex":
        """Index all vectors, in shards of about `shard_cells` components."""
        vectors, metrics = materialize_with_metrics(
            _valid_vectors(vectors),
            cells=F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1)),
        )
        n_shards = ceil(metrics["cells"] / shard_cells) or 1
        sharded = vectors.withColumn(
            "shard", F.pmod(F.xxhash64("id", "vector"), F.lit(n_shards))
        )
        return cls(
            sharded.groupBy("shard").applyInArrow(_build_shard_index, _SHARD_COLUMNS),
            n_shards,
        )

    def save(self, path: str) -> None:
        """Write the index to a new Parquet directory so that later searches can reuse it."""
        # Limit rows per file: each shard row is several megabytes, and readers load rows in batches.
        self.shards.write.option("maxRecordsPerFile", 4).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImpactIndex":
        """Load an index written by `save`."""
        shards = spark.read.schema(_SHARD_COLUMNS).parquet(path)
        return cls(shards, (shards.agg(F.max("shard")).first()[0] or 0) + 1)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return up to `k` top matches per query as query_id, rank (1-based), id and score.

        Ties are broken by ascending id. Scores are clamped to the int64 range. Different queries
        with the same id are ranked together.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        queries, metrics = materialize_with_metrics(
            _valid_vectors(queries),
            count=F.count("*"),
            cells=F.expr("nvl(sum(size(vector)), 0)"),
        )
        n_blocks = ceil(
            max(metrics["count"] / block_queries, metrics["cells"] / _BLOCK_CELLS, 1)
        )
        blocks = queries.selectExpr(
            "*",
            f"pmod(xxhash64(id, vector), {n_blocks}) AS block",
            f"explode(sequence(0L, {self.n_shards - 1})) AS shard",
        )
        shards = self.shards.selectExpr(
            "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
        )

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            hits = [np.empty((3, 0), np.int64)]
            if shard.num_rows and block.num_rows:
                searcher = ShardSearcher(shard)
                vectors = Ragged.from_lists(block["vector"])
                for query_id, query in zip(block["id"].to_numpy(), vectors):
                    ids, scores = searcher.top_k(
                        query, k, query_id if skip_own_id else None
                    )
                    hits.append(np.stack([np.full_like(ids, query_id), ids, scores]))
            return pa.table(
                list(np.concatenate(hits, axis=1)), ["query_id", "id", "score"]
            )

        # A (shard, block) pair is compute-heavy for its size, so partitions must not be coalesced
        # by size. Extra partitions reduce hash collisions that would make pairs run sequentially.
        n_partitions = 4 * int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        shards, blocks = (
            df.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for df in (shards, blocks)
        )
        hits = shards.cogroup(blocks).applyInArrow(
            search_shard, "query_id long, id long, score long"
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
            f"rank <= {k}"
        )


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "CAST(id AS long) AS id", "CAST(vector AS array<long>) AS vector"
        )
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .distinct()
    )


def _build_shard_index(members: pa.Table) -> pa.Table:
    vectors = Ragged.from_lists(members["vector"])
    matrix = np.zeros((len(vectors), vectors.lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values

    rows, dimensions = np.nonzero(matrix)
    values = matrix[rows, dimensions].astype(float)
    step = np.ceil(np.abs(values).max(initial=1) / _IMPACT_QUANTISATION_LEVELS)
    # Round away from zero so that each impact gives an upper bound on its postings' contributions.
    impacts = np.sign(values) * np.ceil(np.abs(values) / step) * step
    order = np.lexsort((-impacts, dimensions))
    segment_starts = find_run_starts(dimensions[order], impacts[order])
    index_arrays = {
        "ids": members["id"].to_numpy(),
        "components": matrix.ravel(),
        "dimensions": dimensions[order[segment_starts]],
        "impacts": impacts[order[segment_starts]],
        "segment_sizes": np.diff(segment_starts, append=len(order)),
        "postings": rows[order].astype(np.int32),
    }
    columns = {name: pa.array([values]) for name, values in index_arrays.items()}
    return pa.table({"shard": members["shard"][:1], **columns})


class ShardSearcher:
    """Top-k searcher for a single shard of an `ImpactIndex`."""

    def __init__(self, shard: pa.Table):
        def read_column(name: str) -> np.ndarray:
            return Ragged.from_lists(shard[name]).values

        self._ids = read_column("ids")
        self._matrix = read_column("components").reshape(len(self._ids), -1)
        self._largest = np.abs(self._matrix, dtype=float).max(axis=0)
        self._dimensions = read_column("dimensions")
        self._impacts = read_column("impacts")
        self._sizes = read_column("segment_sizes")
        self._segments = list(
            Ragged(
                read_column("postings").astype(np.intp), lengths_to_offsets(self._sizes)
            )
        )

    def top_k(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows in descending score order."""
        resized_query = np.zeros(self._matrix.shape[1], np.int64)
        resized_query[: len(query)] = query[: len(resized_query)]
        is_eligible = (
            np.ones(len(self._ids), bool)
            if excluded_id is None
            else self._ids != excluded_id
        )
        candidates = self.possible_members(
            resized_query, k, np.flatnonzero(is_eligible)
        )
        ids = self._ids[candidates]
        scores = self._scores(candidates, resized_query)
        top_indices = np.lexsort((ids, ~scores))[:k]
        return ids[top_indices], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray
    ) -> np.ndarray:
        """Return the top-k candidates in `rows`, pruning those proven to score below `k` others."""
        if len(rows) <= k:
            return rows
        contributions = query[self._dimensions] * self._impacts
        # Segments with negative contributions can be omitted from an upper bound.
        order = np.flatnonzero(contributions > 0)
        order = order[np.argsort(-contributions[order])]
        posting_offsets = lengths_to_offsets(self._sizes[order])
        stops = np.searchsorted(
            posting_offsets,
            np.multiply(_EARLY_TERMINATION_FRACTIONS, posting_offsets[-1]),
        ).tolist()

        accumulators = np.zeros(len(self._ids))
        n_top_rows = min(4 * k, len(rows))
        for start, stop in zip([0, *stops], [*stops, len(order)]):
            if start < stop:
                segment_batch = order[start:stop]
                postings = np.concatenate(
                    [self._segments[segment] for segment in segment_batch.tolist()]
                )
                weights = np.repeat(
                    contributions[segment_batch], self._sizes[segment_batch]
                )
                accumulators += np.bincount(postings, weights, len(accumulators))
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self._dimensions[order[stop:]],
                contributions[order[stop:]],
            )
            upper_bounds = (
                accumulators[rows] + max_remaining.sum()
            ) * _TOLERANCE_FACTOR
            top_rows = rows[np.argpartition(upper_bounds, -n_top_rows)[-n_top_rows:]]
            candidates = rows[
                upper_bounds >= np.sort(self._scores(top_rows, query))[-k]
            ]
            if (
                len(candidates) * len(query)
                <= posting_offsets[-1] - posting_offsets[stop]
            ):
                break
        return candidates

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if (
            self._largest @ np.abs(query, dtype=float) * _TOLERANCE_FACTOR
            < _INT64_INFO.max
        ):
            return self._matrix[rows] @ query
        exact_scores = self._matrix[rows].astype(object) @ query.astype(object)
        return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
