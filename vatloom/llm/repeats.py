"""Exact substring deduplication across a corpus using suffix arrays.

Only suffixes that share a prefix need to be adjacent, so the suffix array is built per partition
instead of with a global sort:

1. Partition suffixes by the content of their prefix (see `stretches`). Initially only their
   positions are shuffled.
2. Skip partitions with a single anchor, which cannot contain duplicates, and deduplicate identical
   chunks so that each is sorted only once.
3. Sort the suffixes of each remaining partition with the difference-cover algorithm and compare
   adjacent prefixes byte by byte (see `suffix_array`).
4. Sort oversized partitions, such as those skewed by a very common passage, in blocks. To find
   cross-block duplicates, repartition one occurrence of each prefix per block using longer
   anchors. The longest anchor is the prefix itself, which only exact duplicates share.

No step misses a duplicate. Chunks are considered identical if their 128-bit digests match.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.llm.arrays import (
    Ragged,
    chunk_by_size,
    lengths_to_offsets,
    find_run_starts,
)
from vatloom.llm.batches import (
    Columns,
    flat_map_batches,
    text_or_empty,
    unique_column_name,
    with_computed_columns,
)
from vatloom.llm.stretches import TextChunker
from vatloom.llm.suffix_array import classify_windows
from vatloom.operators.joins import lookup_join
from vatloom.sources.scratch import materialize, materialize_with_metrics

MAX_PARTITION_BYTES = 1 << 20
_CUT_BYTES = 1 << 22
_SORTED_BYTES = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    text_col: str = "text",
    max_part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Add `removed_spans` and `kept_bytes`, the text's UTF-8 bytes without those spans.

    A byte is removed if it is part of a substring of `min_length` bytes that also occurs elsewhere
    in the same row or another row. All occurrences are removed, so duplicate rows of at least that
    length end up empty. Spans are maximal, end-exclusive byte ranges and may split a multi-byte
    character. Null text is treated as empty. doc_id may be null or non-unique.
    """
    if min_length < 1:
        raise ValueError(f"length must be positive, not {min_length}")
    text_bytes = text_or_empty(text_col).cast("binary")
    doc_key = F.struct(
        F.col("doc_id").alias("id"), F.xxhash64(text_bytes).alias("content")
    )
    anchor_sizes = sorted(
        {min_length // 3 + 1, min_length - min_length // 12, min_length}
    )
    texts = docs.select(doc_key.alias("doc"), text_bytes.alias("data"))
    covered = _find_duplicate_spans(texts, min_length, anchor_sizes, max_part_bytes)

    key_col = unique_column_name(docs, "doc")
    spans_col = unique_column_name(docs, "spans")
    spans_by_doc = covered.groupBy(F.col("doc").alias(key_col)).agg(
        F.sort_array(F.collect_set(F.array("start", "end"))).alias(spans_col)
    )
    joined = lookup_join(
        docs.withColumn(key_col, doc_key), materialize(spans_by_doc), key_col
    )
    schema = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    return with_computed_columns(
        joined, lambda: _remove_spans, schema, text_bytes, F.col(spans_col)
    ).drop(key_col, spans_col)


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, anchor_sizes: Sequence[int], max_part_bytes: int
) -> DataFrame:
    """Return possibly overlapping duplicate spans (doc, start, end) in `texts` (doc, data)."""
    anchor_size, *longer_sizes = anchor_sizes
    chunks = materialize(_split_into_chunks(texts, min_length, anchor_size))
    candidate_partitions = (
        chunks.groupBy("part")
        .agg(F.sum("anchors").alias("anchors"))
        .filter("anchors > 1")
    )
    chunks = materialize(lookup_join(chunks, candidate_partitions, "part", "left_semi"))
    distinct_chunks, metrics = materialize_with_metrics(
        _deduplicate_chunks(chunks), largest=F.max("part_bytes")
    )

    chunks_to_sort = _with_chunk_bytes(
        distinct_chunks.filter("part_anchors > 1"), texts
    )
    if longer_sizes and (metrics["largest"] or 0) > max_part_bytes:
        n_blocks = F.ceil(F.col("part_bytes") / max_part_bytes)
        spans = materialize(_sort_partitions(chunks_to_sort, n_blocks, min_length))
        next_texts = spans.filter("data IS NOT NULL").selectExpr(
            "struct(digest, low) AS doc", "data"
        )
        cross_block_spans = _find_duplicate_spans(
            next_texts, min_length, longer_sizes, max_part_bytes
        ).selectExpr("doc.digest", "doc.low + start AS low", "doc.low + end AS high")
        duplicate_spans = (
            spans.filter("data IS NULL").drop("data").unionByName(cross_block_spans)
        )
    else:
        duplicate_spans = _sort_partitions(chunks_to_sort, F.lit(1), min_length).drop(
            "data"
        )

    whole_chunk_spans = distinct_chunks.filter("copies > 1").selectExpr(
        "digest", "0 AS low", "size AS high"
    )
    return lookup_join(
        chunks, duplicate_spans.unionByName(whole_chunk_spans), "digest", "inner"
    ).selectExpr("doc", "start + low AS start", "start + high AS end")


def _split_into_chunks(
    texts: DataFrame, min_length: int, anchor_size: int
) -> DataFrame:
    def chunk_texts(batch: pa.RecordBatch) -> Iterator[Columns]:
        chunker = TextChunker(min_length, anchor_size)
        for row_slice in chunk_by_size(
            pc.binary_length(batch["data"]).to_numpy(), _CUT_BYTES
        ):
            chunks = chunker.cut(Ragged.from_bytes(batch["data"][row_slice]))
            yield {"doc": batch["doc"][row_slice].take(chunks.pop("row")), **chunks}

    doc_type = texts.schema["doc"].dataType.simpleString()
    output_schema = (
        f"doc {doc_type}, start int, size int, part long, anchors int, digest binary"
    )
    return flat_map_batches(
        texts.filter(F.length("data") >= min_length), chunk_texts, output_schema
    )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with one of its locations and its partition totals."""
    distinct_chunks = chunks.groupBy("part", "digest", "size", "anchors").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start")).alias("place")
    )
    partition_totals = distinct_chunks.groupBy("part").agg(
        F.sum("size").alias("part_bytes"), F.sum("anchors").alias("part_anchors")
    )
    return (
        lookup_join(distinct_chunks, partition_totals, "part", "inner")
        .select("*", "place.*")
        .drop("place")
    )


def _with_chunk_bytes(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Return (part, part_bytes, digest, data) per chunk, joining each text only once."""
    chunks_by_doc = chunks.groupBy("doc").agg(
        F.collect_list(F.struct("part", "part_bytes", "digest", "start", "size")).alias(
            "wanted"
        )
    )

    def extract_bytes(batch: pa.RecordBatch) -> Iterator[Columns]:
        for row_slice in chunk_by_size(
            pc.binary_length(batch["data"]).to_numpy(), _CUT_BYTES
        ):
            source, chunk_lists = (
                Ragged.from_bytes(batch["data"][row_slice]),
                batch["wanted"][row_slice],
            )
            part, part_bytes, digest, starts, sizes = chunk_lists.flatten().flatten()
            starts = (
                np.repeat(source.offsets[:-1], chunk_lists.value_lengths())
                + starts.to_numpy()
            )
            data = [
                source.values[start : start + size].tobytes()
                for start, size in zip(starts.tolist(), sizes.to_numpy().tolist())
            ]
            yield {
                "part": part,
                "part_bytes": part_bytes,
                "digest": digest,
                "data": data,
            }

    output_schema = "part long, part_bytes long, digest binary, data binary"
    return flat_map_batches(
        lookup_join(texts, chunks_by_doc, "doc", "inner"), extract_bytes, output_schema
    )


def _sort_partitions(chunks: DataFrame, n_blocks: Column, min_length: int) -> DataFrame:
    """Suffix-sort each partition in `n_blocks` blocks; return chunk spans (digest, low, high, data).

    Spans with null data are duplicates. The others hold the distinct windows in each block of a
    split partition.
    """

    def sort_blocks(batch: pa.RecordBatch) -> Iterator[Columns]:
        members = batch["members"]
        is_split = batch["divided"].to_numpy(zero_copy_only=False)
        chunk_sizes = pc.binary_length(members.flatten().field("data")).to_numpy()
        block_sizes = np.diff(lengths_to_offsets(chunk_sizes)[members.offsets])
        for block_slice in chunk_by_size(block_sizes, _SORTED_BYTES):
            digests, data = members[block_slice].flatten().flatten()
            texts = Ragged.from_bytes(data)
            duplicate_mask, distinct_mask = classify_windows(texts, min_length)
            rows, low, high = _windows_to_spans(duplicate_mask, texts, min_length)
            null_data = pa.nulls(len(rows), pa.binary())
            yield {
                "digest": digests.take(rows),
                "low": low,
                "high": high,
                "data": null_data,
            }
            if is_split[block_slice].any():
                distinct_mask &= np.repeat(
                    is_split[block_slice], block_sizes[block_slice]
                )
                rows, low, high = _windows_to_spans(distinct_mask, texts, min_length)
                span_bytes = [
                    texts[row][start:end].tobytes()
                    for row, start, end in zip(rows, low, high)
                ]
                yield {
                    "digest": digests.take(rows),
                    "low": low,
                    "high": high,
                    "data": span_bytes,
                }

    block_id = F.pmod(F.xxhash64("digest"), n_blocks).alias("block")
    grouped = (
        chunks.select(
            "part", block_id, (n_blocks > 1).alias("divided"), "digest", "data"
        )
        .repartition("part", "block")
        .groupBy("part", "block", "divided")
        .agg(F.collect_list(F.struct("digest", "data")).alias("members"))
    )
    return flat_map_batches(
        grouped, sort_blocks, "digest binary, low int, high int, data binary"
    )


def _windows_to_spans(
    mask: np.ndarray, texts: Ragged, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the row and start/end byte offsets of each run of consecutive windows set in `mask`."""
    starts = np.flatnonzero(mask)
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    run_starts = find_run_starts(rows, starts - np.arange(len(starts)))
    low = starts[run_starts] - texts.offsets[rows[run_starts]]
    return (
        rows[run_starts],
        low,
        low + np.diff(run_starts, append=len(starts)) + window_size - 1,
    )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> Columns:
    removed_spans, kept_bytes = [], []
    for data, spans in zip(texts.to_pylist(), covered.to_pylist()):
        merged: list[tuple[int, int]] = []
        for start, end in spans or ():
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(merged[-1][1], end)
            else:
                merged.append((start, end))
        offsets = [0, *(offset for span in merged for offset in span), len(data)]
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return {"removed_spans": removed_spans, "kept_bytes": kept_bytes}
