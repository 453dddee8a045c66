"""Byte-level BPE encoding and decoding, with merges vectorized over padded matrices.

Each chunk of documents is pre-tokenized, and the distinct pieces are bucketed by length into
matrices. At each step, every row merges its leftmost lowest-rank pair, looked up in a hash table of
token pairs. The merged column and any finished rows are then dropped. No shuffle is needed.
"""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.llm.arrays import Ragged, lengths_to_offsets, splitmix64
from vatloom.llm.batches import Columns, to_valid_utf8, with_computed_columns
from vatloom.llm.pieces import PreTokenizer
from vatloom.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks, tokens_by_id

# Sentinel used both as row padding and as the rank of a pair that can't be merged.
_NO_RANK = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (0, 4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)


def encode_documents(
    docs: DataFrame,
    vocabulary: str = MULTILINGUAL_RANKS,
    text: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and, if `round_trip` is set, `decoded` with those IDs decoded back to bytes.

    No special tokens are used. Null and empty texts encode to an empty list. Texts are never
    truncated, and each row is encoded independently, including duplicates.
    """
    codec = BytePairCodec(read_ranks(vocabulary))

    def encode_batch(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        decoded = {"decoded": codec.decode(ids).to_bytes()} if round_trip else {}
        return {"token_ids": ids.to_lists(), **decoded}

    output_ddl = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return with_computed_columns(
        docs, lambda: encode_batch, output_ddl, to_valid_utf8(text)
    )


def decode_documents(
    df: DataFrame, vocabulary: str = MULTILINGUAL_RANKS, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the token IDs as bytes. Null lists, null IDs and unknown IDs yield no bytes."""
    codec = BytePairCodec(read_ranks(vocabulary))

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": codec.decode(Ragged.from_lists(id_lists)).to_bytes()}

    valid_ids = F.filter(ids, lambda token_id: token_id.between(0, codec.size - 1))
    return with_computed_columns(
        df, lambda: decode_batch, "decoded binary", F.coalesce(valid_ids, F.array())
    )


class PairRankTable:
    """A linear-probing hash table that maps a token pair to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._mask = (2 << len(merges).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._locate(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots].reshape(left.shape)

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, splitmix64(keys.view(np.uint64)).view(np.int64) & self._mask


class BytePairCodec:
    """A batch BPE encoder and decoder. The vocabulary must contain all 256 single-byte tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._tokens = pa.array(tokens_by_id(ranks), pa.large_binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairRankTable(ranks)
        self._splitter = PreTokenizer()
        self.size = len(self._tokens)

    def encode(self, texts: pa.Array) -> Ragged:
        pieces, offsets = self._splitter.split(texts)
        dict_encoded = pieces.dictionary_encode()
        piece_ids = Ragged(dict_encoded.indices.to_numpy(), offsets)
        return piece_ids.expand(self._encode_pieces(dict_encoded.dictionary))

    def decode(self, ids: Ragged) -> Ragged:
        return ids.expand(Ragged.from_bytes(self._tokens))

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        piece_ids, tokens = map(np.concatenate, zip(*self._tokens_by_piece(pieces)))
        lengths = np.bincount(piece_ids, minlength=len(pieces))
        return Ragged(
            tokens[np.argsort(piece_ids, kind="stable")], lengths_to_offsets(lengths)
        )

    def _tokens_by_piece(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of piece IDs and token IDs, preserving token order within a piece."""
        # A piece found in the vocabulary is a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        yield np.flatnonzero(vocab_ids != _NO_RANK), vocab_ids[vocab_ids != _NO_RANK]

        piece_bytes = Ragged.from_bytes(pieces)
        lengths = np.where(vocab_ids == _NO_RANK, piece_bytes.lengths, 0)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            rows = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            # Pad one column on each side so that every token has two neighbours.
            matrix = np.full((len(rows), width + 2), _NO_RANK, np.int32)
            is_token = np.arange(width) < lengths[rows, None]
            matrix[:, 1:-1][is_token] = self._byte_ids[piece_bytes.take(rows).values]
            yield from self._merge_matrix(rows, matrix)

        if len(oversized_rows := np.flatnonzero(lengths > _BUCKET_WIDTHS[-1])):
            ranks = {token: rank for rank, token in enumerate(self._tokens.to_pylist())}
            for row in oversized_rows:
                tokens = _merge_with_heap(piece_bytes[row].tobytes(), ranks)
                yield np.full(len(tokens), row), np.array(tokens, np.int32)

    def _merge_matrix(
        self, piece_ids: np.ndarray, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks = self._pairs.ranks(tokens[:, :-1], tokens[:, 1:])
        while len(piece_ids):
            merge_idx = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(piece_ids)), merge_idx]
            is_done = merged == _NO_RANK
            final_tokens = tokens[is_done]
            is_token = final_tokens != _NO_RANK
            yield np.repeat(piece_ids[is_done], is_token.sum(axis=1)), final_tokens[
                is_token
            ]

            piece_ids, tokens, ranks, merge_idx, merged = (
                array[~is_done]
                for array in (piece_ids, tokens, ranks, merge_idx, merged)
            )
            tokens, ranks = _drop_column_per_row(
                tokens, merge_idx
            ), _drop_column_per_row(ranks, merge_idx)
            rows = np.arange(len(piece_ids))
            tokens[rows, merge_idx] = merged
            ranks[rows, merge_idx - 1] = self._pairs.ranks(
                tokens[rows, merge_idx - 1], merged
            )
            ranks[rows, merge_idx] = self._pairs.ranks(
                merged, tokens[rows, merge_idx + 1]
            )


def _drop_column_per_row(matrix: np.ndarray, column_per_row: np.ndarray) -> np.ndarray:
    is_before = np.arange(matrix.shape[1] - 1) < column_per_row[:, None]
    return np.where(is_before, matrix[:, :-1], matrix[:, 1:])


def _merge_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges using a heap, for long pieces where a scan per merge would take minutes."""
    size = len(piece)
    # Linked list indexed by token start offset: its end (0 once merged) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))

    def get_pair(start: int) -> tuple[int, int, int, int]:
        middle = ends[start]
        return (
            ranks.get(piece[start : ends[middle]], _NO_RANK),
            start,
            middle,
            ends[middle],
        )

    heap = [get_pair(start) for start in range(size - 1)]
    heapify(heap)
    while heap and heap[0][0] != _NO_RANK:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start:
                heappush(heap, get_pair(prev_starts[start]))
            if end < size:
                heappush(heap, get_pair(start))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
