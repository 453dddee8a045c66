"""Load the vocabulary files of public tokenizers.

Files are read on the driver and shipped with the tasks. Each is a megabyte or two, regardless of
corpus size.
"""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, resolving relative paths against `TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a `.tiktoken` file into a map from token to merge rank, which is also the token id."""
    lines = (line.split() for line in read_vocabulary(path).splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def tokens_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    """Return the tokens indexed by id, with empty bytes for unused ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return [tokens.get(rank, b"") for rank in range(max(tokens) + 1)]
