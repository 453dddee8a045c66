"""Split text into words on ASCII whitespace (space, and tab through carriage return)."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from vatloom.llm.arrays import Ragged, lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """Each text's words, dictionary-encoded against `distinct` so each word is processed once."""

    distinct: pa.Array
    ids: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), offsets))
