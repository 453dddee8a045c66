"""Token counts per field or section of a document.

Tokenizing sections separately gives counts that don't sum to what a model sees, because tokens can
cross section boundaries. Instead, each document is encoded once in full. Token character spans are
joined to section spans, and a token that crosses a boundary is attributed by an explicit rule. Both
sides of the join are in the same row, so no shuffle is needed.
"""

import re
from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from vatloom.llm.batches import Columns, to_valid_utf8, with_computed_columns
from vatloom.llm.bpe import BytePairCodec
from vatloom.llm.vocabularies import MULTILINGUAL_RANKS, read_ranks, tokens_by_id

# Assign a boundary-crossing token to a section by first character, last character or largest overlap.
AttributionRule = Literal["first", "last", "largest"]

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*")
_SECTIONS_TYPE = "array<struct<name: string, start: int, end: int>>"
_COUNTS_SCHEMA = """n_tokens long, section_counts array<struct<
    name: string, start: long, end: long, n_tokens: long, n_crossing: long, token_share: double>>"""


class _Section(NamedTuple):
    name: str | None
    start: int
    end: int


def count_tokens(
    docs: DataFrame,
    sections: Column | None = None,
    rule: AttributionRule = "largest",
    vocabulary: str = MULTILINGUAL_RANKS,
    text: str = "text",
) -> DataFrame:
    """Add `n_tokens` and `section_counts`, whose entries cover the text and sum to `n_tokens`.

    `sections` is an array of (name, start, end) in code points, with `end` exclusive. By default,
    the first non-empty line is the `title` and each later one is a `paragraph`, including trailing
    newlines. Each entry holds the number of tokens assigned by `rule` (`largest` breaks ties in
    favour of the earlier section), how many of those cross a boundary, and `token_share`, the token
    count with crossing tokens prorated by character overlap.

    Text outside all sections gets entries with a null name. Where sections overlap, the overlap
    belongs to the one that starts first. Sections that are null, have a null bound or cover no text
    are omitted. Null or empty text has no tokens and no entries.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(
            f"rule must be one of {get_args(AttributionRule)}, not {rule!r}"
        )
    ranks = read_ranks(vocabulary)
    codec = BytePairCodec(ranks)
    token_sizes = np.array(list(map(len, tokens_by_id(ranks))))

    def count_batch(
        texts: pa.Array, custom_sections: pa.Array | None = None
    ) -> Columns:
        strings = texts.to_pylist()
        parsed = (
            map(_split_paragraphs, strings)
            if custom_sections is None
            else map(_parse_sections, custom_sections.to_pylist())
        )
        normalized = [
            _normalize_sections(doc_sections, len(string))
            for doc_sections, string in zip(parsed, strings)
        ]
        tokens = codec.encode(texts)
        spans = _character_spans(texts, token_sizes[tokens.values])
        return {
            "n_tokens": tokens.lengths,
            "section_counts": _attribute_tokens(*spans, normalized, rule),
        }

    inputs = [to_valid_utf8(text)] + (
        [] if sections is None else [sections.cast(_SECTIONS_TYPE)]
    )
    return with_computed_columns(docs, lambda: count_batch, _COUNTS_SCHEMA, *inputs)


def join_fields(fields: Sequence[str], separator: str = "\n") -> tuple[Column, Column]:
    """Return the concatenated text of `fields` and one section per field. Nulls count as empty."""
    start, sections = F.lit(0), []
    for name in fields:
        end = start + F.length(to_valid_utf8(name))
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *map(to_valid_utf8, fields)), F.array(*sections)


def _split_paragraphs(text: str) -> list[_Section]:
    spans = (match.span() for match in _PARAGRAPH_PATTERN.finditer(text))
    return [
        _Section("paragraph" if i else "title", *span) for i, span in enumerate(spans)
    ]


def _parse_sections(sections: list[dict | None] | None) -> list[_Section]:
    parsed = (_Section(**entry) for entry in sections or () if entry)
    return [section for section in parsed if None not in (section.start, section.end)]


def _normalize_sections(sections: list[_Section], length: int) -> list[_Section]:
    """Clip sections and fill gaps so that each character belongs to exactly one section."""
    normalized, prev_end = [], 0
    for name, start, end in sorted(sections, key=lambda section: section.start):
        start = max(start, prev_end)
        end = min(end, length)
        if start < end:
            if prev_end < start:
                normalized.append(_Section(None, prev_end, start))
            normalized.append(_Section(name, start, end))
            prev_end = end
    return (
        [*normalized, _Section(None, prev_end, length)]
        if prev_end < length
        else normalized
    )


def _character_spans(
    texts: pa.Array, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token start and end offsets in the concatenated texts, widened to whole characters."""
    is_char_start = Ragged.from_bytes(texts).values & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_char_start)
    byte_offsets = lengths_to_offsets(token_sizes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _attribute_tokens(
    starts: np.ndarray,
    ends: np.ndarray,
    sections_by_doc: list[list[_Section]],
    rule: AttributionRule,
) -> pa.Array:
    fields = [("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    section_lists = pa.array(sections_by_doc, pa.list_(pa.struct(fields)))
    sections = dict(zip(_Section._fields, section_lists.flatten().flatten()))
    boundaries = lengths_to_offsets(
        pc.subtract(sections["end"], sections["start"]).to_numpy()
    )

    def count_by_section(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(boundaries) - 1)

    first_section = np.searchsorted(boundaries, starts, "right") - 1
    is_crossing = ends > boundaries[first_section + 1]
    n_contained = count_by_section(first_section[~is_crossing])
    crossing_idx = np.flatnonzero(is_crossing)

    # Build one (token, section) pair for each section that a crossing token overlaps.
    n_spanned = (
        np.searchsorted(boundaries, ends[crossing_idx]) - first_section[crossing_idx]
    )
    token_idx = np.repeat(crossing_idx, n_spanned)
    section_idx = concat_ranges(first_section[crossing_idx], n_spanned)
    overlap = np.minimum(ends[token_idx], boundaries[section_idx + 1])
    overlap -= np.maximum(starts[token_idx], boundaries[section_idx])
    sort_key = {"first": section_idx, "last": -section_idx, "largest": -overlap}[rule]
    n_crossing = count_by_section(
        section_idx[np.lexsort((sort_key, token_idx))[find_run_starts(token_idx)]]
    )

    sections["n_tokens"], sections["n_crossing"] = n_contained + n_crossing, n_crossing
    sections["token_share"] = n_contained + count_by_section(
        section_idx, overlap / (ends[token_idx] - starts[token_idx])
    )
    entries = pa.record_batch(sections).to_struct_array()
    return pa.ListArray.from_arrays(section_lists.offsets, entries)
