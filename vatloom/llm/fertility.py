"""Text quality filters based on tokeniser fertility.

Public vocabularies are trained on ordinary prose, so tokenisation statistics show how far a text
deviates from it. Symbol noise and all-caps text give few characters per token, garbled encodings
trigger byte fallback, and menus and repeated phrases have low token entropy. Normal ranges differ
by script and language, so each has its own threshold band. Texts are evaluated independently,
without a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.llm.arrays import Ragged, factorize, find_run_starts
from vatloom.llm.batches import (
    Columns,
    to_valid_utf8,
    unique_column_name,
    with_computed_columns,
)
from vatloom.llm.bpe import BytePairCodec
from vatloom.llm.vocabularies import (
    MULTILINGUAL_RANKS,
    SENTENCE_PIECES,
    read_ranks,
    read_vocabulary,
    tokens_by_id,
)
from vatloom.llm.words import WORD_PATTERN, Words

_SYMBOLS = b"#*$%&|<>"
# Regex character classes for the letters of each detected script.
_SCRIPT_PATTERNS = {
    "latin": r"\p{Latin}",
    "cyrillic": r"\p{Cyrillic}",
    "cjk": r"\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}",
    "other": r"\p{L}",
}
# The entropy of prose grows with its length, towards that of about this many equally likely tokens.
_PROSE_PERPLEXITY = 100
_MAX_CACHE_BYTES = 1 << 22
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, rejected_for string, script string, chars_per_token double,
    fallback_share double, token_entropy double, evenness double"""


@dataclass(frozen=True)
class Band:
    """Fertility metric thresholds. Evenness is entropy relative to prose of the same length."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_evenness: float


SCRIPT_BANDS = {
    "latin": Band(1.3, 6.5, 0.12, 0.88),
    "cyrillic": Band(1.2, 5.0, 0.12, 0.88),
    "cjk": Band(0.5, 3.0, 0.70, 0.80),
    "other": Band(0.3, 4.0, 1.00, 0.45),
}
LANGUAGE_BANDS = {
    ("de", "latin"): Band(1.7, 6.5, 0.06, 0.92),
    ("en", "latin"): Band(1.6, 6.5, 0.04, 0.93),
    ("es", "latin"): Band(1.5, 6.5, 0.06, 0.91),
    ("fr", "latin"): Band(1.5, 6.5, 0.06, 0.92),
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    A text needs at least `min_words` words, at most `max_repeat_percent` of them repeated, and
    metrics within its band. The band is looked up by language and main script, falling back to
    script alone. Metrics are averaged over the `vocabularies`, which are `.tiktoken` ranks or
    SentencePiece models. `bands.fit_bands` derives the bands from a corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    script_bands: Mapping[str, Band] = field(default_factory=SCRIPT_BANDS.copy)
    language_bands: Mapping[tuple[str, str], Band] = field(
        default_factory=LANGUAGE_BANDS.copy
    )
    vocabularies: Sequence[str] = (SENTENCE_PIECES, MULTILINGUAL_RANKS)

    def band(self, language: str | None, script: str) -> Band:
        return self.language_bands.get((language, script)) or self.script_bands[script]


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add count and fertility metrics, a `kept` flag and the first failed rule for each text.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words in repeated trigrams. `base_failed` covers the word count and repetition rules.
    Words are tokenised individually, so whitespace is ignored. A null or empty text has all-zero
    metrics and fails the word count rule. A null or unknown language uses its script's band.
    """
    tokeniser_factories = [_make_tokeniser_factory(path) for path in rules.vocabularies]

    def make_evaluator() -> Callable[[pa.Array, pa.Array], Columns]:
        tokenisers = [factory() for factory in tokeniser_factories]
        return lambda texts, languages: _evaluate_batch(
            texts, languages, rules, tokenisers
        )

    return with_computed_columns(
        docs,
        make_evaluator,
        _METRICS_SCHEMA,
        to_valid_utf8(text_col),
        F.col(lang_col).cast("string"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    row_col = unique_column_name(docs, "row")
    packed = docs.select(F.struct("*").alias(row_col), text_col, lang_col)
    return (
        evaluate_quality(packed, rules, text_col, lang_col)
        .filter("kept")
        .select(f"{row_col}.*")
    )


class _CachingTokeniser:
    """Tokeniser that caches the first few megabytes of words, which tend to cover the common ones."""

    def __init__(
        self, encode: Callable[[pa.Array], Ragged], is_fallback: Sequence[bool]
    ):
        self._encode = encode
        self.is_fallback = np.array(is_fallback)
        self._words = pa.array([], pa.string())
        self._tokens = Ragged.of([])

    def encode(self, words: pa.Array) -> Ragged:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses).cast(pa.string())
        tokens = self._tokens.followed_by(self._encode(new_words))
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, new_words]),
                tokens,
            )
        return tokens.take(cache_indices)


def _make_tokeniser_factory(path: str) -> Callable[[], _CachingTokeniser]:
    if not path.endswith(".tiktoken"):
        return partial(_load_sentencepiece, read_vocabulary(path))
    ranks = read_ranks(path)
    codec = BytePairCodec(ranks)

    def encode(words: pa.Array) -> Ragged:
        return codec.encode(pc.binary_join_element_wise("", words, " "))

    # In a byte-level vocabulary, tokens containing a partial UTF-8 character count as fallback.
    is_fallback = [
        "\ufffd" in token.decode(errors="replace") for token in tokens_by_id(ranks)
    ]
    return partial(_CachingTokeniser, encode, is_fallback)


def _load_sentencepiece(model: bytes) -> _CachingTokeniser:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(words: pa.Array) -> Ragged:
        return Ragged.of(
            processor.encode(list(words.to_numpy(zero_copy_only=False)), num_threads=1)
        )

    token_ids = range(len(processor))
    return _CachingTokeniser(
        encode, [processor.is_byte(i) or processor.is_unknown(i) for i in token_ids]
    )


def _evaluate_batch(
    texts: pa.Array,
    languages: pa.Array,
    rules: QualityRules,
    tokenisers: list[_CachingTokeniser],
) -> Columns:
    words = Words.of(texts)
    n_words = words.ids.lengths
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    word_chars = _sum_per_text(words, word_lengths)
    n_repeat_words = _count_repeated_words(words)
    scripts = _detect_main_scripts(words, word_lengths)
    metrics = [
        _compute_fertility(words, word_chars, tokeniser) for tokeniser in tokenisers
    ]
    chars_per_token, fallback_share, entropy, evenness = np.mean(metrics, axis=0)

    bands = [astuple(rules.band(*pair)) for pair in zip(languages.to_pylist(), scripts)]
    min_chars_per_token, max_chars_per_token, max_fallback_share, min_evenness = (
        np.array(bands).T
    )
    too_short = n_words < rules.min_words
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    violations = {
        "too_few_words": too_short,
        "repeated_words": too_repetitive,
        "byte_fallback": fallback_share > max_fallback_share,
        "short_tokens": chars_per_token < min_chars_per_token,
        "long_tokens": chars_per_token > max_chars_per_token,
        "low_entropy": evenness < min_evenness,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(words),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": too_short | too_repetitive,
        "kept": reasons == "",
        "rejected_for": pa.array(reasons, mask=reasons == ""),
        "script": scripts,
        "chars_per_token": chars_per_token,
        "fallback_share": fallback_share,
        "token_entropy": entropy,
        "evenness": evenness,
    }


def _sum_per_text(words: Words, values_by_word_id: np.ndarray) -> np.ndarray:
    return words.ids.sums(values_by_word_id[words.ids.values])


def _compute_fertility(
    words: Words, n_chars: np.ndarray, tokeniser: _CachingTokeniser
) -> list[np.ndarray]:
    """Return characters per token, fallback share, entropy in bits and evenness for each text."""
    word_tokens = tokeniser.encode(words.distinct)
    tokens = words.ids.expand(word_tokens)
    n_tokens = np.maximum(tokens.lengths, 1)
    n_fallback = _sum_per_text(
        words, word_tokens.sums(tokeniser.is_fallback[word_tokens.values])
    )

    for row in tokens:
        row.sort()
    text_indices = tokens.owners()
    run_starts = find_run_starts(tokens.values, text_indices)
    token_probs = (
        np.diff(run_starts, append=len(text_indices))
        / n_tokens[text_indices[run_starts]]
    )
    entropy = np.bincount(
        text_indices[run_starts], -token_probs * np.log2(token_probs), len(tokens)
    )
    prose_entropy = np.log2(np.maximum(1 / (1 / n_tokens + 1 / _PROSE_PERPLEXITY), 2))
    return [n_chars / n_tokens, n_fallback / n_tokens, entropy, entropy / prose_entropy]


def _count_symbols(words: Words) -> np.ndarray:
    word_bytes = Ragged.from_bytes(words.distinct)
    return _sum_per_text(
        words, word_bytes.sums(np.isin(word_bytes.values, list(_SYMBOLS)))
    )


def _detect_main_scripts(words: Words, word_lengths: np.ndarray) -> list[str]:
    """Return each text's main script by character count, classifying words by their first letter."""
    unmatched_ids = np.arange(len(word_lengths))
    script_totals = []
    for char_class in _SCRIPT_PATTERNS.values():
        is_match = pc.match_substring_regex(
            words.distinct.take(unmatched_ids), rf"^\P{{L}}*[{char_class}]"
        )
        is_match = is_match.to_numpy(zero_copy_only=False)
        matched_lengths = np.zeros_like(word_lengths)
        matched_lengths[unmatched_ids[is_match]] = word_lengths[unmatched_ids[is_match]]
        script_totals.append(_sum_per_text(words, matched_lengths))
        unmatched_ids = unmatched_ids[~is_match]
    return np.array(list(_SCRIPT_PATTERNS))[np.argmax(script_totals, axis=0)].tolist()


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids = words.ids.values
    text_indices = words.ids.owners()
    base = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    # Pack each trigram into an integer key, with its text index and three word ids as digits.
    trigram_keys = text_indices[starts]
    for shift in range(3):
        if (int(trigram_keys.max(initial=0)) + 1) * base >= 1 << 63:
            trigram_keys = factorize(trigram_keys)
        trigram_keys = trigram_keys * base + word_ids[starts + shift]
    trigram_keys = factorize(trigram_keys)
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_keys)[trigram_keys] > 1, None] + np.arange(3)
    ] = True
    return words.ids.sums(is_repeated)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    _, first_indices = np.unique(text_indices << 32 | line_codes, return_index=True)
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))
