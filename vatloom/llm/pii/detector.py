"""Shuffle-free PII detection and redaction for documents."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.llm.batches import (
    Columns,
    to_valid_utf8,
    unique_column_name,
    with_computed_columns,
)
from vatloom.llm.pii.boosting import BoostedTrees, logistic
from vatloom.llm.pii.candidates import PII_PREFILTER_PATTERN, generate_candidates
from vatloom.llm.pii.features import extract_features
from vatloom.llm.pii.rules import PII_KINDS, find_rule_based_spans

CANDIDATE_BATCH_SIZE = 10_000
_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, chance: double>>"


class Finding(NamedTuple):
    """A span with its calibrated PII probability (`chance`). `certain` marks rule-based matches."""

    kind: str
    start: int
    end: int
    certain: bool
    chance: float


@dataclass(frozen=True)
class Detector:
    """A boosted tree model with Platt scaling parameters and per-kind probability thresholds."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by kind and start offset."""
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        )
        texts_by_row = dict(zip(rows.to_pylist(), texts.take(rows).to_pylist()))
        candidates = (
            (row, span)
            for row, text in texts_by_row.items()
            for span in generate_candidates(text)
        )
        while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_features(texts_by_row[row], span) for row, span in batch]
            )
            probabilities = logistic(
                self.slope * self.trees.margins(features).round(1) + self.intercept
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds.get(span.kind, np.inf):
                    findings[row].append(Finding(*span, False, probability))
        for row, text in texts_by_row.items():
            findings[row] = _select_findings(text, findings[row])
        return findings


def detect_pii(
    docs: DataFrame, detector: Detector, text_col: str = "text"
) -> DataFrame:
    """Add `findings`, sorted by kind and start. Offsets are in code points, end-exclusive.

    Rule-based matches are always included. An accepted candidate is added unless those matches
    fully cover it or it overlaps a higher-probability candidate; ties go to the longer span. Null
    or empty text has no findings. Text is never truncated, regardless of length.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return {"findings": detector.find(texts)}

    return with_computed_columns(
        docs,
        lambda: detect_batch,
        f"findings {_FINDINGS_TYPE}",
        to_valid_utf8(text_col),
    )


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Replace each finding with a tag such as `[EMAIL]`, leaving nulls and other texts unchanged.

    Overlapping findings are merged and tagged with the kind of the first.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        pairs = zip(texts, detector.find(texts))
        masked = [
            _mask_findings(text.as_py(), findings) if findings else None
            for text, findings in pairs
        ]
        return {redacted_col: masked}

    redacted_df = with_computed_columns(
        docs, lambda: redact_batch, f"{redacted_col} string", to_valid_utf8(text_col)
    )
    return redacted_df.withColumn(text_col, F.coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def _select_findings(text: str, accepted: list[Finding]) -> list[Finding]:
    selected = [Finding(*span, True, 1.0) for span in find_rule_based_spans(text)]
    rule_mask = np.zeros(len(text), bool)
    model_mask = np.zeros(len(text), bool)
    for finding in selected:
        rule_mask[finding.start : finding.end] = True
    for finding in sorted(accepted, key=lambda f: (-f.chance, f.start - f.end)):
        span_slice = slice(finding.start, finding.end)
        if not rule_mask[span_slice].all() and not model_mask[span_slice].any():
            model_mask[span_slice] = True
            selected.append(finding)
    return sorted(selected, key=lambda f: (PII_KINDS.index(f.kind), f.start, f.end))


def _mask_findings(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda f: (f.start, -f.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
