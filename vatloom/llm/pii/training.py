"""Training and calibration of the PII detector."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatloom.llm.arrays import Ragged
from vatloom.llm.batches import (
    Columns,
    rows_to_columns,
    flat_map_batches,
    to_valid_utf8,
    with_computed_columns,
)
from vatloom.llm.pii.boosting import BoostedTrees, logistic
from vatloom.llm.pii.candidates import generate_candidates
from vatloom.llm.pii.detector import CANDIDATE_BATCH_SIZE, Detector
from vatloom.llm.pii.features import extract_features
from vatloom.llm.pii.rules import PII_KINDS, SPANS_TYPE
from vatloom.sources.scratch import materialize


def train_detector(
    labelled_df: DataFrame, target_precision: float = 0.97, max_candidates: int = 20_000
) -> Detector:
    """Train a detector on a (text, spans) DataFrame in which all PII is labelled.

    The trees are fitted on at most `max_candidates` candidates from two thirds of the texts and
    calibrated on all candidates from the held-out third. Each kind's threshold is the lowest
    probability, no less than 0.5, at which the held-out candidates reach `target_precision`.
    Kinds that never reach it are detected by rules only.
    """
    candidates = materialize(_labelled_candidates(labelled_df))
    train_sample = (
        candidates.filter("NOT held_out").orderBy("lot").limit(max_candidates).toArrow()
    )
    if len(train_sample["label"].unique()) < 2:
        raise ValueError("training needs both personal data and look-alikes")
    trees = BoostedTrees.fit(
        _matrix(train_sample["features"]), train_sample["label"].to_numpy()
    )

    def score_batch(features: pa.Array) -> Columns:
        return {"margin": trees.margins(_matrix(features)).round(1)}

    held_out = candidates.filter("held_out")
    scored = with_computed_columns(
        held_out, lambda: score_batch, "margin double", F.col("features")
    )
    histogram = scored.groupBy("kind", "margin").agg(F.count_if("label"), F.count("*"))
    return Detector(
        trees, *_calibrate(sorted(histogram.collect(), reverse=True), target_precision)
    )


def _labelled_candidates(labelled_df: DataFrame) -> DataFrame:
    def extract_candidates(batch: pa.RecordBatch) -> Iterator[Columns]:
        candidates = (
            {
                "kind": span.kind,
                "features": extract_features(example["text"], span),
                "label": span._asdict() in (example["spans"] or ()),
                "held_out": example["lot"] % 3 == 0,
                "lot": example["lot"] ^ index,
            }
            for example in batch.to_pylist()
            for index, span in enumerate(generate_candidates(example["text"]))
        )
        while candidate_batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
            yield rows_to_columns(candidate_batch)

    examples = labelled_df.select(
        to_valid_utf8("text").alias("text"),
        F.col("spans").cast(SPANS_TYPE),
        F.xxhash64("text").alias("lot"),
    )
    output_schema = (
        "kind string, features array<double>, label boolean, held_out boolean, lot long"
    )
    return flat_map_batches(examples, extract_candidates, output_schema)


def _matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Ragged.from_lists(features).values.reshape(len(features), -1)


def _calibrate(
    histogram: list[tuple], target_precision: float
) -> tuple[float, float, dict[str, float]]:
    """Fit slope, intercept and thresholds to (kind, margin, positives, total) rows, sorted descending."""
    if not histogram:
        raise ValueError("there are too few labelled texts to hold any out")
    kinds, margins, positives, totals = map(np.array, zip(*histogram))

    # Platt scaling by Newton's method. A prior centred on the uncalibrated model (slope 1,
    # intercept 0) keeps the coefficients finite.
    design = np.stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(30):
        probabilities = logistic(coefs @ design)
        hessian = design * (
            totals * probabilities * (1 - probabilities)
        ) @ design.T + np.eye(2)
        coefs += np.linalg.solve(
            hessian, design @ (positives - totals * probabilities) + prior - coefs
        )

    slope, intercept = coefs.tolist()
    probabilities = logistic(slope * margins + intercept)
    thresholds = {}
    for kind in PII_KINDS:
        mask = (kinds == kind) & (probabilities >= 0.5)
        meets_target = np.cumsum(positives[mask]) >= target_precision * np.cumsum(
            totals[mask]
        )
        if meets_target.any():
            thresholds[kind] = (
                0.5
                if meets_target[-1]
                else float(probabilities[mask][meets_target][-1])
            )
    return slope, intercept, thresholds
