"""Fit the token fertility bands of quality rules to a trusted reference corpus."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatloom.llm.fertility import Band, QualityRules, evaluate_quality

# Added to the fitted limit on fallback token share, since many documents have no fallback tokens.
_FALLBACK_MARGIN = 0.02


def fit_bands(
    trusted_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.005,
    margin: float = 0.05,
    min_documents: int = 100,
    max_bands: int = 10_000,
    text: str = "text",
    lang: str = "lang",
) -> QualityRules:
    """Return `rules` with a band per script and (language, script) with at least `min_documents`.

    Each bound is the metric's `tail` or `1 - tail` quantile over the trusted documents, widened by
    the relative `margin`. Quantiles are exact over all documents, but metrics are rounded to three
    decimals so that tasks shuffle small histograms even for very common languages.

    Texts that fail the word-level rules, including null and empty ones, are excluded. Rows are not
    deduplicated. A document with a null language counts only towards its script. Groups that are
    too small or outside the `max_bands` largest keep their existing band, or fall back to their
    script's band.
    """
    if not 0 <= tail < 0.5 or not 0 <= margin < 1:
        raise ValueError(
            f"tail must be from 0 to 0.5 and margin from 0 to 1, not {tail}, {margin}"
        )

    def lower_bound(metric: str) -> Column:
        return F.percentile(F.floor(F.col(metric) * 1000), tail) / 1000 * (1 - margin)

    def upper_bound(metric: str) -> Column:
        return (
            F.percentile(F.ceil(F.col(metric) * 1000), 1 - tail) / 1000 * (1 + margin)
        )

    docs = trusted_docs.select(
        F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")
    )
    groups = (
        evaluate_quality(docs, rules)
        .filter("NOT base_failed AND n_words > 0")
        .withColumn("lang", F.expr("explode(array_distinct(array(lang, NULL)))"))
        .groupBy("lang", "script")
        .agg(
            F.count("*").alias("documents"),
            F.array(
                lower_bound("chars_per_token"),
                upper_bound("chars_per_token"),
                upper_bound("fallback_share") + _FALLBACK_MARGIN,
                lower_bound("evenness"),
            ).alias("limits"),
        )
        .filter(F.col("documents") >= min_documents)
        .orderBy(F.desc("documents"), "lang", "script")
        .take(max_bands)
    )
    script_bands = dict(rules.script_bands)
    language_bands = dict(rules.language_bands)
    for group in groups:
        if group.lang is None:
            script_bands[group.script] = Band(*group.limits)
        else:
            language_bands[group.lang, group.script] = Band(*group.limits)
    return replace(rules, script_bands=script_bands, language_bands=language_bands)
