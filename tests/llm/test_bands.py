from dataclasses import astuple

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    collect_records,
    with_conflicting_columns,
)
from vatloom.llm.bands import fit_bands
from vatloom.llm.fertility import SCRIPT_BANDS, QualityRules, evaluate_quality
from vatloom.llm.queries import read_documents

DEFAULT_SCRIPT_RULES = QualityRules(language_bands={})


def expected_band(rows, tail, margin):
    chars, fallback, evenness = (
        np.quantile([row[name] for row in rows], [tail, 1 - tail])
        * [1 - margin, 1 + margin]
        for name in ("chars_per_token", "fallback_share", "evenness")
    )
    return pytest.approx((*chars, fallback[1] + 0.02, evenness[0]), abs=0.002)


def test_thresholds_match_quantiles_with_margin_for_large_groups(spark):
    texts = [generate_prose(80, seed % 50) for seed in range(60)] + [
        generate_prose(50_000, 0),
        *EDGE_CASE_TEXTS,
    ]
    languages = [("xx", "xx", None)[i % 3] for i in range(len(texts))]
    docs = with_conflicting_columns(
        spark, make_documents(texts, lang=["rare", *languages[1:]])
    )
    rules = fit_bands(
        docs, DEFAULT_SCRIPT_RULES, tail=0.1, margin=0.2, min_documents=10
    )

    rows = [
        row for row in collect_records(evaluate_quality(docs)) if not row["base_failed"]
    ]
    language_rows = [row for row in rows if row["lang"] == "xx"]
    assert list(rules.language_bands) == [("xx", "latin")]
    assert astuple(rules.band("xx", "latin")) == expected_band(language_rows, 0.1, 0.2)
    assert astuple(rules.band("rare", "latin")) == expected_band(rows, 0.1, 0.2)
    assert rules.band("xx", "cjk") == SCRIPT_BANDS["cjk"]


def test_fitted_bands_classify_held_out_documents(spark, medium_folder):
    labels = spark.read.parquet(f"{medium_folder}/labels.parquet")
    docs = read_documents(spark, medium_folder).join(labels, "doc_id")
    rules = fit_bands(
        docs.filter("quality = 1 AND doc_id % 2 = 0"),
        DEFAULT_SCRIPT_RULES,
        min_documents=30,
    )
    held_out = collect_records(evaluate_quality(docs.filter("doc_id % 2 = 1"), rules))
    high_quality_kept = [
        row["kept"]
        for row in held_out
        if row["quality"] == 1 and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for row in held_out if row["quality"] == 0]
    assert np.mean(high_quality_kept) > 0.95 and np.mean(low_quality_kept) < 0.25


def test_empty_input_leaves_rules_unchanged(spark):
    assert fit_bands(spark.createDataFrame(make_documents([]))) == QualityRules()
