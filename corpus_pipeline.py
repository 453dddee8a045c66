"""Pipeline that converts raw documents to token ids, numbered in training order.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. Handling of null, empty and duplicate rows is documented on
the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.llm.batches import to_valid_utf8
from vatloom.llm.bpe import encode_documents
from vatloom.llm.curriculum import with_sequence_no
from vatloom.llm.fertility import drop_low_quality
from vatloom.llm.minhash import SimilarityConfig
from vatloom.llm.near_duplicates import drop_near_duplicates
from vatloom.llm.pii.detector import redact
from vatloom.llm.pii.examples import generate_synthetic_examples
from vatloom.llm.pii.training import train_detector
from vatloom.llm.queries import read_documents, training_mix
from vatloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or fail the tokeniser-based checks."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    redacted = redact(docs, train_detector(generate_synthetic_examples(spark)))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_training_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, at most twice each, and return them in training order."""
    return training_mix(docs).in_training_order(with_positions=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's sequence number, its token ids, and whether they decode to its text."""
    return encode_documents(with_sequence_no(docs), round_trip=True).select(
        "doc_id",
        "sequence_no",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == to_valid_utf8("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mix", mix_training_data),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
