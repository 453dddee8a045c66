"""Queries that run each corpus operator on a full table in a data folder and return a flat summary."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vatloom.llm import warc
from vatloom.llm.attribution import count_tokens
from vatloom.llm.batches import text_or_empty
from vatloom.llm.bpe import encode_documents
from vatloom.llm.curriculum import TrainingMix, mix_sources, build_round_robin_schedule
from vatloom.llm.fertility import evaluate_quality
from vatloom.llm.impact_search import ImpactIndex, quantise
from vatloom.llm.minhash import SimilarityConfig
from vatloom.llm.near_duplicates import near_duplicate_groups
from vatloom.llm.pii.detector import detect_pii
from vatloom.llm.pii.examples import generate_synthetic_examples
from vatloom.llm.pii.training import train_detector
from vatloom.llm.repeats import remove_duplicate_substrings
from vatloom.llm.sharding import assign_shards
from vatloom.sources.scratch import materialize, new_scratch_path

# Weights at the start, middle and end of training. The curves integrate to 5, 2 and 1, and shift
# the mix from high-weight sources towards low-weight ones.
WEIGHT_CURVES = ((6.5, 4.75, 4.0), (1.5, 2.0, 2.5), (0.0, 1.25, 1.5))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def training_mix(docs: DataFrame) -> TrainingMix:
    """Build a mix with a budget of 1.5x the words in `docs` and at most two epochs per document."""
    return mix_sources(
        docs, build_round_robin_schedule(docs, WEIGHT_CURVES), budget=1.5, max_epochs=2
    )


def near_duplicate_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity on three-word shingles."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_groups(read_documents(spark, folder), similarity)


def archived_pages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC, normalise the archives and read each record back through the index."""
    streams_path = new_scratch_path(spark, "warc-streams")
    archives_path = new_scratch_path(spark, "warc")
    warc.write_archives(
        spark.read.parquet(f"{folder}/pages.parquet"), streams_path, datetime.now(UTC)
    )
    if (
        error_row := warc.normalise_archives(spark, streams_path, archives_path)
        .dropna(subset="error")
        .first()
    ):
        raise warc.CorruptArchiveError(f"{error_row.source}: {error_row.error}")
    is_revisit = "headers['warc-type'] = 'revisit'"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return warc.read_records(warc.read_index(spark, archives_path)).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if({is_revisit}, bigint(http_headers['content-length']), length(payload)) AS payload_bytes",
        f"if({is_revisit}, {declared_digest}, sha1(payload)) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def nearest_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product, excluding itself."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), quantise(F.col("embedding"), 256).alias("vector")
    )
    hits = ImpactIndex.build(vectors).top_k(
        vectors.filter("id % 50 = 0"), 5, skip_own_id=True
    )
    return hits.withColumnRenamed("id", "vec_id")


def removed_repeats_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on removing duplicate substrings of at least 400 bytes."""
    return remove_duplicate_substrings(read_documents(spark, folder), 400).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def mix_shares_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words each document contributes to the training mix and when it first appears."""
    return training_mix(read_documents(spark, folder)).shares()


def quality_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, tokenizer fertility metrics and quality verdict."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang")
    return evaluate_quality(docs).drop("text", "lang")


def section_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return token counts per title and paragraph. Documents without text get a row of nulls."""
    token_counts = count_tokens(read_documents(spark, folder)).select(
        "doc_id",
        "n_tokens",
        F.posexplode_outer("section_counts").alias("section_no", "section"),
    )
    return token_counts.selectExpr(
        "doc_id", "n_tokens AS doc_tokens", "section_no", "section.*"
    )


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its rule-based findings."""

    def format_spans(findings_col: str) -> Column:
        spans = F.transform(
            findings_col, lambda f: F.concat_ws(":", f.kind, f.start, f.end)
        )
        return F.array_join(spans, ",")

    detector = train_detector(generate_synthetic_examples(spark))
    findings_df = detect_pii(read_documents(spark, folder), detector)
    return findings_df.withColumn(
        "certain", F.filter("findings", lambda f: f.certain)
    ).select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(certain, each -> each.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )


def token_digests_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return encode_documents(read_documents(spark, folder), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts adjacent."""
    text_bytes = text_or_empty("text").cast("binary")
    records = read_documents(spark, folder).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("content"),
    )
    sharded = assign_shards(materialize(records), 40, F.col("size"), F.col("content"))
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)
