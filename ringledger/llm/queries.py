"""Queries that run the corpus operators with production settings, given a session and a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ringledger.llm import mixing, packing, quality, records, secret_scan
from ringledger.llm.frames import read_table
from ringledger.llm.near_duplicates import near_duplicates
from ringledger.llm.projection_forest import ForestConfig, find_near_duplicate_vectors
from ringledger.llm.repeated_passages import remove_repeated_passages
from ringledger.llm.rule_ensemble import RuleEnsemble
from ringledger.llm.surrogates import replace_personal_data
from ringledger.llm.tokenization import Vocabulary
from ringledger.runtime import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.7

# Spark config key for the secret used to generate PII surrogates.
SURROGATE_SECRET_CONF = "spark.ringledger.surrogates.secret"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_SECRET_CONF, "trial")


def train_quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality model on the folder's labelled documents, holding out a quarter."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return quality.train_quality_model(read_table(spark, folder, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a 1.5-epoch mix with source weights 5, 2 and 1, using each document at most twice."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(5, 2, 1), total_share=1.5, max_repeats=2
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences (end-of-document id 0) and return the segments."""
    sequences = packing.pack_sequences(
        docs, Vocabulary.load(TOKENIZER, end_id=0), length=1024
    )
    return packing.explode_segments(sequences)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mix and its source's target."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = build_mix_plan(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in each text with surrogates and count the replacements."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_secret(spark), count_as="n_replaced"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents that share at least 80% of their four-word shingles."""
    return near_duplicates(
        read_table(spark, folder, "documents"), shingle_size=4, threshold=0.8
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality.quality_score(
        train_quality_model(spark, folder), col("text")
    ).alias("score")
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts by kind, a hash of regex-matched spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    secrets = secret_scan.find_secret_spans(col("text"), model, whole_assignments=True)
    findings = docs.select("doc_id", secrets.alias("found"))
    *pattern_kinds, model_kind = secret_scan.SECRET_KINDS

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        labels = transform(spans, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(labels, ",")

    digest = sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256")
    spans = format_spans(col("found")).alias("spans")
    return findings.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        digest,
        spans,
        count_spans(model_kind),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and cluster at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), ForestConfig(threshold=0.95)
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a scratch record store, then read back and summarize each record."""
    store_path = create_scratch_folder(spark).path
    vocabulary = Vocabulary.load(TOKENIZER, end_id=2)
    index = records.write_records(
        read_table(spark, folder, "documents"), store_path, vocabulary
    )
    stored_records = records.read_records(spark, store_path).withColumn(
        "ids_crc32", crc32("ids")
    )
    joined = stored_records.join(
        index.select("file", "offset", "start"), ["file", "offset"]
    )
    return joined.select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    segments = pack_training_sequences(read_table(spark, folder, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; return removal counts and a hash of what remains."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_length=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
