"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
All stages except the last return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from ringledger.llm import mixing, near_duplicates, quality, queries, surrogates
from ringledger.llm.frames import read_table, stage
from ringledger.runtime import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on labels in ``sf_dir``. Null text is scored as empty."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates or duplicate rows.

    Documents with blank text are kept; rows without an id are dropped.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_size=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates, keeping every row. Update ``n_chars`` for non-null text."""
    pseudonymized = surrogates.replace_personal_data(
        docs, queries.get_surrogate_secret(spark)
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    return pseudonymized.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source, emitting each row at most twice with its original id.

    A null source is treated as a separate source.
    """
    return mixing.apply_mix(docs, queries.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its ids and position.

    Each copy of a repeated document is packed. Null text is treated as empty.
    """
    return queries.pack_training_sequences(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to shared scratch space and read back, so executor
    loss never recomputes an earlier stage. It is deleted once the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, transform in STAGES:
        folder = create_scratch_folder(spark)
        docs = stage(transform(spark, docs, sf_dir), folder)
        if previous_folder:
            previous_folder.discard()
        previous_folder = folder
    return docs
