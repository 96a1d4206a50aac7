"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the `documents` schema. Cheap filters run first to reduce the input to the two
stages that shuffle, and document-level deduplication runs before substring deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.language import drop_unidentified, fit_language_model
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import pack_documents, read_table
from tillroll.llm.repeats import strip_repeated_spans
from tillroll.llm.shingles import Similarity
from tillroll.llm.texts import limit_arrow_batch_size
from tillroll.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on `lang` and drop documents with no dominant known language."""
    limit_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID per cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, Similarity(percent=80, shingle_words=5))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence, and recompute `n_chars`."""
    limit_arrow_batch_size(spark)
    deduplicated_df = strip_repeated_spans(docs)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet in the shared directory and read by the next,
    so losing an executor recomputes at most part of one stage. Empty input produces no chunks.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
