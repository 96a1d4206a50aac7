"""Predefined jobs over a directory of corpus tables, each a function of `(spark, data_dir)`.

The directory contains these Parquet tables: `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
`SQL_FOLDER` holds DuckDB equivalents of the queries that SQL can express, for cross-checking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm import (
    bpe,
    chat_layouts,
    chat_template,
    packing,
    quality,
    search,
    warc,
)
from tillroll.llm.columns import left_join_as_struct
from tillroll.llm.language import fit_language_model, identify_languages
from tillroll.llm.near_duplicates import find_near_duplicate_groups
from tillroll.llm.repeats import remove_repeated_spans
from tillroll.llm.shingles import Similarity
from tillroll.llm.texts import limit_arrow_batch_size
from tillroll.llm.toxicity import fit_toxicity, score_toxicity
from tillroll.scratch import materialize, scratch_path

SQL_FOLDER = Path(__file__).parent / "sql"
SEQUENCE_LIMITS = packing.SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
END_OF_DOCUMENT = 0
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_PER_BATCH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table after applying `limit_arrow_batch_size` to the session."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report what was removed."""
    deduplicated = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "removed_chars", "removed_ranges")


def compute_chat_digests(records: DataFrame, part_bytes: int = 1 << 20) -> DataFrame:
    """Render (`conv_id`, `turn`, `record`) rows, then parse the output and compute its digests.

    Long conversations are processed in chunks of `part_bytes`, which does not affect the result.
    """
    turns = chat_layouts.normalize_turns(records)
    parts = chat_layouts.group_conversations(turns, part_bytes=part_bytes)
    rendered = chat_template.render(parts).select(
        "conv_id", "part", "formatted", "loss_spans"
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = chat_template.parse_rendered(rendered).select(
        "conv_id",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        F.length("loss_text").alias("loss_chars"),
        F.col("loss_text").cast("binary"),
        F.length("formatted").alias("formatted_chars"),
    )
    sorted_parts = parsed.sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(
        _digest_conversations, from_arrow_schema(_CHAT_DIGEST_SCHEMA)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled training split and score every document.

    A document with multiple labels is toxic if any label marks it as toxic.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = materialize(
        read_table(spark, data_dir, "labels")
        .where(~_is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labelled = left_join_as_struct(
        docs, labels, {"doc_id": F.col("doc_id")}, "label", F.lit(64)
    )
    model = fit_toxicity(labelled.select("text", "label.toxic"))
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs with at least 85% similarity."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads and list the stored records."""
    path = scratch_path(spark, "archives")
    records = warc.build_response_records(read_table(spark, data_dir, "pages"))
    warc.write_archives(warc.deduplicate(records, min_bytes=100), path)
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        F.col("source_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        "record_type",
        F.col("original.source_id").alias("refers_to"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, then hash the token ids and the decoded text."""
    tokenizer = bpe.load_tokenizer()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        bpe.count_token_ids("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to 1/1024 and find the top 10 non-self matches for every 100th one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", 1024).alias("vector")
    )
    return search.top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents, append `END_OF_DOCUMENT` and pack them, splitting to fill gaps."""
    segments = packing.pack_examples(
        docs,
        SEQUENCE_LIMITS,
        content="text",
        tokenizer=bpe.load_tokenizer(),
        end_id=END_OF_DOCUMENT,
        fill_gaps_from=16,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in packed sequences of up to 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails either base rule, and if it is kept."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality.apply_quality_rules(docs, report=QUALITY_METRICS)
    metrics = {name: F.col(name) for name in QUALITY_METRICS}
    failed = quality.TOO_SHORT.rejects(metrics) | quality.REPEATED_PHRASES.rejects(
        metrics
    )
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, failed.alias("base_failed"), "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate consecutive parts with the same `conv_id` into a digest row, one part at a time."""

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> tuple:
        turns_hasher = hashlib.sha256()
        loss_hasher = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hasher.update(part["lines"])
            loss_hasher.update(part["loss_text"])
            n_turns += part["n_turns"]
            loss_chars += part["loss_chars"]
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hasher.hexdigest(),
            loss_chars,
            loss_hasher.hexdigest(),
            formatted_chars,
        )

    parts = (part for batch in batches for part in batch.to_pylist())
    rows = (
        compute_digest(*group) for group in groupby(parts, lambda part: part["conv_id"])
    )
    while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), schema=_CHAT_DIGEST_SCHEMA
        )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
