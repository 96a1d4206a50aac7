"""Read and write web archives (WARC 1.1) and deduplicate responses into revisit records.

All functions exchange DataFrames with the columns of `RECORD_SCHEMA`. File I/O uses Spark's text
source and sink, so any storage system that Spark supports works, and a failed or re-executed task
leaves no partial archive.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.columns import left_join_as_struct
from tillroll.llm.texts import SLICE_BYTES, sliced_udf
from tillroll.operators.frames import lookup_join
from tillroll.scratch import materialize
from tillroll.sources.files import Folder

# Maps each column to its WARC header field, in write order. `Source-ID` is an extension field
# that holds the ID of the record's source row.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "source_id": "Source-ID",
}
# `other_fields` holds any extra header lines. The content block is `http_headers` + `payload`.
RECORD_SCHEMA = dict.fromkeys(HEADER_FIELDS, "string") | {
    "source_id": "bigint",
    "other_fields": "string",
    "http_headers": "binary",
    "payload": "binary",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_FIELD_TO_COLUMN = {name.lower(): column for column, name in HEADER_FIELDS.items()}
_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


def build_response_records(
    pages_df: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: datetime | None = None,
) -> DataFrame:
    """Build one response record per row, with the UTF-8 encoded `html` column as its payload.

    The capture time is `date`, which defaults to now. A null `html` becomes an empty payload, and a
    null or empty `url` becomes `about:blank`. The nullable integer `key` becomes `source_id`. Other
    columns are ignored. Record IDs are derived from the content, so duplicate rows produce
    identical records.
    """
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    responses_df = pages_df.select(
        F.col(key).cast("bigint").alias("source_id"),
        F.coalesce(F.nullif(F.col(url), F.lit("")), F.lit("about:blank")).alias(
            "target_uri"
        ),
        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"),
    ).withColumns(
        {
            "record_type": F.lit("response"),
            "date": F.lit(timestamp),
            "content_type": F.lit("application/http; msgtype=response"),
            "payload_digest": _digest("payload"),
            "http_headers": F.format_string(
                "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                "Content-Length: %d\r\n\r\n",
                F.length("payload"),
            ).cast("binary"),
        }
    )
    records_df = responses_df.withColumn(
        "record_id", _record_id("source_id", "target_uri", "date", "payload_digest")
    )
    missing = {
        col: dtype
        for col, dtype in RECORD_SCHEMA.items()
        if col not in records_df.columns
    }
    null_columns = {col: F.lit(None).cast(dtype) for col, dtype in missing.items()}
    return records_df.withColumns(null_columns).select(*RECORD_SCHEMA)


def deduplicate(records_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace responses that duplicate a payload of at least `min_bytes` with revisit records.

    The original is the first response ordered by `source_id` (nulls last), date and record ID. Each
    new revisit gets a new record ID, keeps its HTTP headers and references the original. Existing
    revisits are updated to reference the original too. Exact duplicates that share a record ID
    remain duplicates. Only headers are shuffled to find the originals, and partial aggregation
    first reduces them to one row per payload per task.
    """
    is_response = F.col("record_type") == "response"
    records_df = records_df.select(*RECORD_SCHEMA).withColumn(
        "payload_digest",
        F.coalesce("payload_digest", F.when(is_response, _digest("payload"))),
    )
    is_eligible = is_response & (F.length("payload") >= min_bytes) | (
        (F.col("record_type") == "revisit") & F.col("payload_digest").isNotNull()
    )
    originals_df = materialize(
        records_df.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(_first_response("target_uri"), F.count("*").alias("captures"))
        .filter("captures > 1 AND original IS NOT NULL")
        .select("payload_digest", "original.*")
    )
    row_bytes = 400 + F.zeroifnull(F.octet_length("target_uri"))
    join_keys = {"payload_digest": F.col("payload_digest")}
    joined_df = left_join_as_struct(
        records_df, originals_df, join_keys, "original", row_bytes
    )

    revisit = {
        "record_type": F.lit("revisit"),
        "record_id": F.when(is_response, _record_id("record_id")).otherwise(
            F.col("record_id")
        ),
        "profile": F.coalesce("profile", F.lit(IDENTICAL_PAYLOAD_PROFILE)),
        "refers_to": F.col("original.record_id"),
        "refers_to_uri": F.col("original.target_uri"),
        "refers_to_date": F.col("original.date"),
        "payload": F.lit(b""),
    }
    is_duplicate = is_eligible & (F.col("record_id") != F.col("original.record_id"))
    return joined_df.withColumns(
        {
            col: F.when(is_duplicate, value).otherwise(F.col(col))
            for col, value in revisit.items()
        }
    ).drop("original")


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return each record's header columns plus `payload_bytes`, `payload_sha256` and `original`.

    For a revisit, these describe the first response with the same payload digest, and `original`
    holds that response's `source_id`, `date`, `record_id` and `target_uri`. All three are null if
    no response matches. Other records describe their own payload and have a null `original`.
    """
    headers_df = materialize(
        records_df.select(
            *HEADER_FIELDS,
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_sha256"),
        )
    )
    payload_columns = ["payload_bytes", "payload_sha256"]
    originals_df = (
        headers_df.filter("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(_first_response("target_uri", *payload_columns))
        .withColumns({col: F.col("original")[col] for col in payload_columns})
        .withColumn(
            "original", F.col("original").dropFields("unnumbered", *payload_columns)
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = headers_df.filter(is_revisit).drop(*payload_columns)
    resolved_df = lookup_join(revisits_df, originals_df, ["payload_digest"], "left")
    return headers_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def write_archives(
    records_df: DataFrame, path: str, records_per_file: int = 50_000
) -> None:
    """Write `.warc.gz` files to the new directory `path`; each task writes its own partition.

    Content lengths and block digests are recomputed, null fields are omitted, and line breaks in
    field values are percent-encoded. Each record is a separate gzip member, so readers can seek
    to it.
    """

    def format_field(name: str, value: Column) -> Column:
        for character in _LINE_END:
            value = F.replace(value, F.lit(character), F.lit(f"%{ord(character):02X}"))
        return F.concat(F.lit(f"{name}: "), value)

    block = F.concat(
        *(F.coalesce(col, F.lit(b"")) for col in ("http_headers", "payload"))
    )
    header = F.concat_ws(
        _LINE_END,
        F.lit("WARC/1.1"),
        *(
            format_field(name, F.col(col).cast("string"))
            for col, name in HEADER_FIELDS.items()
        ),
        F.nullif(F.col("other_fields"), F.lit("")),
        format_field("WARC-Block-Digest", _digest("block")),
        format_field("Content-Length", F.length("block").cast("string")),
    )
    record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), "block", F.lit(_BLANK_LINE)
    )
    gzip_member = sliced_udf(_gzip_unterminated_members, "binary")(record).cast(
        "string"
    )
    writer = records_df.withColumn("block", block).select(gzip_member).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(records_df.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, name.removesuffix(".txt") + ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the WARC files at `path`, which may be gzipped per file or per record.

    Each task streams its files and buffers only a small batch of records. A corrupt or truncated
    record fails the job, as does an uncompressed file that is large enough for Spark to split.
    """
    text_df = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), recursiveFileLookup=True
    )
    fragments_df = text_df.select(
        F.col("value").cast("binary").alias("fragment"),
        F.col("_metadata.file_path").alias("file"),
        F.expr("_metadata.file_block_length = _metadata.file_size AS is_whole"),
    )
    column_types = RECORD_SCHEMA | {"source_id": "string"}
    schema = ", ".join(f"{col} {dtype}" for col, dtype in column_types.items())
    arrow_schema = pa.schema(column_types.items())

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for record in _parse_files(batches):
            records.append(record)
            buffered_bytes += 1024 + len(record["payload"])
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, arrow_schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    parsed_df = fragments_df.mapInArrow(parse_batches, schema)
    return parsed_df.withColumn("source_id", F.col("source_id").try_cast("bigint"))


def _digest(column: str) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(column, 256))


def _record_id(*columns: str) -> Column:
    """Derive a deterministic version 8 UUID from the values of `columns`."""
    hex_digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _first_response(*extra_columns: str) -> Column:
    sort_keys = [
        F.isnull("source_id").alias("unnumbered"),
        "source_id",
        "date",
        "record_id",
    ]
    response = F.when(
        F.col("record_type") == "response", F.struct(*sort_keys, *extra_columns)
    )
    return F.min(response).alias("original")


def _gzip_unterminated_members(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Gzip each record and drop the trailing zero byte, which the text sink adds as its separator.

    The gzip member of a record under 16 MiB always ends in a zero byte. A larger record's member
    is followed by an empty member, which does.
    """

    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record, compresslevel=3, mtime=0)
        return member[:-1] if member.endswith(b"\0") else member + compress_record(b"")

    return (
        pa.array(map(compress_record, part.to_pylist()), pa.binary()) for part in parts
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
    for (file, is_whole), file_rows in groupby(
        rows, lambda row: (row[1].as_py(), row[2].as_py())
    ):
        if not is_whole:
            raise ValueError(
                f"Compress {file}, or raise both spark.sql.files.maxPartitionBytes and "
                "spark.sql.files.openCostInBytes above its size"
            )
        try:
            yield from _assemble_records(row[0].as_py() for row in file_rows)
        except ValueError as error:
            raise ValueError(f"Damaged archive {file}: {error}") from error


def _assemble_records(fragments: Iterator[bytes]) -> Iterator[dict]:
    """Reassemble records from the fragments of a file that was split on blank lines."""
    for header in fragments:
        while header := header.strip(b"\r\n"):
            record, content_length = _parse_header(header)
            buffer = bytearray()
            while len(buffer) < content_length:
                if (fragment := next(fragments, None)) is None:
                    raise ValueError("the last record is cut off")
                buffer += fragment + _BLANK_LINE
            block = bytes(buffer[:content_length])
            header = bytes(buffer[content_length:])
            is_http = (
                record.get("content_type", "").lower().startswith("application/http")
            )
            payload_start = _END_OF_HTTP_HEADERS.search(block).end() if is_http else 0
            yield record | {
                "http_headers": block[:payload_start],
                "payload": block[payload_start:],
            }


def _parse_header(header: bytes) -> tuple[dict, int]:
    version, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split(_LINE_END)
    record, other_fields, content_length = {}, [], -1
    for line in lines:
        name, _, value = line.partition(":")
        name = name.lower()
        if name in _FIELD_TO_COLUMN:
            record[_FIELD_TO_COLUMN[name]] = value.strip(" \t")
        elif name == "content-length":
            content_length = int(value)
        elif name != "warc-block-digest":
            other_fields.append(line)
    if not version.startswith("WARC/") or content_length < 0:
        raise ValueError(f"expected a record header but found {header[:40]!r}")
    return (
        record | {"other_fields": _LINE_END.join(other_fields) or None},
        content_length,
    )
