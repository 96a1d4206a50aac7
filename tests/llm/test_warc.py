"""Tests for WARC archives. All pages, URLs and corrupt records are synthetic."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_query_matches_sql,
    table,
    add_conflicting_columns,
)
from tests.support import rows_of
from tillroll.llm import columns, warc
from tillroll.session import settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
BODY = "<p>é</p>" * 20


def create_response_records(spark, rows):
    pages = add_conflicting_columns(
        table(spark, PAGES_SCHEMA, rows), "payload", "date", "original", "record_type"
    )
    return warc.build_response_records(pages, date=datetime(2025, 1, 1, tzinfo=UTC))


def read_gzip_members(directory):
    """Yield each gzip member's header fields and block without using the library's reader."""
    for file in sorted(directory.glob("*.warc.gz")):
        remaining = file.read_bytes()
        while remaining:
            stream = zlib.decompressobj(wbits=31)
            header, _, block = stream.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n") and stream.eof
            yield dict(line.split(": ", 1) for line in lines), block[:-4]
            remaining = stream.unused_data


def test_arbitrary_payloads_round_trip(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "\r",
        "\n",
        "\r\n\r\n",
        "WARC/1.1\r\n",
        "Content-Length: 5",
        "\0",
        "é",
        "﻿",
    ]
    bodies = ["".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(3000)]
    bodies += [*EDGE_CASE_TEXTS, "y" * (17 << 20)]
    records = create_response_records(
        spark, [(n, f"http://a.example/{n}", html) for n, html in enumerate(bodies)]
    )
    warc.write_archives(records, str(tmp_path / "out"), records_per_file=700)
    assert len(list((tmp_path / "out").glob("*.warc.gz"))) > 3
    assert rows_of(warc.read_archives(spark, str(tmp_path / "out"))) == rows_of(records)


def test_each_record_is_a_gzip_member_with_recomputed_headers(spark, tmp_path):
    rows = [
        (2, "http://b.example/\r\nWARC-Type: forged", BODY),
        (1, "http://a.example/", BODY),
    ]
    warc.write_archives(
        warc.deduplicate(create_response_records(spark, rows)), str(tmp_path / "out")
    )
    members = sorted(
        read_gzip_members(tmp_path / "out"), key=lambda member: member[0]["Source-ID"]
    )
    for fields, block in members:
        assert fields["Content-Length"] == str(len(block))
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    (response, response_block), (revisit, revisit_block) = members
    assert (response["WARC-Type"], revisit["WARC-Type"]) == ("response", "revisit")
    assert response_block == revisit_block + BODY.encode()
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a.example/"
    assert revisit["WARC-Profile"] == warc.IDENTICAL_PAYLOAD_PROFILE


@pytest.mark.parametrize("broadcast_bytes", [columns.MAX_BROADCAST_BYTES, 0])
def test_revisits_resolve_to_first_page(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(columns, "MAX_BROADCAST_BYTES", broadcast_bytes)
    bodies = {
        1: "x" * 99,
        2: "x" * 99,
        3: "é" * 50,
        4: "é" * 50,
        5: None,
        6: "",
        None: BODY,
    }
    rows = [*bodies.items(), (10, BODY), *((n, BODY) for n in range(10, 500))]
    records = create_response_records(spark, [(n, None, html) for n, html in rows])
    warc.write_archives(warc.deduplicate(records), str(tmp_path / "out"))
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out")))
    result = resolved.selectExpr(
        "source_id", "payload_bytes", "original.source_id AS first_page"
    )
    assert rows_of(result) == [
        *[
            (1, 99, None),
            (2, 99, None),
            (3, 100, None),
            (4, 100, 3),
            (5, 0, None),
            (6, 0, None),
        ],
        *[(10, 180, None)] * 2,
        *[(n, 180, 10) for n in (*range(11, 500), None)],
    ]


def test_revisits_from_earlier_crawl_refer_to_new_original(spark):
    earlier_crawl = warc.deduplicate(
        create_response_records(spark, [(5, None, BODY), (6, None, BODY)])
    )
    merged = warc.deduplicate(
        earlier_crawl.union(create_response_records(spark, [(1, None, BODY)]))
    )
    original, *revisits = sorted(merged.collect(), key=lambda record: record.source_id)
    assert [(record.refers_to, record.payload) for record in revisits] == [
        (original.record_id, b"")
    ] * 2
    dangling = warc.resolve_revisits(
        earlier_crawl.filter("record_type = 'revisit'")
    ).first()
    assert (dangling.source_id, dangling.original, dangling.payload_bytes) == (
        6,
        None,
        None,
    )


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: a\r\n b\r\nContent-Length: 9\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress((header + b"\xff23456789\r\n\r\n") * 2)
    )
    records = warc.read_archives(spark, str(tmp_path))
    result = records.select("record_type", "other_fields", "payload")
    assert rows_of(result) == [("resource", "X-Note: a b", b"\xff23456789")] * 2
    (tmp_path / "b.warc").write_bytes(header + b"123")
    with pytest.raises(PythonException, match="b.warc: the last record is cut off"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_uncompressed_file_must_fit_in_one_split(spark, tmp_path):
    header = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 100000\r\n\r\n"
    (tmp_path / "a.warc").write_bytes((header + b"x" * 100_000 + b"\r\n\r\n") * 60)
    with pytest.raises(PythonException, match="openCostInBytes"):
        warc.read_archives(spark, str(tmp_path)).count()
    conf_keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    with settings(spark, dict.fromkeys(conf_keys, "8m")):
        assert warc.read_archives(spark, str(tmp_path)).count() == 60


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archives(
        warc.deduplicate(create_response_records(spark, [])), str(tmp_path / "out")
    )
    assert (
        warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path / "out"))
        ).collect()
        == []
    )


def test_sample_pages_match_sql(spark, medium_dir):
    assert_query_matches_sql(spark, medium_dir, "warc_revisits")
