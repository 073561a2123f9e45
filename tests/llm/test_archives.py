"""Archives without repeated payloads, on small made-up pages."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from mostrador.llm import archives, queries

SCHEMA = "page_id bigint, url string, html string, payload string, deal int"


@pytest.fixture(scope="module")
def pages():
    """Copies, an empty and a null payload, line breaks in an address, and a payload that looks like an archive itself."""
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    html = ["<p>one</p>", "<p>two é漢</p>", "<p>one</p>", "", None, inner, "\r\n\r\n", inner, "x" * 3_000_000, *["copy"] * 300]
    rows = [(i, f"http://a.example/{i}\r\nX: y" if i % 2 else None, h, "clash", 1) for i, h in enumerate(html)]
    return rows + [(None, None, "copy", None, None)]


def test_every_page_is_read_back(spark, pages, tmp_path):
    spark.createDataFrame(pages, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/pages.parquet")
    latest = {}
    for page_id, _, html, *_ in pages:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page_id is None else page_id)
    want = set()
    for page_id, _, html, *_ in pages:
        data, first = (html or "").encode(), latest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.add((page_id, len(data), digest, *(("response", None) if first == page_id else ("revisit", first))))
    got = queries.archive_pages(spark, str(tmp_path)).collect()
    assert len(got) == len(pages) and {tuple(r)[:5] for r in got} == want
    assert all(r.intact is (None if r.record_type == "revisit" else True) for r in got)


def test_revisits_get_their_payload_back(spark, pages, tmp_path):
    archives.write_archives(spark.createDataFrame(pages, SCHEMA), f"{tmp_path}/a", records_per_file=50)
    records = archives.read_archives(spark, f"{tmp_path}/a")
    assert records.where("payload is not null").count() == 7
    found = archives.resolve_revisits(records).select("page_id", "payload").collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in found) == sorted((str(p[0]), (p[2] or "").encode()) for p in pages)


def test_short_payloads_can_stay_whole(spark, pages):
    marked = archives.mark_revisits(spark.createDataFrame(pages, SCHEMA), min_bytes=5).where("refers_to is not null")
    assert sorted(r.page_id for r in marked.collect()) == [0, 5]


def test_records_follow_the_format(spark, tmp_path):
    """The page is made up for the test."""
    row = spark.createDataFrame([(7, "http://a.example/ b", "<p>é</p>", None, None)], SCHEMA)
    archives.write_archives(row, f"{tmp_path}/a")
    (file,) = Path(f"{tmp_path}/a").glob("part-*")
    head, http, payload, end = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n")
    lines = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and end == b""
    assert lines[b"WARC-Target-URI"] == b"http://a.example/b" and lines[b"WARC-Record-ID"] == b"<urn:page:7>"
    assert int(lines[b"Content-Length"]) == len(http) + 4 + len(payload) and payload.decode() == "<p>é</p>"


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_pages(spark, str(tmp_path)).count() == 0
