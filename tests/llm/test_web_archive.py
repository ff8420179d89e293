"""Web archives: every page is found again with its content, and equal pages are stored once."""

import base64
import gzip
import hashlib
import os
from pathlib import Path

import pytest

from riskweave.llm import web_archive
from riskweave.llm.jobs import archived_pages
from riskweave.session import scratch_path

DATA = os.environ["TEST_DATA_DIR"]

# Made-up pages: equal contents, line breaks in a URL, missing values, a repeated row and a URL that was archived often.
PAGES = [
    (1, "http://A.example.com:80/x\r\ny", "same"),
    (2, None, "same"),
    (3, "", "same"),
    (3, "", "same"),
    (None, "no scheme", "same"),
    (None, None, None),
    (5, "http://é.org/?q", "\r\n\r\n"),
    (6, "http://b.org", ""),
    (7, "http://b.org", "Ω" * 5000),
    *[(i, "http://often.org/", f"version {i % 3}") for i in range(10, 400)],
]


def order(page_id):
    return -1 if page_id is None else page_id


def expected(pages):
    stored = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        stored[payload] = max(stored.get(payload, -1), order(page_id))
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_stored = order(page_id) == stored[payload]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "response" if is_stored else "revisit", None if is_stored else stored[payload]


def by_page(rows):
    return sorted((tuple(row) for row in rows), key=str)


def test_all_pages_are_found_again(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_RECORDS", 7)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 20_000)
    pages = spark.createDataFrame([(*page, 0, "other") for page in PAGES], "page_id long, url string, html string, digest int, refers_to string")
    path = scratch_path(spark, "archive")
    web_archive.write_archive(pages, path)
    found = web_archive.read_records(spark, path, pages.unionByName(pages))
    assert by_page(found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()) == by_page(expected(PAGES))
    contents = {bytes(row.payload).decode() for row in found.filter("record_type = 'response'").collect()}
    assert contents == {html or "" for _, _, html in PAGES}

    wanted = spark.createDataFrame([("http://b.org", 7), ("http://b.org", 8), ("http://zzz.org", 1)], "url string, page_id long")
    assert [row.page_id for row in web_archive.read_records(spark, path, wanted).collect()] == [7]

    # Any reader of compressed files sees a plain WARC file.
    archives = [gzip.decompress(file.read_bytes()) for file in Path(path.removeprefix("file:"), "archives").iterdir()]
    assert sum(data.count(b"WARC/1.1\r\n") for data in archives) == len(PAGES)


def test_small_payloads_can_be_stored_every_time(spark):
    pages = spark.createDataFrame([(1, "http://a.org", "ab"), (2, "http://a.org", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    web_archive.write_archive(pages, path, min_revisit_bytes=3)
    found = web_archive.read_records(spark, path, pages, with_payload=False).collect()
    assert sorted((row.page_id, row.refers_to) for row in found) == [(1, None), (2, None), (3, 4), (4, None)]


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = scratch_path(spark, "archive")
    web_archive.write_archive(pages, path)
    assert web_archive.read_records(spark, path, pages).collect() == []


def test_keys_keep_a_site_together(spark):
    urls = ["http://www.Example.com:80/a?b#c", "https://example.com/a", "text", None]
    keys = [row[0] for row in spark.createDataFrame([(u,) for u in urls], "url string").select(web_archive.url_key("url")).collect()]
    assert keys == ["com,example,www):80/a?b#c", "com,example)/a", "text", ""]


def test_damaged_records_are_noticed():
    whole = web_archive.record(1, "http://a.org", b"content", None, "2024-01-01T00:00:00Z")
    assert web_archive.parse_record(whole)["payload"] == b"content"
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(whole.replace(b"content\r\n", b"c0ntent\r\n"))


def test_given_pages(spark):
    pages = [tuple(row) for row in spark.read.parquet(f"{DATA}/odd/pages.parquet").select("page_id", "url", "html").collect()]
    assert by_page(archived_pages(spark, f"{DATA}/odd").collect()) == by_page(expected(pages))
