"""WARC archives: what is written comes back, whatever is selected.  The pages are made up for the tests."""

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from arenalytics.llm import web_archives
from arenalytics.session import fresh_dir

LONG, SHORT = "<p>a long page ü</p>" * 80, "<p>short</p>"
PAGES = [
    (1, "https://a.example/1", LONG), (2, "https://a.example/ü 2", LONG), (9, None, LONG), (3, "https://a.example/3", SHORT),
    (4, "https://b.example/4", SHORT), (5, "https://b.example/5", None), (6, "https://b.example/6", ""), (None, "https://c.example/", LONG),
    (7, "https://c.example/7", "\r\n\r\nlines\r\n\r\n" + "x" * 100_000), (9, None, LONG), (8, "https://c.example/8", "y" * 1000),
]
SCHEMA = "page_id long, url string, html string, id string, payload int, same int"


@pytest.fixture(scope="module")
def archive(spark):
    folder = fresh_dir(spark, "archives")
    pages = spark.createDataFrame([(*page, "x", 1, 2) for page in PAGES], SCHEMA).repartition(3)
    return folder, web_archives.write_archives(pages, folder, max_archive_bytes=500)


def test_round_trip(archive):
    folder, index = archive
    records = web_archives.described_records(web_archives.read_records(index, folder)).collect()
    got = sorted((r.id or "", r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records)
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit = html == LONG and page_id != 9
        kind = ("revisit", "9") if revisit else ("response", None)
        want.append((str(page_id or ""), len(payload), hashlib.sha1(payload).hexdigest(), *kind))
    assert got == sorted(want, key=lambda row: row[:4])
    payloads = {r.id: r.payload for r in web_archives.read_records(index, folder).collect()}
    assert payloads["7"] == PAGES[8][2].encode() and payloads["5"] == payloads["6"] == b"" and payloads["1"] is None


def test_selected_records_only(archive):
    folder, index = archive
    rows = web_archives.read_records(index.where(F.col("id").isin("3", "8")), folder).collect()
    assert {r.id: bytes(r.payload) for r in rows} == {"3": SHORT.encode(), "8": b"y" * 1000}
    assert {r.url for r in rows} == {"https://a.example/3", "https://c.example/8"}


def test_files_are_plain_warc(archive):
    folder, index = archive
    inside = folder.removeprefix("file://")
    names = {row.archive for row in index.collect()}
    records = []
    for name in names:
        with gzip.open(os.path.join(inside, name)) as f:
            records += f.read().split(b"WARC/1.1\r\n")[1:]
    assert len(records) == len(PAGES) and all(r.startswith(b"WARC-Type: re") and r.endswith(b"\r\n\r\n") for r in records)


def test_changed_payload_is_an_error():
    record = web_archives.packed_record("1", "u", b"payload", hashlib.sha1(b"other").hexdigest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="digest"):
        web_archives.unpacked_record(record)


def test_no_pages(spark):
    folder = fresh_dir(spark, "archives")
    index = web_archives.write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert index.count() == 0 and web_archives.read_records(index, folder).count() == 0
