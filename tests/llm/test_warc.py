"""Web archives: pages written, read back and cut anywhere; all pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random

import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from matchlens.llm import jobs, warc
from matchlens.session import run_folder
from tests.conftest import data_folder


def _expected(pages: list[tuple[int, str | None]]) -> set[tuple]:
    largest: dict[str, int] = {}
    for page, html in pages:
        largest[html or ""] = max(page, largest.get(html or "", page))
    rows = set()
    for page, html in pages:
        body, kept = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        rows.add((page, len(body), digest, *(("response", None) if page == kept else ("revisit", kept))))
    return rows


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_archives_of_a_table(spark, scale):
    folder = data_folder(scale)
    pages = [(r.page_id, r.html) for r in jobs.table(spark, folder, "pages").collect()]
    found = jobs.archived_pages(spark, folder).collect()
    assert len(found) == len(pages) and {tuple(r) for r in found} == _expected(pages)


@pytest.mark.parametrize("range_bytes", [50, 1000, 1 << 20])
def test_ranges_share_out_every_record(spark, range_bytes):
    """Cuts fall into headers, payloads and between records; each record is read once, with its payload."""
    chance = random.Random(range_bytes)
    html = [None, "", "é" * 40, "same", "same", "WARC/1.1\r\n\r\n", *["".join(chance.choices("abc<>\r\n", k=chance.randint(1, 3000))) for _ in range(30)]]
    urls = [None, "http://a.example/x y\r\nWARC-Type: fake", *[f"http://a.example/{i}" for i in range(len(html) - 2)]]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id int, url string, html string, digest string")
    folder = run_folder(spark, "warc_test")
    assert warc.write_archives(pages.coalesce(2), folder, revisit_bytes=1) == len(html)
    records = {int(r.record_id): r for r in warc.read_archives(spark, folder, range_bytes).collect()}
    assert len(records) == len(html)
    for i, page in enumerate(html):
        assert records[i].payload == (None if i == 3 else bytearray((page or "").encode()))
    assert (records[3].record_type, records[3].refers_to, records[3].payload_bytes) == ("revisit", "4", 4)
    assert {records[i].record_type for i in (0, 1, 4)} == {"response"}
    assert "\n" not in records[1].target_uri and records[0].target_uri is None


def test_bytes_that_only_look_like_a_record(tmp_path):
    """Gzip members without a WARC record, damage and padding between records are passed over."""
    good = [warc._record(str(n), None, b"x" * n, None, "2026-01-01T00:00:00Z") for n in range(3)]
    other = gzip.compress(b"not an archive")
    whole = good[0] + other + warc.GZIP_MAGIC + b"junk" + good[1] + b"\0" * 9 + good[2] + good[0][:40]
    path = str(tmp_path / "a.warc.gz")
    with open(path, "wb") as out:
        out.write(whole)
    with fs.LocalFileSystem().open_input_file(path) as file:
        for step in (1, 7, len(whole)):
            ranges = [warc.records_in_range(file, start, min(start + step, len(whole))) for start in range(0, len(whole), step)]
            assert [record[1] for found in ranges for record in found] == ["0", "1", "2"]


def test_archives_are_plain_gzip_files(spark):
    folder = run_folder(spark, "warc_test")
    pages = spark.createDataFrame([(None, None, "a"), (5, "u", "a"), (5, "u", "a")], "page_id long, url string, html string")
    assert warc.write_archives(pages.coalesce(1), folder) == 3
    files = [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".warc.gz")]
    text = b"".join(gzip.open(f).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == 3 and text.count(b"WARC-Type: revisit") == 1
    rows = warc.read_archives(spark, folder).select(F.col("record_id"), "refers_to").collect()
    assert sorted(map(tuple, rows), key=str) == [("5", None), ("5", None), (None, "5")]


def test_no_pages(spark):
    folder = run_folder(spark, "warc_test")
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder) == 0
    assert warc.read_archives(spark, folder).collect() == []
