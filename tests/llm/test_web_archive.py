"""Web archives: exact round trips, and the merged index against a plain sort."""

from __future__ import annotations

import gzip
import hashlib
import os
import random

from pyspark.sql import functions as F

from fleetwatch.llm.scratch import Scratch
from fleetwatch.llm.web_archive import merge_runs, merged_index, read_archives, read_record, url_key, write_archives

SCHEMA = "page_id long, url string, captured_at string, html string"


def made_up_pages():
    """Invented pages: copies, small and empty ones, and payloads that look like archive records."""
    trap = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc" * 5
    html = ["<p>é</p>" * 40, "<b>short</b>", None, "", trap, trap + "é", "a" * 100, "a" * 99, "é" * 50, "z\r\n" * 60, "WARC/1.1\r\nWARC-Type: " * 9]
    r = random.Random(3)
    rows = [(i, f"http://www.Ex{i % 7}.example.org/p{i % 3}/?b=1&a={i % 2}", f"2026-01-{1 + i % 5:02d}", r.choice(html)) for i in range(400)]
    rows += [rows[7]]  # a page that is there twice
    return rows + [(None, None, None, html[0]), (401, "http://[bad", None, "b" * 300), (402, "a\r\nb: c", "2026", None)]


def test_round_trip_and_order(spark):
    rows = made_up_pages()
    scratch = Scratch(spark, "test")
    folder = scratch.new_folder("warc")
    write_archives(spark.createDataFrame(rows, SCHEMA).withColumn("first", F.lit(1)).repartition(6), folder)
    got = merged_index(read_archives(spark, folder), scratch).orderBy("part", "place").collect()
    assert len(got) == len(rows)
    first = {}
    for page, *_, html in rows:
        if page is not None:
            first.setdefault(html or "", page)
    by_id = {r[0]: r for r in rows}
    for r in got:
        payload = (by_id[r.page_id][3] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = r.page_id is not None and len(payload) >= 100 and first[payload.decode()] != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first[payload.decode()]) if revisit else ("response", None))
    order = [(r.url_key, r.captured_at or "", r.page_id or -1) for r in got]
    assert order == sorted(order)
    for r in got[::9]:
        headers, payload = read_record(folder, r.file, r.offset, r.length)
        assert headers["WARC-Type"] == r.record_type
        assert payload == (b"" if r.record_type == "revisit" else (by_id[r.page_id][3] or "").encode())
    local = folder.removeprefix("file:") + "/records"
    data = b"".join(gzip.open(f"{local}/{f}").read() for f in os.listdir(local) if f.endswith(".gz"))
    assert data.startswith(b"WARC/1.1\r\nWARC-Type: ") and data.endswith(b"\r\n\r\n")


def test_merge_equals_sort():
    r = random.Random(1)
    for k in range(9):
        runs = [sorted((r.choice("abc"), r.choice(["1", "2"]), r.randint(0, 50)) for _ in range(r.randint(0, 9))) for _ in range(k)]
        assert list(merge_runs([iter(x) for x in runs])) == sorted(x for run in runs for x in run)


def test_url_key_and_empty_table(spark):
    assert url_key("HTTP://www.Blog.example.com:80/A/?z=1&b=2#top") == "com,example,blog)/a?b=2&z=1"
    scratch = Scratch(spark, "test")
    folder = scratch.new_folder("warc")
    write_archives(spark.createDataFrame([], SCHEMA), folder)
    assert merged_index(read_archives(spark, folder), scratch).count() == 0
