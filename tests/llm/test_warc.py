"""Pages come back from the archives as they were written."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import uuid

from branchwise.llm import warc

PAGES = "page_id bigint, url string, html string, kept string, payload_key string"


def test_round_trip(spark, scratch_dir):
    big = "".join(chr(65 + i * i % 57) for i in range(1 << 20)) * 17
    rows = [(1, "http://a/é ü\n", "<p>é\r\n\r\n</p>"), (2, None, "same"), (3, "http://b?x=1&y=%20", "same"), (4, "", None), (5, "u", ""),
            (6, "u", big), (7, "u", "\0\x1f"), (None, "u", "same"), (None, "u", "alone"), (9, "u", "WARC/1.1\r\n\r\n")]
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame([(*r, "own", "own") for r in rows], PAGES).coalesce(2), path)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(rows) and all(r.intact for r in got)
    payloads = {r.page_id: bytes(r.payload) for r in got if r.payload is not None and r.page_id}
    for page_id, _, html in rows:
        same = [r for r in got if r.page_id == page_id]
        if page_id:
            r, full = same[0], (html or "").encode()
            assert payloads[r.refers_to or page_id] == full and r.payload_bytes == len(full)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(full).digest()).decode()
    assert {(r.page_id, r.record_type, r.refers_to) for r in got if r.page_id in (2, 3, 4, 5, None)} == {
        (2, "revisit", 3), (3, "response", None), (4, "revisit", 5), (5, "response", None), (None, "revisit", 3), (None, "response", None)}
    for name in os.listdir(path):
        if name.startswith("part-"):
            with gzip.open(os.path.join(path, name)) as f:  # other tools read them too
                assert f.read().startswith(b"WARC/1.1\r\n")


def test_small_payloads_can_stay_and_damage_shows(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame([(1, "u", "ab", "", ""), (2, "u", "ab", "", "")], PAGES), path, min_bytes=3)
    assert {r.record_type for r in warc.read_archives(spark, path).collect()} == {"response"}
    record = next(warc.records(memoryview(warc.member(1, "u", None, "d", b"payload"))))
    assert warc.parsed(record)["intact"] and not warc.parsed(record.replace(b"payload\r", b"pa1load\r"))["intact"]


def test_no_pages(spark, scratch_dir):
    path = os.path.join(scratch_dir, uuid.uuid4().hex)
    warc.write_archives(spark.createDataFrame([], PAGES), path)
    assert warc.read_archives(spark, path).count() == 0
