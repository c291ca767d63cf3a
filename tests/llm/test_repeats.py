"""Removed bytes equal a brute-force comparison of all windows."""

from __future__ import annotations

import random

import pyarrow as pa

from branchwise.llm import repeats

DOCS = "doc_id bigint, text string, kept string, id string"


def brute(rows):
    w, first = repeats.WINDOW, {}
    data = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, b in data:
        for p in range(len(b) - w + 1):
            first[b[p:p + w]] = min(i, first.get(b[p:p + w], i))
    out = []
    for i, b in data:
        cut = [False] * len(b)
        for p in range(len(b) - w + 1):
            if first[b[p:p + w]] < i:
                cut[p:p + w] = [True] * w
        spans = sum(c and not (p and cut[p - 1]) for p, c in enumerate(cut))
        out.append((i, bytes(x for x, c in zip(b, cut) if not c), sum(cut), spans))
    return sorted(out)


def corpus():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdé fgh", k=rng.randrange(2, 9)))
    passages = ["".join(word() + " " for _ in range(n)) for n in (6, 9, 10, 11, 30, 200)]
    rows = []
    for i in range(120):
        text = "".join(rng.choice([*passages, *(word() + " " for _ in range(8))]) for _ in range(rng.randrange(9)))
        rows.append((rng.randrange(200), text))
    # Exactly 49, 50 and 51 shared bytes, runs of one byte, overlaps, and odd rows.
    fifty = "0123456789" * 5
    rows += [(300, "x" + fifty + "y"), (301, "p" + fifty[:49] + "q"), (302, "r" + fifty + "s"), (303, "ryx" + fifty + "y"),
             (304, "z" * 300), (305, "z" * 80), (306, None), (307, ""), (None, fifty + "end"), (None, fifty + "end"), rows[0], rows[1]]
    return rows


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in rows], DOCS).repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    got = sorted((2**63 - 1 if r.row.doc_id is None else r.row.doc_id, bytes(r.kept), r.removed, r.spans)
                 for r in repeats.without_repeats(docs).collect())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == brute(rows)


def test_anchors_are_sent_in_half_their_size():
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"number": pa.array(range(7000, 7300), pa.int64()), "text": texts})
    rows = pa.Table.from_batches(repeats._anchor_rows(8)(iter([batch])))
    anchors = sum(len(repeats.anchored(data, offsets)[0]) for _, data, offsets in repeats.slices(batch.column("text")))
    sent = b"".join(value for name in ("anchors", "numbers") for value in rows.column(name).to_pylist())
    assert len(pa.compress(sent, "lz4", asbytes=True)) < 8 * anchors


def test_no_documents(spark):
    assert repeats.without_repeats(spark.createDataFrame([], DOCS)).count() == 0
