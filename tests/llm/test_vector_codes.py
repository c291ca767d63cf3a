"""Codes, errors and codebooks are those of a plain run that compares everything."""

from __future__ import annotations

import numpy as np
import pytest

from branchwise.llm import vector_codes

ROWS = "vec_id bigint, embedding array<float>, label int, codes string, vector string"


def plain(rows, parts=4, rounds=4):
    """``rows``: id and whole numbers, in order of id and components."""
    x = np.array([v for _, v in rows], dtype=np.int64)
    x = x.reshape(len(x), parts, -1)
    books = [x[:256, p].copy() for p in range(parts)]

    def assign():
        return [((x[:, p][:, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)]

    for _ in range(rounds):
        for p, far in enumerate(assign()):
            own = far.argmin(axis=1)
            for e in set(own.tolist()):
                books[p][e] = x[own == e, p].sum(axis=0) // (own == e).sum()
    far = assign()
    codes = np.array([f.argmin(axis=1) for f in far]).T
    return codes, sum(f.min(axis=1) for f in far), books


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_codes_and_errors(spark, monkeypatch, spread):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    data = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 16)) * spread).astype(np.float32)
    data[40:80] = data[3]
    table = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(data)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 16, 1), (-3, [None] + [1.0] * 15, 1), (-4, [float("-inf")] * 16, None), (2000, [1.0] * 8, 1), (-6, [], 1)]
    docs = spark.createDataFrame([(*r, "own", "own") for r in table + odd], ROWS).repartition(5)
    codes, books = vector_codes.compressed(docs)
    got = {r.vec_id: r for r in vector_codes.with_label_error(codes).collect()}
    want, error, want_books = plain([(i, np.floor(np.array(v, dtype=float) * 1024)) for i, v, _ in table])
    assert all((a == b).all() for a, b in zip(books, want_books)) and set(got) == set(range(1500))
    labels = [r[2] for r in table]
    for i in range(1500):
        assert list(got[i].codes) == want[i].tolist() and got[i].error == error[i]
        assert got[i].label_error == sum(e for e, x in zip(error, labels) if x == labels[i])


def test_whole_nodes_are_assigned():
    points = np.floor(np.random.default_rng(1).normal(size=(4000, 4)) * 5) + np.repeat([[0] * 4, [9000] * 4], 2000, axis=0)
    tree = vector_codes.cover_tree(points)
    for node in range(len(tree.start)):
        inside = points[tree.order[tree.start[node]:tree.end[node]]]
        assert np.linalg.norm(inside - points[tree.centre[node]], axis=1).max() <= tree.radius[node]
    start, end, entry = vector_codes.nearest_entries(points, tree, np.array([[10.0] * 4, [9000.0] * 4]))
    assert len(start) < 10 and (end - start).sum() == 4000


def test_few_and_no_rows(spark):
    one = spark.createDataFrame([(5, [0.5, -0.0001, 1.0, 2.0], None, "", "")] * 2, ROWS)
    codes, books = vector_codes.compressed(one)
    assert [(bytes(r.codes), r.error) for r in codes.collect()] == [(b"\0" * 4, 0)] * 2
    assert [b[0].tolist() for b in books] == [[512], [-1], [1024], [2048]]
    assert vector_codes.compressed(one.limit(0))[0].count() == 0
