"""Found neighbours are those of a brute-force search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from branchwise.llm import vectors

ROWS = "vec_id bigint, embedding array<float>, label int, vector string, a string"


def brute(rows, query, k):
    q = np.array(query[1], dtype=float)
    scores = sorted((-float(np.dot(q, np.array(v, dtype=float))), i) for i, v in rows if i != query[0])
    return [(i, -s) for s, i in scores[:k]]


def test_recall_and_order(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(3000, 32)).astype(np.float32) * rng.uniform(0.5, 2, size=(3000, 1)).astype(np.float32)
    data[7] *= 4
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000 + i, data[7].tolist()) for i in range(200)]
    odd = [(-1, None), (-2, [0.0] * 32), (-3, [float("nan")] * 32), (-4, [None] + [1.0] * 31), (-5, [float("inf")] + [1.0] * 31), (None, rows[0][1])]
    table = spark.createDataFrame([(i, v, 1, "own", "own") for i, v in rows + odd], ROWS)
    got = {}
    for r in vectors.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    asked = [r for r in rows if r[0] % 20 == 0]
    assert set(got) == {i for i, _ in asked} and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in brute(rows, q, 5)} & {i for i, _ in got[q[0]]}) for q in asked)
    assert hits >= 0.9 * 5 * len(asked)
    exact = dict(rows)
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - np.dot(np.array(exact[q], float), np.array(exact[i], float))) < 1e-9 for i, s in found)
    assert [i for i, _ in got[5000]] == [7, 5001, 5002, 5003, 5004]


def test_few_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, "", ""), (1, [1.0, 0.0], 1, "", "")], ROWS)
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in vectors.nearest(one, F.col("vec_id") % 20 == 0).collect()] == [(0, 1, 1, 1.0)]
    assert vectors.nearest(one.limit(0), F.lit(True)).count() == 0
