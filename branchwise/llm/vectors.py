"""Nearest vectors by inner product, with adaptive dimension scans of probed lists.

Vectors are put into lists around centroids fitted on a bounded sample, and a query probes
the lists whose centroids are nearest to it.  Within a list the vectors are rotated at random
and scanned in blocks of columns.  After each block a test on the partial inner products
gives up the candidates that are very unlikely to reach the query's best so far.  What is
left is ranked by the exact inner product of the original vectors in double precision.

How many lists to probe is set on sample queries, so that their lists hold ``RECALL`` of
their true neighbours.

Equal vectors are scanned once and stand for the smallest ``k + 1`` of their ids, since no
other can be among the ``k`` nearest.  Large lists are split into parts and their queries
too, so no task holds a whole list.  Vectors that are NULL, zero or hold a NULL or
non-finite component take no part.  A row that repeats a vec_id counts as the same row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.llm.store import stored

NEIGHBOURS = 20
SAMPLE = 8000
SAMPLE_QUERIES = 200
LISTS = 64
PART_ROWS = 4096
RECALL = 0.97
BLOCK_COLUMNS = 16
FIRST_ROWS, SCAN_ROWS = 128, 1024
# A candidate is given up when it would have to beat its estimate by so many standard deviations.
DEVIATIONS = 4.0


def usable(vector: Column) -> Column:
    """True for vectors that can be compared."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_lists(sample: np.ndarray, k: int, lists: int = LISTS, recall: float = RECALL) -> tuple[np.ndarray, int]:
    """Centroids of ``sample`` and the number of lists to probe for ``recall``."""
    rng = np.random.default_rng(11)
    lists = max(1, min(lists, len(sample) // 39))
    centroids = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        own = nearest_lists(sample, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        size = np.bincount(own, minlength=lists)[:, None]
        centroids = np.where(size > 0, sums / np.maximum(size, 1), centroids)
    own = nearest_lists(sample, centroids, 1)[:, 0]
    asked = rng.choice(len(sample), min(len(sample), SAMPLE_QUERIES), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(sample) - 1)
    if k < 1:
        return centroids, lists
    true = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    place = np.argsort(nearest_lists(sample[asked], centroids, lists), axis=1)
    ranks = np.take_along_axis(place, own[true], axis=1)
    return centroids, int(np.quantile(ranks, recall, method="higher")) + 1


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` lists of each vector, nearest first."""
    distance = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and vector numbers of pairs that hold each query's ``k`` nearest vectors."""
    dims = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]
    q, v = queries @ turn, vectors @ turn
    best = np.full(len(q), -np.inf)
    found_q, found_v, found_s = np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0)
    start, step = 0, FIRST_ROWS  # a short first stretch gives every query a bar to reach
    while start < len(v):
        part, a, b = v[start:start + step], None, None
        score = np.zeros((len(q), len(part)))
        for left in range(0, dims, BLOCK_COLUMNS):
            cols, seen = slice(left, left + BLOCK_COLUMNS), min(dims, left + BLOCK_COLUMNS)
            # One product of matrices serves all pairs until few of them are left.
            score += q[:, cols] @ part[:, cols].T if a is None else np.einsum("ij,ij->i", q[a, cols], part[b, cols])
            if seen == dims:
                break
            doubt = DEVIATIONS * np.sqrt(dims / seen / (dims - seen)) * np.linalg.norm(q[:, seen:], axis=1)
            rest = np.linalg.norm(part[:, seen:], axis=1)
            if a is None:
                on = score * (dims / seen) + doubt[:, None] * rest >= best[:, None]
                if on.mean() < 0.1:
                    a, b = np.nonzero(on)
                    score = score[a, b]
            else:
                on = score * (dims / seen) + doubt[a] * rest[b] >= best[a]
                a, b, score = a[on], b[on], score[on]
        if a is None:
            if len(part) >= k:
                best = np.maximum(best, _bar(np.partition(score, -k, axis=1)[:, -k]))
            a, b = np.nonzero(score >= best[:, None])
            score = score[a, b]
        found_q, found_v, found_s = np.append(found_q, a), np.append(found_v, b + start), np.append(found_s, score)
        order = np.lexsort((-found_s, found_q))
        found_q, found_v, found_s = found_q[order], found_v[order], found_s[order]
        last = np.arange(len(found_q)) - np.searchsorted(found_q, found_q) == k - 1
        best[found_q[last]] = np.maximum(best[found_q[last]], _bar(found_s[last]))
        keep = found_s >= best[found_q]
        found_q, found_v, found_s = found_q[keep], found_v[keep], found_s[keep]
        start, step = start + step, SCAN_ROWS
    return found_q, found_v


def _bar(score: np.ndarray) -> np.ndarray:
    """Just below ``score``, so that those that rounding could reorder stay for the exact ranking."""
    return score - 1e-9 * (1 + np.abs(score))


def _listed(rows: DataFrame, centroids: np.ndarray, n: int) -> DataFrame:
    """``(a, b, vector, list)``: each vector in its ``n`` nearest lists."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists = nearest_lists(np.stack(batch["vector"]).astype(float), centroids, n)
                yield batch.assign(list=list(lists.astype(np.int32))).explode("list").astype({"list": "int32"})

    return rows.mapInPandas(place, "a bigint, b bigint, vector array<double>, list int")


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for the ``k`` nearest rows of every query row.

    ``vectors``: vec_id and embedding, all of one length; ``is_query`` marks the queries.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")).withColumns(
        {"a": F.xxhash64("vector"), "b": F.xxhash64(F.lit(1), "vector")})
    by_id = Window.partitionBy("a", "b").orderBy("vec_id")
    first = rows.select("a", "b", "vec_id", "vector").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    distinct = stored(first.groupBy("a", "b").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    asking = stored(rows.where("asks").select("vec_id", "a", "b"))
    queries = distinct.join(asking.select("a", "b").distinct(), ["a", "b"], "left_semi")

    sample = np.array([r.vector for r in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()])
    if not len(sample):
        return asking.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    centroids, probes = fit_lists(sample, k)
    parts = 1 + distinct.count() // (len(centroids) * PART_ROWS)
    query_parts = 1 + queries.count() * probes // (len(centroids) * PART_ROWS)
    part, query_part = F.pmod("b", F.lit(parts)).cast("int"), F.pmod("b", F.lit(query_parts)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = _listed(distinct.select("a", "b", "vector"), centroids, 1).select("*", part.alias("part"), every(query_parts).alias("query_part"))
    asked = _listed(queries.select("a", "b", "vector"), centroids, probes).select("*", query_part.alias("query_part"), every(parts).alias("part"))

    def compare(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"qa": [], "qb": [], "a": [], "b": [], "score": []})
        x, y = np.stack(q["vector"]), np.stack(v["vector"])
        i, j = scan(x, y, k + 1)
        exact = np.array([np.dot(x[m], y[n]) for m, n in zip(i, j)])
        return pd.DataFrame({"qa": q["a"].to_numpy()[i], "qb": q["b"].to_numpy()[i], "a": v["a"].to_numpy()[j], "b": v["b"].to_numpy()[j], "score": exact})

    keys = ["list", "part", "query_part"]
    pairs = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(compare, "qa bigint, qb bigint, a bigint, b bigint, score double")
    best = Window.partitionBy("qa", "qb")
    near = pairs.withColumn("n", F.rank().over(best.orderBy(F.desc("score")))).where(F.col("n") <= k + 1)
    named = near.join(distinct.select("a", "b", "ids"), ["a", "b"]).select("qa", "qb", "score", F.explode("ids").alias("vec_id"))
    top = named.withColumn("n", F.row_number().over(best.orderBy(F.desc("score"), "vec_id"))).where(F.col("n") <= k + 1)
    lists = stored(top.groupBy("qa", "qb").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")))
    other = F.filter("found", lambda x: x.vec_id != F.col("query_id"))
    answers = asking.select(F.col("vec_id").alias("query_id"), F.col("a").alias("qa"), F.col("b").alias("qb")).distinct().join(lists, ["qa", "qb"])
    return answers.select("query_id", F.posexplode(F.slice(other, 1, k)).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
