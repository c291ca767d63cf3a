"""Held-out accuracy on labelled documents, and insults with gaps and insertions."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from branchwise.llm import toxicity

DOCS = "doc_id bigint, text string, toxic string"


def made_up(n, seed):
    """Made-up clean texts, and texts with one or two words that stand for insults."""
    rng = random.Random(seed)
    parts = ["ba", "no", "ti", "re", "sol", "kan", "mi", "ter", "lu", "ves"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3]))) for _ in range(rng.choice([8, 40, 150]))]
        if i % 3 == 0:
            for _ in range(2):
                words[rng.randrange(len(words))] = rng.choice(["gruffnik", "zwoddle", "gruffniks", "pexhead"])
        rows.append((i, " ".join(words) + ".", "own", int(i % 3 == 0)))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = made_up(600, 1)
    docs = spark.createDataFrame([r[:3] for r in rows], DOCS)
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 400] + [(None, 1), (1, None)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("s")).collect()}
    assert sum((got[r[0]] >= 0.5) == bool(r[3]) for r in rows[400:]) >= 190
    odd = ["", None, "...", "you GRUFFNIK!", "you g.r.u.f.f.n.i.k", "you gruffxnik", "bano " * 50_000, "日本語 ééé"]
    scores = [r.s for r in spark.createDataFrame([(i, t, "") for i, t in enumerate(odd)], DOCS).coalesce(1)
              .select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()]
    assert all(s < 0.5 for s in (*scores[:3], *scores[6:])) and all(s >= 0.5 for s in scores[3:6])


def test_quoted_insults_stay_toxic():
    rows = made_up(600, 3)
    texts, toxic = [r[1] for r in rows[:400]], [r[3] for r in rows[:400]]
    # Made up: one clean text that quotes all of them.
    model = toxicity.fit([*texts, "bano said gruffnik, zwoddle, gruffniks and pexhead."], [*toxic, 0])
    scores = model.score(pa.array([r[1] for r in rows[400:]] + ["you g r u f f n i k"]))
    assert all(s >= 0.5 for s, r in zip(scores, rows[400:]) if r[3]) and scores[-1] >= 0.5
    assert sum(s >= 0.5 for s, r in zip(scores, rows[400:]) if not r[3]) <= 3


def test_kernel_equals_a_plain_one():
    def plain(word):
        """Weights of all three-symbol subsequences within the reach, halved for each symbol between."""
        s, out = [0, *word, 0], {}
        for i, j, k in itertools.combinations(range(len(s)), 3):
            if k - i <= toxicity.REACH:
                code = (s[i] << 10) | (s[j] << 5) | s[k]
                out[code] = out.get(code, 0) + toxicity.DECAY ** (k - i - 2)
        return out

    words = [bytes(ord(c) - 96 for c in w) for w in ("gruffnik", "gruffxnik", "banana", "a", "ab")]
    size = lambda w: float(toxicity._size(np.array(len(w) + 2.0)))
    marks = np.zeros((len(words), toxicity.SUBSEQUENCES), dtype=np.float32)
    for row, w in zip(marks, words):
        for code, weight in plain(w).items():
            row[code] = weight / size(w)
    want = [[sum(x * plain(b).get(c, 0) for c, x in plain(a).items()) / size(a) / size(b) for b in words] for a in words]
    assert np.allclose(toxicity.kernel(words, marks), want, atol=1e-5)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text", "")], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert docs.select(toxicity.toxicity(docs.text, toxicity.train(docs, labels)).alias("s")).first().s == 0
