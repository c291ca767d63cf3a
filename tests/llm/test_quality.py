"""Text counts equal a brute-force count, and cutoffs keep good documents."""

from __future__ import annotations

import re
from collections import Counter

from branchwise.llm import quality

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = ["", None, " ", "\n", "a", "one two three four five one two three four five", "a a a a a a a",
       "line one\nline one\n \n \nline one\nend", "é ü x #*$ | <b>&amp;", "x" * 50_000,
       "w1 w2 w3 w4 w5 w6\n" * 40, "tab\tand\x0bvertical\x0cfeed\rend\x1cstays\x85joined", "last\n\nlast"]


def brute(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(grams)
    covered = {j for i, g in enumerate(grams) if count[g] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_brute_force(spark):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(ODD * 3)]
    got = spark.createDataFrame(rows, DOCS).coalesce(1).select("text", quality.text_counts("text").alias("c")).collect()
    assert [tuple(r.c) for r in got] == [brute(r.text) for r in got]


def test_certified_is_the_exact_binomial_tail():
    assert quality.certified(0, 300, 0.01, 0.05)       # 0.99 ** 300 = 0.049
    assert not quality.certified(0, 298, 0.01, 0.05)   # 0.99 ** 298 = 0.0500
    assert not quality.certified(1, 300, 0.01, 0.05)
    assert not quality.certified(0, 0, 0.01, 0.05)
    assert quality.certified(50, 1_000_000, 0.01, 1e-9)


def corpus(spark, n=4000):
    # Made-up texts: every fourth is full of symbols.
    rows = [(i, " ".join(f"word{(i * 7 + j * (j + i)) % 997}" + ("***" if i % 4 == 0 else "") for j in range(30)),
             "en" if i % 2 else None, "s", 0) for i in range(n)]
    rows += [(n, None, None, None, None), (None, rows[1][1], "en", "s", 0), (1, rows[1][1], "en", "s", 0)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("counts", quality.F.lit("own column"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(n)] + [(None, 1), (3, None), (5, 0)],
                                   "doc_id bigint, quality int")
    return docs, labels


def test_good_documents_stay_and_symbol_noise_goes(spark):
    docs, labels = corpus(spark)
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id if r.doc_id is not None else -1) for r in kept.collect())
    # Even ids have no language; that stratum holds all the bad documents.
    assert ids == sorted([-1, 1] + [i for i in range(4000) if i % 4])
    verdicts = quality.quality_verdicts(docs, labels)
    assert verdicts.where("size(rejected_by) = 0").count() == len(ids)


def test_no_labels_and_no_rows(spark):
    docs, labels = corpus(spark, 40)
    assert quality.keep_good_documents(docs, labels.limit(0)).count() == 42
    assert quality.keep_good_documents(docs.limit(0), labels).count() == 0
