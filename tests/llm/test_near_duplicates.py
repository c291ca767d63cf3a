"""Classes equal the connected components of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from branchwise.llm import near_duplicates as nd
from branchwise.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, root string"


def grams(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def corpus():
    rng = random.Random(3)
    texts = []
    for _ in range(30):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 20, 200, 900]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(len(base) // rng.choice([30, 60, 200])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0] + "\n", "", None, "", " ", "same few words", "same few words", "same few word", "a " * 50, "a " * 90]
    rng.shuffle(texts)
    return texts


def brute_classes(texts):
    root = list(range(len(texts)))
    sets = [grams(t) for t in texts]
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return root


def test_classes_equal_brute_force(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "own", "own") for i, t in enumerate(texts)], DOCS)
    want = brute_classes(texts)
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    again = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, None, None, None, None, None, None)], DOCS))
    kept = nd.keep_one_of_each(again)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    repeats = [r.doc_id for r in docs.limit(5).collect() if not (r.text or "").strip()]
    assert sorted(i for i in ids if i is not None) == sorted([*set(want), *repeats])
    assert ids.count(None) == 1


def test_pairs_in_a_large_bucket_of_other_classes(spark):
    # Every text shares a long template at a similarity of 0.78; ten pairs share more, at 0.83.
    template = [f"t{i}" for i in range(176)]
    tails = [[f"p{i // 2 if i < 20 else i}x{j}" for j in range(6)] + [f"u{i}x{j}" for j in range(18)] for i in range(300)]
    texts = [" ".join(template + tail) for tail in tails]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "own", "own") for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r.class_id for r in nd.near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 if i < 20 else i for i in range(300)}


def test_few_pairs_of_texts_made_from_one_template_are_compared(spark):
    # Each text changes two words of the template, so most pairs have a similarity of 0.76 or less.
    rng, template = random.Random(4), [f"t{i}" for i in range(150)]
    texts = []
    for i in range(200):
        text = list(template)
        for at in rng.sample(range(150), 2):
            text[at] = f"x{i}at{at}"
        texts.append(" ".join(text))
    nodes = spark.createDataFrame([(t,) for t in texts], "text string").select(
        nd._key(), nd._key().alias("root"), "text", nd.shingle_set("text").alias("set")).localCheckpoint()
    text_of = {bytes(r.key): r.text for r in nodes.collect()}
    met = {frozenset(map(bytes, (r.a, r.b))) for r in nd._rare_pairs(nodes.drop("text"), 0.8).collect()}
    sets = {k: grams(t) for k, t in text_of.items()}
    similar = {frozenset((a, b)) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert similar and similar <= met and len(met) < 2 * len(similar)


def test_a_node_meets_one_leader_however_many_buckets_it_is_in(spark):
    buckets = spark.range(40).selectExpr("binary(string(id)) as key", "binary(string(id)) as root", "explode(sequence(1L, 20L)) as bucket")
    pairs = nd._leader_pairs(buckets, 1)
    assert pairs.count() == 39 and pairs.select("b").distinct().count() == 1


def test_registers_estimate_probability_jaccard():
    one, two = np.arange(1, 41, dtype=np.uint64), np.arange(11, 51, dtype=np.uint64)
    w1, w2 = np.where(one > 30, 5, 1), np.where(two > 30, 5, 1)
    agree = []
    for salt in range(60):
        s = np.uint64(salt * 1_000_003)
        both = nd.registers(np.repeat([0, 1], 40), nd.mixed(np.concatenate([one, two]) + s), np.concatenate([w1, w2]).astype(float), 2)
        agree.append((both[0] == both[1]).mean())
    a = {int(e): w for e, w in zip(one, w1)}
    b = {int(e): w for e, w in zip(two, w2)}
    x, y = sum(a.values()), sum(b.values())
    want = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a.keys() | b.keys()) for i in a.keys() & b.keys())
    assert x > 0 and y > 0 and abs(np.mean(agree) - want) < 0.03


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(5, 5)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert all(roots[i] == 100 for i in range(100, 161)) and all(roots[i] == 7 for i in range(200, 400)) and roots[5] == 5


def test_no_documents(spark):
    assert nd.keep_one_of_each(spark.createDataFrame([], DOCS)).count() == 0
