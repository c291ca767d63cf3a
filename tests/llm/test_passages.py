"""Repeated runs of sentences go everywhere but at their first place, as in a plain loop."""

from __future__ import annotations

import random
import re

from branchwise.llm import passages

DOCS = "doc_id bigint, text string, removed string, id string"


def brute(texts):
    """Kept text of each (doc_id, text), in order of doc_id."""
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        parts = re.findall(passages.SENTENCE, text or "")
        keys = [p.rstrip(" \t\n\x0b\f\r") for p in parts]
        gone, again = set(), []
        for at in range(len(parts) - passages.SPAN + 1):
            run = tuple(keys[at:at + passages.SPAN])
            if run in seen:
                again.append(at)
            seen.add(run)
        for at in again:
            end = at
            while end + 1 in again:
                end += 1
            if at - 1 not in again and sum(k.count(" ") + 1 for k in keys[at:end + passages.SPAN]) >= passages.MIN_WORDS:
                gone.update(range(at, end + passages.SPAN))
        out[i] = None if text is None else "".join(p for at, p in enumerate(parts) if at not in gone)
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    pool = [" ".join(f"w{rng.randrange(999)}" for _ in range(rng.choice([1, 3, 7, 12]))) + rng.choice([". ", "!\n", "?  ", ".\n\n"]) for _ in range(60)]
    texts = {i: "".join(rng.choice(pool) for _ in range(rng.randrange(12))) + rng.choice(["", "no end"]) for i in range(80)}
    passage = "This passage has quite a few words in it. It goes on for some more words here. And it ends."
    texts |= {100: passage, 101: "Before it.\n" + passage + " After it.", 102: None, 103: "", 104: "...!?\n", 105: passage * 3}
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in texts.items()], DOCS)
    got = {r.row.doc_id: r for r in passages.without_repeated_passages(docs).collect()}
    assert {i: r.kept for i, r in got.items()} == brute(texts)
    assert "quite a few" not in got[101].kept
    again = docs.unionByName(docs.where("doc_id = 100")).unionByName(spark.createDataFrame([(None, passage, None, None)], DOCS))
    kept = [(r.row.doc_id, r.kept) for r in passages.without_repeated_passages(again).collect()]
    assert kept.count((100, passage)) == 2 and dict(kept)[None] == ""


def test_line_ends_behind_a_sentence_do_not_count(spark):
    passage = "This passage has quite a few words in it. It goes on for some more words here."
    docs = spark.createDataFrame([(1, passage + "\nMore.", "own", "own"), (2, passage, "own", "own"), (3, passage.replace(". ", ".\r\n"), "own", "own")], DOCS)
    got = {r.row.doc_id: r.kept for r in passages.without_repeated_passages(docs).collect()}
    assert got == {1: passage + "\nMore.", 2: "", 3: ""}


def test_passage_of_short_sentences(spark):
    passage = " ".join(f"Here is part {w}." for w in ("one", "two", "three", "four", "five", "six"))
    docs = spark.createDataFrame([(1, passage, "own", "own"), (2, f"Before it. {passage} After it.", "own", "own"),
                                  (3, "Here is part one. Here is part two.", "own", "own")], DOCS)
    got = {r.row.doc_id: r.kept for r in passages.without_repeated_passages(docs).collect()}
    assert got == {1: passage, 2: "Before it. After it.", 3: "Here is part one. Here is part two."}


def test_no_documents(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_short_passages_and_long_white_space(spark):
    """Made-up texts; a pattern that backtracks would take hours over the million spaces."""
    docs = spark.createDataFrame([(1, "One. Two. Other end."), (2, "New start. One. Two."), (3, "a" + " " * 1_000_000 + "b. Next one.")], "doc_id bigint, text string")
    kept = lambda n: {r.row.doc_id: r.kept for r in passages.without_repeated_passages(docs, n).collect()}
    assert kept(12)[2] == "New start. One. Two." and kept(0)[2] == "New start. "
    assert len(kept(0)[3]) == 1_000_013
