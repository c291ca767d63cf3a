"""Scores and counts are those of plain loops over whole texts and all their token pairs."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchwise.llm import alignment
from branchwise.llm.byte_tokens import CHARACTERS

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["", None, " ", "a ", " a  b ", "Hello world's end,\n it's 42!", "naïve café ÉÀ ß Straße", "日本語 テキスト 😀👍🏽 é", "▁ odd ▁",
         "<|endoftext|> <s> </s> <0x41>", "the cat the cat the cat the dog", "the cat", "the cat", "x" * 300, "=-" * 500, "\t\n \r\n  tabs and more"]


def plain(texts):
    """Per text: both id lists and the groups as pairs of id lists."""
    a_tokenizer = Tokenizer.from_file(FIRST)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=SECOND)
    out = []
    for text in texts:
        a = a_tokenizer.encode(" " + (text or ""), add_special_tokens=False)
        b = b_tokenizer.encode(text or "")
        bytes_a = [bytes(map(CHARACTERS.index, t)) for t in a.tokens]
        pieces = [b_tokenizer.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if b_tokenizer.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or any(b"".join(x) != b" " + text.encode() for x in (bytes_a, bytes_b)):
            out.append([])
            continue
        ends = [set(np.cumsum([len(t) for t in x]).tolist()) for x in (bytes_a, bytes_b)]
        groups, left, at = [], [list(zip(a.ids, bytes_a)), list(zip(b, bytes_b))], 0
        for end in sorted(ends[0] & ends[1]):
            group = []
            for tokens in left:
                size, ids = at, []
                while size < end:
                    i, token = tokens.pop(0)
                    ids.append(i)
                    size += len(token)
                group.append(ids)
            groups.append(group)
            at = end
        out.append(groups)
    return out


def test_scores_and_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, "the cat", "own")], "doc_id bigint, text string, pair string")
    scores, counts = alignment.aligned(docs, FIRST, SECOND)
    groups = plain(TEXTS + ["the cat"])
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    documents = Counter(pair for found in links for pair in found)
    best = {}
    for (a, _), n in documents.items():
        best[a] = max(n, best.get(a, 0))
    got = {r.doc_id: r for r in scores.collect()}
    assert len(got) == len(groups) and scores.count() == len(groups)
    for i, (group, found) in enumerate(zip(groups, links)):
        r = got[i if i < len(TEXTS) else None]
        assert (r.n_a, r.n_b) == (sum(len(x) for x, _ in group), sum(len(y) for _, y in group))
        assert (r.n_groups, r.n_links) == (len(group), sum(found.values()))
        assert r.count_sum == sum(n * documents[p] for p, n in found.items())
        assert r.n_best == sum(n for p, n in found.items() if documents[p] == best[p[0]])
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in group)
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if group else "")
    total = sum(links, Counter())
    assert {(r.a, r.b): (r.documents, r.links) for r in counts.collect()} == {p: (documents[p], total[p]) for p in total}
    shown = docs.select("doc_id", alignment.token_groups(F.col("text"), FIRST, SECOND).alias("groups")).where("doc_id = 11").first()
    assert shown.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups[11])


def test_no_documents(spark):
    scores, counts = alignment.aligned(spark.createDataFrame([], "doc_id bigint, text string"), FIRST, SECOND)
    assert scores.count() == counts.count() == 0


def test_bitmaps_keep_their_documents():
    pair = np.repeat([3, 9, 12], [2, 5000, 4095])
    document = np.concatenate([[0, 65535], np.arange(0, 65000, 13), np.arange(4095)])
    found, lists = alignment.bitmaps(pair, document)
    assert found.tolist() == [3, 9, 12] and [len(x) for x in lists] == [4, 8192, 8190]
    at, back = alignment.members(pa.array(lists, pa.binary()))
    assert sorted(zip(found[at].tolist(), back.tolist())) == list(zip(pair.tolist(), document.tolist()))


def test_links_in_lots(monkeypatch):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 3)
    a, b = np.array([5, 6, 5, 7]), np.array([1, 2, 1, 1, 4])
    got = Counter()
    for pairs, times in alignment.links(a, b, np.array([0, 0, 0, 1]), np.array([0, 0, 0, 1, 1])):
        for pair, n in zip(pairs.tolist(), times.tolist()):
            got[pair >> 32, pair & 0xFFFFFFFF] += n
    assert got == {(5, 1): 4, (5, 2): 2, (6, 1): 2, (6, 2): 1, (7, 1): 1, (7, 4): 1}


def rows_of(aligner, texts):
    block = alignment.Block("0-0", aligner)
    for i, text in enumerate(texts):
        block.add(i, text)
    return [row for batch in block.rows() for row in batch.to_pylist()]


def test_a_recurring_stretch_is_aligned_once(monkeypatch):
    aligned, links = [], alignment.links
    monkeypatch.setattr(alignment, "links", lambda a, *others: aligned.append(len(a)) or links(a, *others))
    rows = rows_of(alignment.Aligner(FIRST, SECOND), ["the cat"] * 50 + ["the cat the cat"])
    assert sum(aligned) == 2 and [r["n_links"] for r in rows[:51]] == [2] * 50 + [4]


def test_few_stretches_at_once_and_few_kept(monkeypatch):
    # Made up: marks in the place of spaces, which the second tokenizer doesn't give back.
    texts = [*TEXTS, "▁", "the cat ▁ the dog", "a\n", "b \n c", *TEXTS]
    whole = rows_of(alignment.Aligner(FIRST, SECOND), texts)
    assert [r["n_a"] for r in whole[16:18]] == [0, 0] and whole[18]["n_a"] > 0
    monkeypatch.setattr(alignment, "CHARACTERS_AT_ONCE", 9)
    monkeypatch.setattr(alignment, "KEPT", 3)
    monkeypatch.setattr("branchwise.llm.stretches.SLICE", 5)
    aligner = alignment.Aligner(FIRST, SECOND)
    assert rows_of(aligner, texts) == whole and len(aligner.shown) < 12
