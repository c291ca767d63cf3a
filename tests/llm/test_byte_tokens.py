"""Token ids are those of a plain run of the vocabulary over the whole text, and decode to its bytes."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchwise.llm import byte_tokens
from branchwise.llm.stretches import SLICE, Remembered

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = ["", None, " ", "Hello  world's end,\n it's 42!", "naïve ÉÀ ß ΑΣ", " a\n\n b\tc \x1cd\x85e\xa0 f", "aaaa" * 700, "  " * 999,
         "日本語 テキスト 😀👍🏽", "<|endoftext|> 's ''s", "½² x² ٣", "word, " * 9000, "a b" * 10 + "c" * SLICE + " d e"]


def plain():
    with open(FILE, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("plain", pat_str=byte_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})


PLAIN = plain()


def test_ids_spans_and_bytes(spark):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS[:-1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").drop("ids")
    coded = docs.withColumn("ids", byte_tokens.token_ids(F.col("text"), FILE))
    out = coded.select("*", byte_tokens.decoded(F.col("ids"), FILE).alias("back"),
                       byte_tokens.character_spans(F.col("text"), F.col("ids"), FILE).alias("spans")).collect()
    assert len(out) == len(rows)
    for r in out:
        text = r.text or ""
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == PLAIN.encode_ordinary(text) and bytes(r.back) == text.encode()
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        at = 0
        for i, span in zip(ids, r.spans):
            size = len(PLAIN.decode_single_token_bytes(i))
            assert (span.start, span.end) == (character[at], character[at + size - 1] + 1)
            at += size
        assert len(ids) == len(r.spans)


def test_cut_characters_are_shown():
    tokenizer = byte_tokens.opened(FILE)
    ids = tokenizer.encode("🫠")
    assert len(ids) > 4 and tokenizer.decode(ids[:4]) == "🫠".encode()[:len(tokenizer.decode(ids[:4]))]


def test_long_text_in_slices():
    assert np.frombuffer(byte_tokens.opened(FILE).encode(TEXTS[-1]), "<u4").tolist() == PLAIN.encode_ordinary(TEXTS[-1])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "a", "Aa", "the", "é", "中", "🙂", "'s", "'", "=", ".", "?!", "12", "\x1c", "　", "नि"])).map("".join)
       | st.text())
def test_any_text(text):
    assert np.frombuffer(byte_tokens.opened(FILE).encode(text), "<u4").tolist() == PLAIN.encode_ordinary(text)


def test_remembered_results_stay_right():
    calls = []
    short = Remembered(lambda texts: calls.append(len(texts)) or [t.encode() for t in texts], kept=3)
    for some in (["a", "b", "a"], ["c", "d", "e"], ["a", "x" * 99], ["x" * 99, "f"], [], ["e", "b"]):
        assert short(some) == [t.encode() for t in some]
    assert sum(calls) <= 11
