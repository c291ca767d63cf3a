"""Pieces put back together are the tokenizer's ids of the whole text."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from branchwise.llm.packing import pack_documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, " \n\t", "Hello World's end, it's 42!", "naïve café ÉÀ ß Straße ΑΣ Σ", "a b c\x0bd\x0ce\x1cf\x85g",
         "x" * 3000, "é́ combining ̈ mark", "日本語 テキスト 😀👍🏽", "<|endoftext|> <b>tag</b> don't  ''s 's", "word " * 9000]


@pytest.mark.parametrize("longest", [4096, 64, 1])
def test_round_trip(spark, longest):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS if longest > 1 else TEXTS[:6])], "doc_id bigint, text string")
    rows = pack_documents(docs.withColumn("ids", docs.doc_id).withColumn("start", docs.doc_id), FILE, longest).collect()
    tokenizer = Tokenizer.from_file(FILE)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(TEXTS if longest > 1 else TEXTS[:6]):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in mine] == list(np.cumsum([0] + [r.length for r in mine])[:-1])
        assert all(r.length & (r.length - 1) == 0 and r.length <= longest for r in mine)
        got = np.frombuffer(b"".join(bytes(r.ids) for r in mine), dtype="<u4").tolist()
        assert got == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {r.doc_tokens for r in mine} == {len(got)}
    by_id = [r.length for r in sorted(rows, key=lambda r: r.sequence_id)]
    assert by_id == sorted(by_id)


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), FILE).count() == 0
