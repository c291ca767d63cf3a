"""Every source keeps within one block of its target, and every document stays."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest

from branchwise.llm import mixing

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, slot string, row string"


WEIGHTS = {
    "few": {"a": 5.0, "b": 3.0, "c": 1.0, None: 1.0},
    "one": {"a": 1.0},
    "half": {"hot": 500.0} | {f"s{i}": 1.0 for i in range(500)},
    "uneven": {f"s{i}": 1.0 + i * i for i in range(23)},
    "many": {f"s{i}": 1.0 + i % 7 for i in range(2000)},
}


@pytest.mark.parametrize("name", WEIGHTS)
def test_every_source_stays_within_a_block_of_its_weight(spark, name):
    weights = WEIGHTS[name]
    total, slots = sum(weights.values()), 6000
    parts = {s: int(w * slots / total) + 1 for s, w in weights.items()}
    table = spark.createDataFrame([(s, w, parts[s]) for s, w in weights.items()], "source string, weight double, parts bigint")
    placed = mixing.schedule(table).orderBy("slot").collect()
    assert len({r.slot for r in placed}) == len(placed) == sum(parts.values())
    seen = Counter()
    for r in placed:
        assert r.part == seen[r.source]
        seen[r.source] += 1
        # A source is furthest ahead right after one of its slots and furthest behind right before.
        share = weights[r.source] / total
        assert seen[r.source] - share * (r.slot + 1) < mixing.PARTS and share * r.slot - (seen[r.source] - 1) < mixing.PARTS


def test_all_documents_stay_in_target_proportions(spark):
    rows = [(i, "x" * 100, "en", "hot" if i % 3 else None if i % 2 else "b", 100, "own", "own") for i in range(3000)]
    rows += [(1, "x" * 100, "en", "hot", 100, "own", "own"), (None, None, None, "b", None, None, None), (7, "", None, "b", 0, None, None),
             (8, "y" * 5000, None, "b", 0, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("hot", 1.0), ("b", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, 1500).select("source", "slot", "row.doc_id", "block").collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    early = Counter(r.source for r in mixed if r.slot < 80)
    assert abs(early[None] - 200) <= 30 and abs(early["hot"] - 100) <= 20
    out = mixing.in_mixed_order(docs, weights)
    assert out.columns == docs.columns and sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.in_mixed_order(docs, mixing.source_weights(docs)).count() == 0


def test_texts_are_shuffled_once_to_be_placed(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = spark.range(50).selectExpr("id as doc_id", "if(id % 3 = 0, null, 's' || id % 3) as source", "repeat('text ', int(id)) as text")
    out = io.StringIO()
    with redirect_stdout(out):
        mixing.mix_sources(docs, mixing.source_weights(docs), 30).explain()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One exchange of the rows, and one of the table they are joined with.
    assert out.getvalue().count("Exchange hashpartitioning") == 2
