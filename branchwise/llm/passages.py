"""Removing passages that repeat across a corpus, by sliding runs of sentences.

A text is cut into sentences, and every run of ``SPAN`` consecutive sentences is hashed.
All equal runs of the corpus meet, and the first, by doc_id and place, stays.  The others are
joined where one starts at the sentence after another's start, and the sentences of these
passages are removed.  Passages of fewer than ``MIN_WORDS`` words are common phrases and are
left alone.

A sentence ends after full stops, exclamation or question marks or line ends and the blanks
that follow; put together again, the sentences are the text.  The blanks and line ends behind
a sentence do not count when sentences are compared.  A NULL text stays NULL.  Rows
without a doc_id come last.  Rows that repeat a doc_id and its text are treated as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.store import stored

SPAN = 2
MIN_WORDS = 12
WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE = r"[^.!?\n]*[.!?\n]+\s*|[^.!?\n]+"


def _sentences(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(SENTENCE), F.lit(0))


def _identity() -> list[Column]:
    return [F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.unhex(F.md5("text")).alias("key")]


def _runs(docs: DataFrame) -> DataFrame:
    """``(id, key, number, run, words, rest)``: the run that starts at each sentence.

    ``run`` is its hash, ``words`` the size of its first sentence and ``rest`` that of the others.
    """
    trimmed = F.transform(_sentences(F.col("text")), lambda s: F.rtrim(s, F.lit(WHITE_SPACE)))
    cut = docs.where("text is not null").select(*_identity(), trimmed.alias("sentences"))
    sizes = F.transform("sentences", lambda s: F.length(s) - F.length(F.replace(s, F.lit(" "))) + 1)
    hashed = cut.select("id", "key", F.transform("sentences", lambda s: F.xxhash64(s)).alias("hashes"), sizes.alias("sizes"))
    shifted = [F.slice(c, i + 1, F.greatest(F.size(c) - i, F.lit(0))) for c in ("hashes", "sizes") for i in range(SPAN)]
    zipped = F.arrays_zip(*[x.alias(f"c{i}") for i, x in enumerate(shifted)])
    runs = hashed.select("id", "key", F.posexplode(zipped).alias("number", "at"))
    rest = sum((F.col(f"at.c{SPAN + i}") for i in range(1, SPAN)), F.lit(0))
    return runs.where(F.col(f"at.c{2 * SPAN - 1}").isNotNull()).select(
        "id", "key", "number", F.xxhash64(*[f"at.c{i}" for i in range(SPAN)]).alias("run"), F.col(f"at.c{SPAN}").alias("words"), rest.alias("rest"))


def repeated_sentences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, key, removed)``: the numbers of the sentences to remove, for texts with any.

    Repeated passages of fewer than ``min_words`` words stay; 0 removes all of them.
    """
    runs = _runs(docs)
    place = F.struct("id", "key", "number")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").select("run", "first")
    again = runs.join(firsts, "run").where(place != F.col("first"))
    starts = again.groupBy("id", "key").agg(F.sort_array(F.collect_set(F.struct("number", "words", "rest"))).alias("starts"))
    each = starts.select("id", "key", F.posexplode("starts").alias("i", "at")).select("id", "key", (F.col("at.number") - F.col("i")).alias("passage"), "at.*")
    found = each.groupBy("id", "key", "passage").agg(
        F.min("number").alias("start"), F.max("number").alias("end"), (F.sum("words") + F.max_by("rest", "number")).alias("size"))
    covered = F.explode(F.sequence(F.col("start"), F.col("end") + SPAN - 1))
    return found.where(F.col("size") >= min_words).select("id", "key", covered.alias("sentence")).groupBy("id", "key").agg(
        F.collect_set("sentence").alias("removed"))


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row, kept, sentences, removed)``: each row, the text that stays and two counts."""
    gone = stored(repeated_sentences(docs, min_words))
    rows = docs.select(F.struct("*").alias("row"), *_identity()).join(gone, ["id", "key"], "left")
    cut = rows.select("row", "removed", _sentences(F.col("row.text")).alias("sentences"))
    kept = F.array_join(F.filter("sentences", lambda s, i: ~F.array_contains("removed", i)), "")
    return cut.select("row", F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept).alias("kept"),
                      F.coalesce(F.array_size("sentences"), F.lit(0)).alias("sentences"),
                      F.coalesce(F.array_size("removed"), F.lit(0)).alias("removed"))
