"""Quality rules whose cutoffs are certified on labelled documents.

Every document gets a few counts.  Two fixed base rules reject texts that are too short or
that repeat themselves.  Further rules compare a ratio with a cutoff, chosen for every
stratum (the language) from labelled documents: a cutoff may be used only when an exact
binomial test shows that it rejects at most its share of ``max_false_rejection``, the part
of good documents that all rules together may reject.  All tests together err with probability ``error`` at most (Bonferroni over strata, rules
and cutoffs).  Of the certified cutoffs of a rule the one that rejects the most bad
documents, less the good ones, is used, and on a tie the most lenient.  A stratum with too
few labels to certify anything keeps all that the base rules keep.

Odd input: a NULL text has no words and fails the base rules; a NULL stratum is a stratum
of its own; labels without a quality or a document are ignored, and of several labels for
one document the best counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from branchwise.llm.store import stored
from branchwise.llm.text import SPACE, RangeHash, per_text, slices, windows, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A document breaks a rule when its ratio is above the cutoff.
RULES = {
    "symbols_per_word": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0, 2.0]),
    "mean_word_length": ("word_chars / n_words", [6.0, 8.0, 10.0, 12.0, 15.0, 20.0]),
    "repeated_lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated_words": ("n_repeat_words / n_words", [0.05, 0.1, 0.15]),
}


def _repeats(key: np.ndarray) -> np.ndarray:
    """Marks the elements whose key occurs at an earlier place too."""
    order = np.argsort(key, kind="stable")
    later = np.zeros(len(key), dtype=bool)
    later[order[1:]] = key[order[1:]] == key[order[:-1]]
    return later


def _count_slice(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    n = len(offsets) - 1
    range_hash = RangeHash(data)
    starts, ends, owner = words(data, offsets)
    out = {"n_words": np.bincount(owner, minlength=n)}
    out["word_chars"] = per_text(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    out["n_symbols"] = per_text(SYMBOLS[data], offsets)

    salt = np.arange(n, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    line_starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    line_starts = line_starts[line_starts < len(data)]
    with_word = np.unique(np.searchsorted(line_starts, starts, side="right") - 1)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= data[line_ends - 1] == 10
    a, b = line_starts[with_word], line_ends[with_word]
    line_owner = np.searchsorted(offsets, a, side="right") - 1
    out["n_lines"] = np.bincount(line_owner, minlength=n)
    again = _repeats(range_hash(a, b) ^ salt[line_owner])
    out["n_dup_lines"] = np.bincount(line_owner[again], minlength=n)

    at, key = windows(range_hash(starts, ends), owner, REPEAT_WINDOW)
    _, group, size = np.unique(key ^ salt[owner[at]], return_inverse=True, return_counts=True)
    twice = at[size[group] > 1]
    cover = np.zeros(len(starts) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    out["n_repeat_words"] = np.bincount(owner[np.cumsum(cover)[:len(starts)] > 0], minlength=n)
    return out


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """The counts of every text, from one pass over its bytes."""
    parts = [_count_slice(data, offsets) for _, data, offsets in slices(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], pa.int64()) for c in COUNTS], COUNTS)


def base_failed(counts: str = "counts") -> Column:
    c = F.col(counts)
    return (c.n_words < MIN_WORDS) | (100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words)


def _ratio(rule: str, counts: str = "counts") -> Column:
    above, below = (F.col(f"{counts}.{c.strip()}") for c in RULES[rule][0].split("/"))
    return F.when(below > 0, above / below).otherwise(0.0)


def certified(rejected: int, good: int, limit: float, error: float) -> bool:
    """True when ``rejected`` of ``good`` would be this low with probability ``error`` at
    most, if the true share of rejected documents were over ``limit``."""
    if good == 0 or rejected >= good * limit:
        return False
    term = math.exp(math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                    + rejected * math.log(limit) + (good - rejected) * math.log1p(-limit))
    total, k = 0.0, rejected
    while k >= 0 and term > total * 1e-15:
        total += term
        term *= k * (1 - limit) / ((good - k + 1) * limit)
        k -= 1
    return total <= error


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05,
                error: float = 0.05) -> DataFrame:
    """``(stratum, rule, cutoff)`` for every rule with a useful certified cutoff.

    ``measured``: doc_id, stratum and counts; ``labels``: doc_id and quality (1: good).
    """
    best = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    seen = measured.where(~base_failed()).join(best, "doc_id")
    grid = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), (_ratio(rule) > cutoff).alias("rejected"))
        for rule, (_, cutoffs) in RULES.items() for cutoff in cutoffs])
    table = stored(seen.select("stratum", "quality", F.explode(grid).alias("t")).groupBy("stratum", "t.rule", "t.cutoff").agg(
        F.count_if(F.col("quality") == 1).alias("good"),
        F.count_if((F.col("quality") == 1) & F.col("t.rejected")).alias("good_rejected"),
        F.count_if((F.col("quality") == 0) & F.col("t.rejected")).alias("bad_rejected")))
    each = error / max(1, table.count())

    @F.udf(BooleanType())
    def passes(rejected, good):
        return certified(rejected, good, max_false_rejection / len(RULES), each)

    gain = F.col("bad_rejected") - F.col("good_rejected")
    return table.where((gain > 0) & passes("good_rejected", "good")).groupBy("stratum", "rule").agg(
        F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff"))


def breaks_rules(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``rejected_by``: the base rules or certified rules it breaks."""
    limits = stored(cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits")))
    broken = F.array_compact(F.array(
        F.when(base_failed(), F.lit("base")),
        *[F.when(_ratio(rule) > F.col("limits")[rule], F.lit(rule)) for rule in RULES]))
    same = measured["stratum"].eqNullSafe(limits["stratum"])
    return measured.join(limits, same, "left").select(measured["*"], broken.alias("rejected_by"))


def stratum(docs: DataFrame) -> Column:
    return docs["lang"].alias("stratum")


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, stratum, counts and the rules it breaks."""
    measured = stored(docs.select("doc_id", stratum(docs), text_counts("text").alias("counts")))
    return breaks_rules(measured, fit_cutoffs(measured, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that break no rule, with all their columns.

    One pass measures the corpus to fit the cutoffs and a second one measures and filters
    it, so no text is shuffled or stored.
    """
    measured = stored(docs.select("doc_id", stratum(docs), text_counts("text").alias("counts")))
    rows = docs.select(F.struct("*").alias("row"), stratum(docs), text_counts("text").alias("counts"))
    return breaks_rules(rows, fit_cutoffs(measured, labels)).where("size(rejected_by) = 0").select("row.*")
