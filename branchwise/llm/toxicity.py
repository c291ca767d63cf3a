"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares words by the three-letter subsequences they share, where letters may lie
apart: each further letter in between halves a subsequence's weight.  An insult therefore
stays recognisable with inflections, inserted letters or gaps.  Case, accents on repeated
letters' bytes and punctuation inside a word don't count.

Training uses sentences of a bounded sample of labelled documents.  A toxic document has
toxic sentences, but the label doesn't say which, so the words that set its sentences apart
from clean ones stand for it, against words of clean sentences.  A linear machine is fitted on
Nyström features, the kernel values with landmark words, and clean words that it takes for
insults are added until there are few.  Since the machine is linear in the kernel, its
landmarks fold into one weight for each subsequence.  A sentence scores as its most toxic
word and a document as its most toxic sentence; a logistic curve turns that into 0 to 1.

An empty or NULL text scores as a text without any toxic word.  Without toxic or without
clean labels every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from branchwise.llm.store import stored
from branchwise.llm.text import SPACE, slices

MAX_TOXIC, MAX_CLEAN = 2000, 4000
MAX_BYTES = 8_000_000
WORDS_AT_ONCE = 20_000
OFTENER = 10
REACH = 5
DECAY = 0.5
LANDMARKS = 256
NO_WORD = -2.0

# Bytes become symbols: 0 between words, 1 to 26 for letters, 27 to 31 for the last bytes of
# other characters.  ASCII marks and digits and the first bytes of other characters vanish.
VANISHES = 255
SYMBOL = np.full(256, VANISHES, dtype=np.uint8)
SYMBOL[SPACE] = 0
for _i in range(26):
    SYMBOL[[65 + _i, 97 + _i]] = _i + 1
SYMBOL[128:192] = 27 + np.arange(64) % 32 % 5
SUBSEQUENCES = 1 << 15
OFFSETS = [(j, k, DECAY ** (k - 2)) for k in range(2, REACH + 1) for j in range(1, k)]


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts, with a space before the first and after each, and each one's text.

    A space between two letters that stand alone vanishes too, so a word with spaces between its
    letters is that word.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) + 1)
    symbols = np.insert(SYMBOL[data], offsets[1:], 0)
    ends = np.zeros(len(symbols), dtype=bool)
    ends[offsets[1:] + np.arange(len(offsets) - 1)] = True
    kept = symbols != VANISHES
    symbols, owner, ends = symbols[kept], owner[kept], ends[kept]
    space = np.concatenate([[True], symbols == 0, [True]])
    alone = ~space[1:-1] & space[:-2] & space[2:]
    between = np.zeros(len(symbols), dtype=bool)
    between[1:-1] = (symbols[1:-1] == 0) & alone[:-2] & alone[2:] & ~ends[1:-1]
    return np.append(0, symbols[~between]).astype(np.uint16), np.append(0, owner[~between])


def _size(length: np.ndarray) -> np.ndarray:
    """Norm of a word of so many symbols, were all its subsequences different."""
    total = sum(np.maximum(length - k, 0) * w * w for _, k, w in OFFSETS)
    return np.sqrt(np.maximum(total, 1.0))


def _word_bounds(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word, with the space on either side."""
    gaps = np.flatnonzero(symbols == 0)
    wide = np.diff(gaps) > 1
    return gaps[:-1][wide], gaps[1:][wide] + 1


def subsequences(symbols: np.ndarray):
    """``(first positions, codes, weight)`` for every pattern of gaps."""
    after = np.minimum.accumulate(np.where(symbols == 0, np.arange(len(symbols)), len(symbols))[::-1])[::-1]
    reach = np.append(after[1:], len(symbols)) - np.arange(len(symbols))
    for j, k, weight in OFFSETS:
        at = np.flatnonzero(reach >= k)
        at = at[at + k < len(symbols)]
        yield at, (symbols[at] << 10) | (symbols[at + j] << 5) | symbols[at + k], weight


def word_scores(symbols: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and kernel score of every word."""
    starts, ends = _word_bounds(symbols)
    if not len(starts):
        return starts, np.zeros(0)
    sums = np.zeros(len(symbols) + 1)
    for at, codes, weight in subsequences(symbols):
        sums[at + 1] += weight * weights[codes]
    total = np.cumsum(sums)
    # A subsequence starts at the space before its word at the earliest, and never at the one behind.
    return starts, (total[ends - 1] - total[starts]) / _size(ends - starts)


def kernel(words: list[bytes], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark, given by its row of subsequence weights."""
    out = np.zeros((len(words), len(landmarks)), dtype=np.float32)
    for i, word in enumerate(words):
        row = profile(word)
        out[i] = landmarks[:, list(row)] @ np.fromiter(row.values(), dtype=np.float32, count=len(row))
    return out


def profile(word: bytes) -> dict[int, float]:
    """Normed weight of each subsequence of a folded word."""
    symbols = np.concatenate([[0], np.frombuffer(word, dtype=np.uint8), [0]]).astype(np.uint16)
    row: dict[int, float] = {}
    for _, codes, weight in subsequences(symbols):
        for code in codes.tolist():
            row[code] = row.get(code, 0.0) + weight
    size = float(_size(np.array(len(symbols))))
    return {c: w / size for c, w in row.items()}


def _dense(words: list[bytes]) -> np.ndarray:
    out = np.zeros((len(words), SUBSEQUENCES), dtype=np.float32)
    for i, word in enumerate(words):
        row = profile(word)
        out[i, list(row)] = list(row.values())
    return out


def machine(features: np.ndarray, signs: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))]).astype(np.float64)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())) * len(signs) * cost
    w = np.zeros(x.shape[1])
    for _ in range(30):
        active = signs * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(a.T @ x[active] + np.eye(len(w)), a.T @ signs[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _words(text: str) -> list[set[bytes]]:
    """The folded words of each sentence."""
    parts = [p.encode() for p in re.split(r"(?<=[.!?])\s+|\n", text)]
    symbols, owner = folded(np.frombuffer(b"".join(parts), dtype=np.uint8), np.cumsum([0, *map(len, parts)]))
    cuts = np.searchsorted(owner, np.arange(len(parts) + 1))
    return [set(symbols[a:b].astype(np.uint8).tobytes().split(b"\0")) - {b""} for a, b in zip(cuts[:-1], cuts[1:])]


@dataclass
class Model:
    """Subsequence weights, their bias and the logistic curve of a document's score."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = []
        for _, data, offsets in slices(texts):
            symbols, owner = folded(data, offsets)
            starts, scores = word_scores(symbols, self.weights)
            top = np.full(len(offsets) - 1, NO_WORD)
            np.maximum.at(top, owner[starts + 1], scores + self.bias)
            out.append(1 / (1 + np.exp(-np.clip(self.slope * (top - self.shift), -30, 30))))
        return np.concatenate(out) if out else np.zeros(0)


def fit(texts: list[str], toxic: list[int]) -> Model | None:
    """A model from labelled documents; None unless both labels occur."""
    bags, same = {1: [], 0: []}, {}
    for text, label in zip(texts, toxic):
        bags[label].append([{same.setdefault(w, w) for w in sentence} for sentence in _words(text)])
    if not bags[1] or not bags[0]:
        return None
    seen = {label: Counter(w for doc in bags[label] for w in set().union(*doc)) for label in bags}
    clean_share = len(bags[1]) / len(bags[0])
    apart = {w: n / (n + 20 * seen[0][w] * clean_share + 30) for w, n in seen[1].items()}
    witness = Counter()
    for doc in bags[1]:
        best = {max(s, key=lambda w: (apart[w], w)) for s in doc if s}
        # Words nearly as telling as the document's best; chance words of copied texts are not.
        witness.update(w for w in best if apart[w] >= 0.8 * max(map(apart.get, best)))
    del bags, same
    # Clean texts may quote an insult; it only has to be far more frequent in toxic ones.
    insults = [w for w, _ in witness.most_common(2000) if seen[1][w] >= OFTENER * seen[0][w] * clean_share]
    if not insults:
        return None
    known_insults = set(insults)
    often = [w for w, _ in seen[0].most_common() if w not in known_insults]
    clean = often[:1500] + often[1500::max(1, len(often) // 1500)]
    landmarks = _dense(insults[:LANDMARKS // 2] + clean[::max(1, len(clean) * 2 // LANDMARKS)][:LANDMARKS // 2])
    values, turn = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    good = values > 1e-4 * values[-1]
    whiten = turn[:, good] / np.sqrt(values[good])
    lots = [np.frombuffer(b"\0" + b"\0".join(often[i:i + WORDS_AT_ONCE]) + b"\0", dtype=np.uint8).astype(np.uint16)
            for i in range(0, len(often), WORDS_AT_ONCE)]
    for _ in range(8):
        features = kernel(insults + clean, landmarks) @ whiten
        w = machine(features, np.array([1.0] * len(insults) + [-1.0] * len(clean)))
        weights = (landmarks.T @ (whiten @ w[:-1])).astype(np.float32)
        scores = np.concatenate([word_scores(lot, weights)[1] for lot in lots] or [np.zeros(0)])
        known = set(clean)
        worst = [often[i] for i in np.argsort(-scores)[:1500] if scores[i] + w[-1] > -0.7 and often[i] not in known]
        if not worst:
            break
        clean += worst
    model = Model(weights, float(w[-1]), 1.0, 0.0)
    raw = -np.log(1 / np.clip(model.score(pa.array(texts, pa.string())), 1e-12, 1 - 1e-12) - 1)
    y = np.array(toxic, dtype=float)
    share = 1 / len(y)
    x, w = np.column_stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (share * (p - y)) + 1e-3 * w)
        w -= np.clip(step, -2, 2)
    model.slope = max(float(w[0]), 0.1)
    model.shift = -float(w[1]) / model.slope
    return model


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN, max_bytes: int = MAX_BYTES) -> Model | None:
    """Fits on a sample of labelled documents, chosen by a hash of their ids.

    Of each label it takes at most so many documents, and no more than ``max_bytes`` of text.  Ids
    are chosen first, and only the texts of the chosen ones leave their tasks.  Of rows that
    share an id each counts.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sized = docs.where("text is not null").select("doc_id", F.octet_length("text").alias("bytes"), F.xxhash64("doc_id").alias("draw")).join(known, "doc_id")
    drawn = [stored(sized.where(F.col("toxic") == label).orderBy("draw", "doc_id", "bytes").limit(n)) for label, n in ((1, max_toxic), (0, max_clean))]
    so_far = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw", "doc_id", "bytes"))
    chosen = drawn[0].union(drawn[1]).withColumn("so_far", so_far).where(F.col("so_far") <= max_bytes).select("doc_id", "toxic").distinct()
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "toxic").collect()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def toxicity(text: Column, model: Model | None) -> Column:
    """The score of a text, 0 to 1."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
