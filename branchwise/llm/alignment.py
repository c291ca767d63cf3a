"""How two tokenizers cut the same texts, and which of their tokens go together.

``first`` is a byte-level tokenizer, ``second`` one of pieces with U+2581 for spaces that puts a
space before every text.  Both see a space and the text.  Where tokens of both end at the same
byte, the text falls into groups, and every first token of a group is linked to every second.

For each linked pair of ids there is an inverted list: the documents that hold it, as compressed
bitmaps.  Documents are numbered within blocks.  In a block a pair has a bitmap of its documents
and, where it is linked several times, one bitmap for each binary digit of the further links.  A
bitmap is a sorted list of 16-bit numbers while that is shorter than its bits.  OR-ing a pair's
bitmaps and counting bits gives its documents, and the digits give its links.  The lists then
carry these counts back to their blocks, where they add up to scores of documents.

A text that is NULL or empty, or that a tokenizer doesn't give back byte by byte, has no tokens.
A repeated row counts as a document of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from branchwise.llm.byte_tokens import ByteTokenizer
from branchwise.llm.store import stored
from branchwise.llm.stretches import no_collector, stretches

DOCUMENT_BITS = 16
BLOCK_DOCUMENTS = 1 << DOCUMENT_BITS
BLOCK_POSTINGS = 2_000_000
BITMAP_BYTES = BLOCK_DOCUMENTS // 8
LINKS_AT_ONCE = 1 << 20
CHARACTERS_AT_ONCE = 1 << 20
JOINED = 1000
KEPT = 400_000
BATCH_ROWS = 50_000
SECOND_BITS = 32
ID_BITS = 23


class PieceTokenizer:
    """A model of pieces, some of which stand for single bytes."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [(i, model.id_to_piece(i)) for i in range(model.vocab_size())]
        self.tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.lengths = np.array(list(map(len, self.tokens)))
        # A piece with a space behind another character would join stretches.
        if any("▁" in p.lstrip("▁") for _, p in pieces):
            raise ValueError("the model has pieces that go on after a space")
        self._encode, self._lone = model.encode, [model.piece_to_id("▁")]

    def ids_after_space(self, text: str) -> list[int]:
        return self._encode(text) or self._lone


class Aligner:
    """Both tokenizers, opened once in each Python process, and how they cut recent stretches.

    Tokens of both end where a stretch ends, so the groups and links of a text are those of its
    stretches.  Each stretch known has a number, its place in the lists below.
    """

    def __init__(self, first: str, second: str):
        self.first, self.second = ByteTokenizer(first), PieceTokenizer(second)
        if max(len(self.first.tokens), len(self.second.tokens)) > 1 << ID_BITS:
            raise ValueError(f"a vocabulary has more than {1 << ID_BITS} tokens")
        self._numbers: dict[str, int] = {}
        self.shown: list[bytes] = []
        # Tokens of either tokenizer, groups and links: all 0 for a stretch that isn't given back.
        self.sizes = np.zeros((0, 4), dtype=np.int64)
        # The linked pairs of all stretches, one after another, and where those of each end.
        self.pairs, self.times, self.ends = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self._used = np.zeros(0, dtype=np.int64)

    def numbered(self, some: list[str]) -> np.ndarray:
        """The number of each stretch, which holds until the next call."""
        if len(self.shown) > KEPT or len(self.pairs) > 8 * KEPT:
            self._forget()
        if unseen := list(set(some).difference(self._numbers)):
            self._learn(unseen)
        numbers = np.fromiter(map(self._numbers.__getitem__, some), np.int64, len(some))
        self._used += np.bincount(numbers, minlength=len(self._used))
        return numbers

    def _forget(self) -> None:
        """Keeps the stretches that were used most, at most half of them."""
        keep = self._used > np.median(self._used)
        count = np.diff(self.ends, prepend=0)
        of_kept = np.repeat(keep, count)
        self.pairs, self.times, self.ends = self.pairs[of_kept], self.times[of_kept], np.cumsum(count[keep])
        self.sizes, self._used = self.sizes[keep], np.zeros(keep.sum(), dtype=np.int64)
        self.shown = list(compress(self.shown, keep.tolist()))
        self._numbers = {s: i for i, s in enumerate(compress(self._numbers, keep.tolist()))}

    def _learn(self, some: list[str]) -> None:
        # White space at the end of a stretch could go together with the next one.
        closed = [s for s in some if s and not s[-1].isspace()]
        lots = [closed[i:i + JOINED] for i in range(0, len(closed), JOINED)] + [[s] for s in set(some).difference(closed)]
        found = [x for lot in lots for x in self._encoded(lot)]
        fine = [s for lot, _, _ in found for s in lot]
        a, b = (np.fromiter(chain.from_iterable(x[i] for x in found), np.int64) for i in (1, 2))
        end_a, end_b = np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b])
        ends = np.cumsum(np.fromiter((len(s.encode()) + 1 for s in fine), np.int64, len(fine)))
        common = end_a[end_b[np.minimum(np.searchsorted(end_b, end_a), len(end_b) - 1)] == end_a] if len(a) else end_a
        in_a, in_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        pairs, times = map(np.concatenate, zip((ends[:0], ends[:0]), *links(a, b, in_a, in_b)))
        different = [np.bincount(_counted(group, x)[0]) for group, x in ((in_a, a), (in_b, b))]

        # How much there is up to the end of each stretch.
        groups = np.searchsorted(common, ends) + 1
        n_pairs = np.cumsum(different[0] * different[1])[groups - 1]
        upto = np.column_stack([np.searchsorted(end_a, ends) + 1, np.searchsorted(end_b, ends) + 1, groups, np.cumsum(times)[n_pairs - 1]])
        sizes = np.diff(upto, axis=0, prepend=0)
        texts = iter(described(a, b, in_a, in_b).encode().split(b";") if len(a) else ())
        lost = list(set(some).difference(fine))
        self._numbers.update(zip(fine + lost, range(len(self.shown), len(self.shown) + len(some))))
        self.shown += [b";".join(islice(texts, n)) for n in sizes[:, 2].tolist()] + [b""] * len(lost)
        self.sizes = np.concatenate([self.sizes, sizes, np.zeros((len(lost), 4), dtype=np.int64)])
        self.ends = np.concatenate([self.ends, len(self.pairs) + n_pairs, np.full(len(lost), len(self.pairs) + len(pairs))])
        self.pairs, self.times = np.append(self.pairs, packed(pairs)), np.append(self.times, times)
        self._used = np.append(self._used, np.zeros(len(some), dtype=np.int64))

    def _encoded(self, some: list[str]) -> Iterator[tuple[list[str], list[int], list[int]]]:
        """Stretches and their ids, some at a time, without stretches that aren't given back."""
        text = " ".join(some)
        ids = [t.ids_after_space(text) for t in (self.first, self.second)]
        if all(b"".join(map(t.tokens.__getitem__, x)) == b" " + text.encode() for t, x in zip((self.first, self.second), ids)):
            yield some, *ids
        elif len(some) > 1:
            yield from self._encoded(some[:len(some) // 2])
            yield from self._encoded(some[len(some) // 2:])

    def described(self, text: str) -> str:
        """The groups of a text in order; none unless both tokenizers give it back."""
        out = []
        for some in stretches(text) if text else ():
            out += map(self.shown.__getitem__, self.numbered(some).tolist())
        return b";".join(out).decode() if all(out) else ""

    def links_of(self, document: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(keys, times)``: the links of some documents' stretches, keyed by pair and document."""
        key, again = np.unique(document << 32 | numbers, return_counts=True)
        document, numbers = key >> 32, key & ((1 << 32) - 1)
        count = np.diff(self.ends, prepend=0)[numbers]
        at = np.arange(count.sum()) + np.repeat(self.ends[numbers] - np.cumsum(count), count)
        return self.pairs[at] | np.repeat(document, count), self.times[at] * np.repeat(again, count)


@lru_cache(maxsize=1)
def opened(first: str, second: str) -> Aligner:
    return Aligner(first, second)


@lru_cache(maxsize=1)
def _spelled(largest: int) -> list[str]:
    """Every id with each of the marks that can follow it."""
    return [f"{i}{mark}" for i in range(largest) for mark in ",|;"]


def described(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> str:
    """The groups in order: ``a1,a2|b1;a3|b2,b3``."""
    group = np.concatenate([in_a, in_b])
    order = np.argsort(group, kind="stable")
    second, group = order >= len(a), group[order]
    mark = np.full(len(group), 2)
    mark[:-1] = np.where(group[1:] != group[:-1], 2, second[1:] != second[:-1])
    ids = np.concatenate([a, b])[order]
    spelled = _spelled(1 << max(16, int(ids.max()).bit_length()))
    return "".join(map(spelled.__getitem__, (ids * 3 + mark).tolist()))[:-1]


def links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(pairs, times)``: linked pairs of ids and how often, some at a time.

    Equal ids of a group are counted before they are paired, so a long group that repeats a few
    tokens is small.
    """
    (group_a, a, n_a), (group_b, b, n_b) = _counted(in_a, a), _counted(in_b, b)
    starts, ends = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, side="right")
    total = np.cumsum(ends - starts)
    at = 0
    while at < len(a):
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + LINKS_AT_ONCE, side="right")))
        size = (ends - starts)[at:to]
        left = np.repeat(np.arange(at, to), size)
        right = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[at:to], size)
        yield a[left] << SECOND_BITS | b[right], n_a[left] * n_b[right]
        at = to


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    key, times = np.unique(group << SECOND_BITS | ids, return_counts=True)
    return key >> SECOND_BITS, key & ((1 << SECOND_BITS) - 1), times


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order and the sum of each one's numbers."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def packed(pair: np.ndarray) -> np.ndarray:
    """Pairs as numbers in the same order whose last ``DOCUMENT_BITS`` are free for a document."""
    return (pair >> SECOND_BITS << ID_BITS | pair & ((1 << ID_BITS) - 1)) << DOCUMENT_BITS


def unpacked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pair and the document of each key."""
    pair = key >> DOCUMENT_BITS
    return pair >> ID_BITS << SECOND_BITS | pair & ((1 << ID_BITS) - 1), key & ((1 << DOCUMENT_BITS) - 1)


def bitmaps(pair: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Each pair and the compressed bitmap of its documents; both inputs are in order."""
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
    ends = np.append(first[1:], len(pair))
    raw, small, out = document.astype("<u2").tobytes(), BITMAP_BYTES // 2, []
    for a, b in zip(first.tolist(), ends.tolist()):
        if b - a < small:
            out.append(raw[2 * a:2 * b])
        else:
            bits = np.zeros(BLOCK_DOCUMENTS, dtype=np.uint8)
            bits[document[a:b]] = 1
            out.append(np.packbits(bits).tobytes())
    return pair[first], out


def members(bitmaps_: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Which bitmap each document stands in, and the document."""
    size = np.asarray(pc.binary_length(bitmaps_)).astype(np.int64)
    is_list = size < BITMAP_BYTES
    at, found = [np.repeat(np.flatnonzero(is_list), size[is_list] // 2)], [np.frombuffer(b"".join(bitmaps_.filter(pa.array(is_list)).to_pylist()), "<u2")]
    for i in np.flatnonzero(~is_list).tolist():
        found.append(np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps_[i].as_buffer(), np.uint8))))
        at.append(np.full(len(found[-1]), i))
    return np.concatenate(at), np.concatenate(found).astype(np.int64)


ROWS = pa.schema([("block", pa.string()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                  ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
                  ("pair", pa.int64()), ("all_documents", pa.bool_()), ("times", pa.int64()), ("bitmap", pa.binary())])


class Block:
    """Up to ``BLOCK_DOCUMENTS`` documents of one task and their links."""

    def __init__(self, name: str, aligner: Aligner):
        self.name, self.aligner = name, aligner
        self.ids, self.digests, self.sizes, self.links, self.size = [], [], [], [], 0
        self.waiting, self.n_waiting = [], 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        self.ids.append(doc_id)
        self.digests.append(None)
        for some in stretches(text) if text else ():
            self.waiting.append((len(self.ids) - 1, some))
            self.n_waiting += sum(map(len, some), len(some))
            if self.n_waiting >= CHARACTERS_AT_ONCE:
                self._align()

    def _align(self) -> None:
        """Aligns what waits: many stretches at once take little longer than a few."""
        if not self.waiting:
            return
        place, some = zip(*self.waiting)
        self.waiting, self.n_waiting = [], 0
        place, count = np.array(place), np.array(list(map(len, some)))
        numbers = self.aligner.numbered(list(chain.from_iterable(some)))
        starts = np.cumsum(count) - count
        for i, start, n in zip(place.tolist(), starts.tolist(), count.tolist()):
            shown = b";".join(map(self.aligner.shown.__getitem__, numbers[start:start + n].tolist()))
            if self.digests[i]:
                self.digests[i].update(b";" + shown)
            else:
                self.digests[i] = hashlib.sha256(shown)
        sizes = self.aligner.sizes[numbers]
        self.sizes.append((place, np.add.reduceat(sizes, starts), np.minimum.reduceat(sizes[:, 0], starts) > 0))
        self.links.append(summed(*self.aligner.links_of(np.repeat(place, count), numbers)))
        self.size += len(self.links[-1][0])

    def full(self) -> bool:
        return len(self.ids) == BLOCK_DOCUMENTS or self.size >= BLOCK_POSTINGS

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The documents, then the bitmaps of their pairs: all documents of a pair, which link it
        once at least, and for each binary digit of the further links the documents that have it."""
        self._align()
        n = len(self.ids)
        sizes, fine = np.zeros((n, 4), dtype=np.int64), np.ones(n, dtype=bool)
        for place, some, given_back in self.sizes:
            np.add.at(sizes, place, some)
            fine[place[~given_back]] = False
        sizes[~fine] = 0
        digests = [d.hexdigest() if d and is_fine else "" for d, is_fine in zip(self.digests, fine.tolist())]
        yield _batch(n, block=[self.name] * n, doc=list(range(n)), doc_id=self.ids, groups_sha256=digests,
                     **dict(zip(["n_a", "n_b", "n_groups", "n_links"], sizes.T)))
        if not self.links:
            return
        key, times = summed(*map(np.concatenate, zip(*self.links)))
        pair, document = unpacked(key)
        pair, document, times = (x[fine[document]] for x in (pair, document, times))
        yield from self._postings(pair, document, True, 1)
        more, weight = times - 1, 1
        while more.any():
            odd = (more & 1).astype(bool)
            yield from self._postings(pair[odd], document[odd], False, weight)
            more, weight = more >> 1, weight * 2

    def _postings(self, pair: np.ndarray, document: np.ndarray, every: bool, times: int) -> Iterator[pa.RecordBatch]:
        found, lists = bitmaps(pair, document)
        n = len(found)
        rows = _batch(n, block=[self.name] * n, pair=found, all_documents=[every] * n, times=[times] * n, bitmap=lists)
        yield from (rows.slice(i, BATCH_ROWS) for i in range(0, n, BATCH_ROWS))


def _batch(n: int, **columns: list | np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in ROWS], schema=ROWS)


def inverted(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row for each document and one for each bitmap of a pair; see ``ROWS``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, task, number = opened(first, second), TaskContext.get().partitionId(), 0
        block = Block(f"{task}-{number}", aligner)
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                with no_collector():
                    block.add(doc_id.as_py(), text.as_py())
                if block.full():
                    yield from block.rows()
                    number += 1
                    block = Block(f"{task}-{number}", aligner)
        if block.ids:
            yield from block.rows()

    return docs.select("doc_id", "text").mapInArrow(
        build, "block string, doc int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "pair bigint, all_documents boolean, times bigint, bitmap binary")


def pair_counts(rows: DataFrame) -> DataFrame:
    """``(pair, a, b, documents, links, is_best)`` for every linked pair of ids.

    Blocks hold different documents, so the bits of a pair's bitmaps add up.  ``is_best`` marks
    the pairs whose first id is in no more documents with any other second id.
    """
    bits = F.when(F.octet_length("bitmap") == BITMAP_BYTES, F.bitmap_count("bitmap")).otherwise(F.expr("octet_length(bitmap) div 2"))
    counts = rows.where("pair is not null").groupBy("pair").agg(
        F.coalesce(F.sum(F.when(F.col("all_documents"), bits)), F.lit(0)).alias("documents"), F.sum(bits * F.col("times")).alias("links"))
    a, b = F.shiftright("pair", SECOND_BITS), F.col("pair").bitwiseAND(F.lit((1 << SECOND_BITS) - 1))
    return counts.select("pair", a.alias("a"), b.alias("b"), "documents", "links").withColumn(
        "is_best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


SCORED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                    ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])


def _scored(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """The documents of one block with the sums that their pairs' counts make."""
    place = np.asarray(documents["doc"])
    best, total = np.zeros(len(place), dtype=np.int64), np.zeros(len(place), dtype=np.int64)
    if len(postings):
        at, document = members(postings["bitmap"].combine_chunks())
        times, count, is_best = (np.asarray(postings[c].cast(pa.int64()))[at] for c in ("times", "documents", "is_best"))
        total = np.bincount(document, times * count, len(place)).astype(np.int64)
        best = np.bincount(document, times * is_best, len(place)).astype(np.int64)
    return documents.drop_columns(["home", "doc"]).append_column("n_best", pa.array(best[place])).append_column(
        "count_sum", pa.array(total[place])).select(SCORED.names).cast(SCORED)


def aligned(docs: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Scores of all documents, and ``pair_counts`` of the corpus.

    Of every document: tokens of either tokenizer, groups, links, the links whose pair is the
    best of its first id, the sum of the links' document counts, and a checksum of the groups.
    """
    rows = stored(inverted(docs, first, second))
    counts = stored(pair_counts(rows))
    documents = rows.where("pair is null").select(F.col("block").alias("home"), "doc", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    postings = rows.where("pair is not null").select("block", "pair", "times", "bitmap").join(
        counts.select("pair", "documents", "is_best"), "pair").drop("pair")
    scores = documents.groupBy("home").cogroup(postings.groupBy("block")).applyInArrow(
        _scored, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")
    return scores, counts


def token_groups(text: Column, first: str, second: str) -> Column:
    """The groups of a text in order, as ``a1,a2|b1;a3|b2,b3``."""

    @F.arrow_udf(StringType())
    def groups(texts: pa.Array) -> pa.Array:
        aligner, out = opened(first, second), []
        for t in texts:
            out.append(aligner.described(t.as_py() or ""))
        return pa.array(out, pa.string())

    return groups(text)
