"""Removing byte strings that an earlier document has, with a depth-limited radix sort.

Every ``WINDOW`` bytes of a text are one suffix, sorted only to that depth, so equal ones end
up together wherever they stand.  A byte is removed if a window over it also starts in a
document with a smaller doc_id.

The first digit of the sort is a window's anchor, its smallest hash of ``GRAM`` bytes, which
equal windows share.  Neighbouring windows mostly have the same anchor, so a text has far
fewer anchors than windows, and anchors that only one document has end the sort for their
windows.  The windows of the others go to the partition of their anchor as pieces of text;
there, passes over eight bytes at a time, most significant first, split the groups, and a
window that stands alone drops out after each pass.

Windows are compared on the input and never cross documents.  A NULL text is empty.  Rows
without a doc_id come after all others, and rows with one doc_id don't remove each other's
text.  Within a batch of documents repeated anchors are settled at once, so an anchor of very
many documents is looked up once for each batch, not for each document.

Anchors only narrow the search, so they are compared by a remainder that fits 32 bits within a
bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from branchwise.llm.store import stored
from branchwise.llm.text import RangeHash, slices

WINDOW = 50
GRAM = 20
DIGIT = 8
PLACES = 1 << 16


def anchored(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: text number, first window, number of windows, anchor."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    at = np.arange(len(data) - GRAM + 1)
    low = RangeHash(data)(at, at + GRAM).view(np.int64)
    width, reach = WINDOW - GRAM + 1, 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    low = np.minimum(low[:n], low[width - reach:width - reach + n])
    whole = np.arange(n) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[:n]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (low[1:] != low[:-1])
    first = np.flatnonzero(new)
    count = np.add.reduceat(whole, first, dtype=np.int64) if len(first) else first
    return np.searchsorted(offsets, first, side="right") - 1, first, count, low[first]


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _in_several(anchor: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each row's anchor has several ids, and whether the row is its anchor's first."""
    order = np.lexsort((ids, anchor))
    a, i = anchor[order], ids[order]
    starts = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.zeros(0, dtype=int)
    ends = np.append(starts[1:], len(a)) - 1
    several, first = np.zeros(len(a), dtype=bool), np.zeros(len(a), dtype=bool)
    several[order] = np.repeat(i[starts] != i[ends], ends - starts + 1)
    first[order[starts]] = True
    return several, first


def _packed(numbers: np.ndarray) -> bytes:
    """Steps between the numbers, all first bytes first, which compresses well if they rise slowly."""
    return np.diff(numbers, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _anchor_rows(buckets: int):
    """Packs the anchors of each batch by bucket; those known to be shared are marked."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _column(batch, "number")
            found = [(row + owner, anchor) for row, data, offsets in slices(batch.column("text")) for owner, _, _, anchor in [anchored(data, offsets)]]
            if not found:
                continue
            owner, anchor = (np.concatenate(x) for x in zip(*found))
            anchor = anchor % (buckets << 32)
            several, first = _in_several(anchor, numbers[owner])
            for settled, chosen in ((True, several), (False, ~several | first)):
                mine = np.flatnonzero(chosen)
                bucket = anchor[mine] % buckets
                order = np.argsort(bucket, kind="stable")
                mine, cuts = mine[order], np.flatnonzero(np.diff(bucket[order])) + 1
                parts = [p for p in np.split(mine, cuts) if len(p)]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([int(anchor[p[0]] % buckets) for p in parts], pa.int64()),
                    "settled": pa.array([settled] * len(parts), pa.bool_()),
                    "anchors": pa.array([(anchor[p] // buckets).astype("<u4").tobytes() for p in parts], pa.binary()),
                    "numbers": pa.array([_packed(numbers[owner[p]]) for p in parts], pa.binary())})

    return pack


def _shared(buckets: int):
    """``(number, anchor)`` for the anchors that several documents have."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = lambda columns: pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["number", "anchor"])
        open_rows: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            settled_rows = []
            for bucket, settled, anchors, numbers in zip(*batch.columns):
                anchor = np.frombuffer(anchors.as_buffer(), dtype="<u4").astype(np.int64) * buckets + bucket.as_py()
                (settled_rows if settled.as_py() else open_rows).append((_unpacked(numbers.as_buffer()), anchor))
            if settled_rows:
                yield out([np.concatenate(x) for x in zip(*settled_rows)])
        if open_rows:
            numbers, anchors = (np.concatenate(x) for x in zip(*open_rows))
            several, _ = _in_several(anchors, numbers)
            yield out([numbers[several], anchors[several]])

    return find


_PIECE = ArrayType(StructType([StructField("place", LongType()), StructField("start", LongType()), StructField("piece", BinaryType())]))


@F.arrow_udf(_PIECE)
def shared_pieces(texts: pa.Array, anchors: pa.Array, span: pa.Array) -> pa.Array:
    """The stretches of each text whose windows have one of the given anchors, taken modulo ``span``.

    Stretches with one anchor have one ``place``, a number below ``PLACES``.
    """
    out = []
    for row, data, offsets in slices(texts):
        owner, first, count, anchor = anchored(data, offsets)
        anchor = anchor % span[0].as_py()
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            own = slice(cuts[i], cuts[i + 1])
            mine = np.flatnonzero(np.isin(anchor[own], anchors[row + i].values.to_numpy())) + cuts[i]
            out.append([{"place": int(anchor[m] % PLACES), "start": int(first[m] - offsets[i]),
                         "piece": data[first[m]:first[m] + count[m] + WINDOW - 1].tobytes()} for m in mine])
    kind = pa.struct([("place", pa.int64()), ("start", pa.int64()), ("piece", pa.binary())])
    return pa.array(out, pa.list_(kind))


def later_windows(pieces: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece number and place of every window that a piece with a smaller id has too."""
    sizes = np.array([len(p) for p in pieces]) - WINDOW + 1
    data = np.frombuffer(b"".join(pieces) + bytes(DIGIT), dtype=np.uint8)
    piece = np.repeat(np.arange(len(pieces)), sizes)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = place + np.repeat(np.cumsum(sizes + WINDOW - 1) - (sizes + WINDOW - 1), sizes)
    eight = np.lib.stride_tricks.sliding_window_view(data, DIGIT)
    group = np.zeros(len(at), dtype=np.int64)
    for depth in range(0, WINDOW, DIGIT):
        depth = min(depth, WINDOW - DIGIT)  # the last digit overlaps the one before
        digit = np.ascontiguousarray(eight[at + depth]).view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((digit, group))
        digit, group = digit[order], group[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        alone = new & np.append(new[1:], True)
        keep = order[~alone]
        piece, place, at, group = piece[keep], place[keep], at[keep], np.cumsum(new)[~alone]
    smallest = np.full(int(group.max(initial=0)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids[piece])
    later = ids[piece] > smallest[group]
    return piece[later], place[later]


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(id, key, start, end)`` of removed bytes, from all pieces of one partition."""
    table = [b for b in batches if len(b)]
    if not table:
        return
    rows = pa.Table.from_batches(table)
    ids, keys, starts = (rows.column(c).to_numpy() for c in ("id", "key", "start"))
    pieces = rows.column("piece").to_pylist()
    # A piece that an earlier document has goes whole, and needn't be sorted.
    earliest: dict[bytes, int] = {}
    for p, i in zip(pieces, ids.tolist()):
        earliest[p] = min(i, earliest.get(p, i))
    again = np.array([earliest[p] < i for p, i in zip(pieces, ids.tolist())], dtype=bool)
    whole, rest = np.flatnonzero(again), np.flatnonzero(~again)
    piece, place = later_windows([pieces[i] for i in rest], ids[rest]) if len(rest) else (rest, rest)
    order = np.lexsort((place, piece))
    piece, place = piece[order], place[order]
    new = np.ones(len(piece), dtype=bool)
    new[1:] = (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(piece))[:len(first)] - 1
    owner = np.concatenate([whole, rest[piece[first]]]).astype(int)
    begin = np.concatenate([starts[whole], starts[rest[piece[first]]] + place[first]])
    end = np.concatenate([starts[whole] + [len(pieces[i]) for i in whole], starts[rest[piece[last]]] + place[last] + WINDOW])
    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (ids[owner], keys[owner], begin, end)], ["id", "key", "start", "end"])


_KEPT = StructType([StructField("kept", BinaryType()), StructField("removed", LongType()), StructField("spans", LongType())])


@F.arrow_udf(_KEPT)
def without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text's bytes outside the given ranges, the number of removed bytes and their runs."""
    out = []
    for text, ranges in zip(texts.cast(pa.large_binary()), gone):
        data = np.frombuffer(text.as_buffer(), dtype=np.uint8) if text.is_valid else np.zeros(0, dtype=np.uint8)
        steps = np.zeros(len(data) + 1, dtype=np.int64)
        if ranges.is_valid:
            np.add.at(steps, ranges.values.field("start").to_numpy(), 1)
            np.add.at(steps, ranges.values.field("end").to_numpy(), -1)
        cut = np.cumsum(steps)[:-1] > 0
        out.append({"kept": data[~cut].tobytes(), "removed": int(cut.sum()), "spans": int((np.diff(cut, prepend=False) & cut).sum())})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("spans", pa.int64())]))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``(row, kept, removed, spans)``: each row, its remaining bytes and what was removed."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    identity = [F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("key")]
    # Anchors only narrow the search, so it does no harm if two texts share this number.
    number = F.coalesce("doc_id", F.xxhash64("text")).alias("number")
    texts = docs.where(F.octet_length("text") >= WINDOW).select(*identity, number, F.xxhash64(F.lit(1), "text").alias("check"), "text")

    # Of equal texts only the one with the smallest doc_id is searched; the others go whole.
    listed = stored(texts.select("id", "key", "number", "check", F.octet_length("text").cast("bigint").alias("size")).distinct())
    firsts = listed.groupBy("key", "check").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = stored(listed.join(firsts, ["key", "check"]).where("id > first").select("id", "key", "size"))

    buckets = 4 * partitions
    packed = texts.select("number", "text").mapInArrow(_anchor_rows(buckets), "bucket bigint, settled boolean, anchors binary, numbers binary")
    shared = packed.repartition(partitions, "bucket").mapInArrow(_shared(buckets), "number bigint, anchor bigint")
    anchors = shared.groupBy("number").agg(F.collect_set("anchor").alias("anchors"))
    searched = stored(listed.join(copies, ["id", "key"], "left_anti").join(anchors, "number").select("id", "key", "anchors"))
    pieces = texts.select("id", "key", "text").join(searched, ["id", "key"]).select(
        "id", "key", F.inline(shared_pieces("text", "anchors", F.lit(buckets << 32))))
    removed = pieces.repartition(partitions, "place").drop("place").mapInArrow(_removed, "id bigint, key bigint, start bigint, end bigint")
    every = removed.union(copies.select("id", "key", F.lit(0).cast("bigint"), "size"))
    ranges = stored(every.groupBy("id", "key").agg(F.collect_set(F.struct("start", "end")).alias("gone")))
    rows = docs.select(F.struct("*").alias("row"), *identity).join(ranges, ["id", "key"], "left")
    return rows.select("row", without("row.text", "gone").alias("out")).select("row", "out.*")
