"""Vectors compressed to one byte for each part, with codebooks fitted by Lloyd's method.

Components become integers in steps of 1/1024, so every sum and distance is exact.  Vectors are
cut into equal parts, and each part position has a codebook of up to ``ENTRIES`` entries, which
starts as the parts of the rows with the smallest ids.  A round assigns every part to its
nearest entry and moves the entries to the means of their parts.

Rounds don't compare every vector.  Each stretch of rows has a cover tree for every part
position: a node holds a ball of points around one of them, with the ball's radius, and its
children cover the same points with smaller balls.  Points stand in the order of the tree next
to their cumulative sums, so the sum of any node is one subtraction.  If an entry is nearer to a
node's centre than any other by more than twice the radius, it is nearest to all of its points by
the triangle inequality, and the whole node is assigned at once.  Other nodes give way to their
children, and only points of undecided leaves are compared with the entries one by one.

A vector that is NULL, empty or has NULL or non-finite components is dropped, and so is one whose
length differs from that of the smallest id's vector.  Repeated rows count each time.  Of rows
with one id, those with smaller components come first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.store import stored

STEPS = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
TREE_ROWS = 8192
LEAF_POINTS = 32
SHRINK = 0.75
# Whole numbers up to this one are exact in double precision.
EXACT = 1 << 53


@dataclass
class Tree:
    """Nodes with their range of points, centre and radius; children of a node are neighbours."""

    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray

    def packed(self) -> dict[str, list]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def cover_tree(points: np.ndarray) -> Tree:
    """The cover tree of the rows of ``points``."""
    order = np.arange(len(points))
    nodes = [[0, len(points), 0, 0.0, 0, 0]]
    at = 0
    while at < len(nodes):
        start, end, centre = nodes[at][:3]
        rows = order[start:end]
        away = _distance(points[rows], points[centre])
        radius = nodes[at][3] = float(away.max())
        if radius and end - start > LEAF_POINTS:
            # The centre keeps what is near; the farthest point left becomes the next centre.
            near, owner, centres = away, np.zeros(len(rows), dtype=np.int64), [centre]
            while near.max() > radius * SHRINK:
                far = int(near.argmax())
                away = _distance(points[rows], points[rows[far]])
                closer = away < near
                owner[closer], near = len(centres), np.minimum(near, away)
                centres.append(int(rows[far]))
            sort = np.argsort(owner, kind="stable")
            order[start:end] = rows[sort]
            ends = start + np.cumsum(np.bincount(owner, minlength=len(centres)))
            nodes[at][4:] = len(nodes), len(centres)
            nodes += [[a, b, c, 0.0, 0, 0] for a, b, c in zip([start, *ends[:-1].tolist()], ends.tolist(), centres)]
        at += 1
    start, end, centre, radius, child, children = zip(*nodes)
    return Tree(order, *map(np.array, (start, end, centre, radius, child, children)))


def _distance(points: np.ndarray, one: np.ndarray) -> np.ndarray:
    apart = points - one
    return np.sqrt(np.einsum("ij,ij->i", apart, apart))


def nearest_entries(points: np.ndarray, tree: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, entry)``: ranges of the tree's order and the nearest entry of all their points."""
    found = []
    nodes = np.zeros(1, dtype=np.int64)
    while len(nodes):
        squares = _squares(points[tree.centre[nodes]], book)
        entry = squares.argmin(axis=1)
        first = np.sqrt(squares[np.arange(len(nodes)), entry])
        squares[np.arange(len(nodes)), entry] = np.inf
        second = np.sqrt(squares.min(axis=1))
        # The margin is far above rounding, so ties are always compared point by point.
        sure = second - first > 2 * tree.radius[nodes] + 1e-6 * (1 + first)
        found.append((tree.start[nodes[sure]], tree.end[nodes[sure]], entry[sure]))
        nodes = nodes[~sure]
        leaf = tree.children[nodes] == 0
        at = _ranges(tree.start[nodes[leaf]], tree.end[nodes[leaf]])
        found.append((at, at + 1, _squares(points[tree.order[at]], book).argmin(axis=1)))
        inner = nodes[~leaf]
        nodes = _ranges(tree.child[inner], tree.child[inner] + tree.children[inner])
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found))


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances, exact for whole numbers."""
    return (points * points).sum(axis=1)[:, None] - 2 * points @ book.T + (book * book).sum(axis=1)


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    size = end - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def whole_numbers(vector: Column, length: int) -> Column:
    """The vector's components in steps of 1/1024; NULL unless it can take part."""
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) == length)
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


TREE_FIELDS = "order array<int>, start array<int>, end array<int>, centre array<int>, radius array<double>, child array<int>, children array<int>"
TREE_TYPES = {name: pa.float64() if name == "radius" else pa.int32() for name in Tree.__dataclass_fields__}


def _trees(rows: DataFrame, parts: int) -> DataFrame:
    """One row for each stretch of up to ``TREE_ROWS`` rows, with its points and trees."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _regrouped(batches):
            values = group["vector"].combine_chunks().flatten()
            points = np.asarray(values).astype(np.float64).reshape(len(group), parts, -1)
            trees = [cover_tree(points[:, p]).packed() for p in range(parts)]
            packed = pa.array([[{n: x.tolist() for n, x in t.items()} for t in trees]],
                              pa.list_(pa.struct([(n, pa.list_(t)) for n, t in TREE_TYPES.items()])))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (
                group["vec_id"].combine_chunks(), group["label"].combine_chunks(), values.cast(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*lists, packed], ["vec_ids", "labels", "points", "trees"])

    return rows.select("vec_id", F.col("label").cast("string").alias("label"), "vector").mapInArrow(
        build, f"vec_ids array<bigint>, labels array<string>, points array<int>, trees array<struct<{TREE_FIELDS.replace(' ', ': ').replace(',:', ',')}>>")


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of ``TREE_ROWS`` rows, the last one smaller."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        while size >= TREE_ROWS:
            table = pa.Table.from_batches(held)
            yield table.slice(0, TREE_ROWS)
            held, size = table.slice(TREE_ROWS).to_batches(), size - TREE_ROWS
    if size:
        yield pa.Table.from_batches(held)


def _opened(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[dict, np.ndarray, list[Tree]]]:
    """Columns, points and trees of each stored stretch."""
    for i in range(len(batch)):
        row = {name: batch[name][i] for name in ("vec_ids", "labels", "points", "trees")}
        points = np.asarray(row["points"].values).astype(np.float64).reshape(len(row["vec_ids"].values), parts, -1)
        yield row, points, [Tree(*(np.asarray(t[n].values) for n in TREE_TYPES)) for t in row["trees"]]


def _moved(trees: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round."""
    parts, width = len(books), books[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(b), width + 1), dtype=np.int64) for b in books]
        for batch in batches:
            for _, points, its_trees in _opened(batch, parts):
                for p, tree in enumerate(its_trees):
                    start, end, entry = nearest_entries(points[:, p], tree, books[p].astype(np.float64))
                    ordered = np.column_stack([points[tree.order, p], np.ones(len(points))]).astype(np.int64)
                    until = np.vstack([np.zeros(width + 1, dtype=np.int64), np.cumsum(ordered, axis=0)])
                    np.add.at(total[p], entry, until[end] - until[start])
        for p, sums_ in enumerate(total):
            used = np.flatnonzero(sums_[:, -1])
            yield pa.RecordBatch.from_pydict({"part": np.full(len(used), p, dtype=np.int32), "entry": used.astype(np.int32), "sums": list(sums_[used])})

    found = trees.mapInArrow(sums, "part int, entry int, sums array<bigint>").groupBy("part", "entry").agg(
        F.array(*(F.sum(F.col("sums")[i]) for i in range(width + 1))).alias("sums"))
    moved = [b.copy() for b in books]
    for r in found.collect():  # one row for each entry at most
        moved[r.part][r.entry] = [s // r.sums[-1] for s in r.sums[:-1]]
    return moved


def _codes(trees: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``(vec_id, label, codes, error)`` of every row."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, points, its_trees in _opened(batch, parts):
                codes, error = np.zeros((len(points), parts), dtype=np.uint8), np.zeros(len(points), dtype=np.int64)
                for p, tree in enumerate(its_trees):
                    start, end, entry = nearest_entries(points[:, p], tree, books[p].astype(np.float64))
                    codes[tree.order[_ranges(start, end)], p] = np.repeat(entry, end - start)
                    apart = (points[:, p] - books[p][codes[:, p]]).astype(np.int64)
                    error += (apart * apart).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [row["vec_ids"].values, row["labels"].values, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["vec_id", "label", "codes", "error"])

    return trees.mapInArrow(assign, "vec_id bigint, label string, codes binary, error bigint")


def compressed(vectors: DataFrame, parts: int = PARTS, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``(vec_id, label, codes, error)`` of every row that can take part, and the codebooks.

    ``vectors``: vec_id, embedding and label.  ``codes`` has a byte for each part, and ``error``
    is the squared distance between the vector and its entries, in steps.  The vectors' length
    must be divisible by ``parts``.  Components too large for exact distances are an error; with 16
    in a part they can reach 11,000.
    """
    sized = vectors.where(F.size("embedding") > 0).where(whole_numbers(F.col("embedding"), F.size("embedding")).isNotNull())
    length = sized.agg(F.min_by(F.size("embedding"), F.struct("vec_id", "embedding")).alias("n")).first().n or parts
    if length % parts:
        raise ValueError(f"vectors of {length} components don't fall into {parts} equal parts")
    rows = vectors.select("vec_id", "label", whole_numbers(F.col("embedding"), length).alias("vector")).where("vector is not null")
    largest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    if 4 * (length // parts) * int(largest)**2 > EXACT:
        raise ValueError("components are too large for exact distances")
    # Ids first, so that only the rows of the first entries come to the driver.
    last = stored(rows.select("vec_id").orderBy("vec_id").limit(ENTRIES)).agg(F.max("vec_id")).first()[0]
    first = rows.where(F.col("vec_id") <= last).orderBy("vec_id", "vector").limit(ENTRIES).select("vector").collect() if last is not None else []
    books = list(np.array([r.vector for r in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)) if first else [
        np.zeros((1, length // parts), dtype=np.int64)] * parts
    trees = stored(_trees(rows, parts))
    for _ in range(rounds):
        books = _moved(trees, books)
    return _codes(trees, books), books


def checksum(books: list[np.ndarray]) -> str:
    """SHA-256 of all entries' components in order, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with the error summed over all rows of the same label, NULL being one label."""
    codes = stored(codes)
    same = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    return codes.alias("c").join(same.alias("s"), F.col("c.label").eqNullSafe(F.col("s.label"))).select("c.*", "label_error")
