"""Near-duplicate documents with ProbMinHash over weighted word shingles.

A text is its runs of five words, each weighted by how often it occurs.  Every shingle is a
Poisson process whose rate is its weight; its arrivals fall on random registers, and each
register keeps the shingle that arrives first.  Two texts agree in a register with the
probability Jaccard similarity of their shingles.  Arrivals come in rounds, and a shingle
stops as soon as its next arrival is later than all registers of its text.

Equal texts are one node.  Nodes with an equal band of registers meet in a bucket, and
each is first paired with the leader of its largest bucket.  Pairs are verified on the texts: the Jaccard
similarity of their shingle sets must reach ``SIMILARITY``.  Verified pairs join classes.
Buckets that still hold several classes are then compared in full if they are small; in larger
ones each node meets the leaders of some of its buckets, until a round joins few classes.  The
pairs left in them are then found exactly: similar texts share one of their rarest shingles,
and the parities of their sets differ in few bits.

A text of one to four words is one shingle.  A text without words is like no other text,
not even an equal one.  Of repeated rows one stays.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, LongType

from branchwise.llm.components import components
from branchwise.llm.store import stored, with_mark
from branchwise.llm.text import RangeHash, mixed, slices, windows, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
SMALL_BUCKET = 8
LEADERS = 4
FEW_JOINED = 0.1
SIZE_STEP = 1.05
PARITY_WORDS = 16


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and weight of each different shingle, ordered by text and hash."""
    n = len(offsets) - 1
    starts, ends, owner = words(data, offsets)
    range_hash = RangeHash(data)
    at, key = windows(range_hash(starts, ends), owner, SHINGLE_WORDS)
    owned = owner[at]
    count = np.bincount(owner, minlength=n)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        first = np.searchsorted(owner, short)
        hashes = range_hash(starts, ends)
        whole = np.zeros(len(short), dtype=np.uint64)
        for i in range(SHINGLE_WORDS - 1):
            there = count[short] > i
            whole[there] = mixed(whole[there]) + hashes[first[there] + i]
        owned, key = np.concatenate([owned, short]), np.concatenate([key, mixed(whole)])
    order = np.lexsort((key, owned))
    owned, key = owned[order], key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (owned[1:] != owned[:-1])
    at = np.flatnonzero(new)
    return owned[at], key[at], np.diff(np.append(at, len(key)))


def registers(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """The element that arrives first at each of ``REGISTERS`` registers of ``n`` texts."""
    first = np.full(n * REGISTERS, np.inf)
    holder = np.zeros(n * REGISTERS, dtype=np.uint64)
    time, draw = np.zeros(len(element)), element
    while len(element):
        draw = mixed(draw + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(draw >> np.uint64(11)).astype(np.float64) * 2.0**-53) / weight
        slot = owner * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        holder[slot[won]] = element[won]
        on = time < first.reshape(n, REGISTERS).max(axis=1)[owner]
        owner, element, weight, time, draw = owner[on], element[on], weight[on], time[on], draw[on]
    return holder.reshape(n, REGISTERS)


@F.arrow_udf(ArrayType(LongType()))
def bands(texts: pa.Array) -> pa.Array:
    """A hash for every band of a text's registers; NULL without words."""
    out = []
    for _, data, offsets in slices(texts):
        n = len(offsets) - 1
        owner, element, weight = shingles(data, offsets)
        kept = registers(owner, element, weight, n).reshape(n, BANDS, ROWS)
        band = np.zeros((n, BANDS), dtype=np.uint64)
        for i in range(ROWS):
            band = mixed(band + kept[:, :, i])
        some = np.bincount(owner, minlength=n) > 0
        out += [b if s else None for b, s in zip(band.astype(np.int64), some)]
    return pa.array(out, pa.list_(pa.int64()))


@F.arrow_udf(BinaryType())
def shingle_set(texts: pa.Array) -> pa.Array:
    """The sorted 32-bit hashes of a text's shingles."""
    out = []
    for _, data, offsets in slices(texts):
        owner, element, _ = shingles(data, offsets)
        cuts = np.searchsorted(owner, np.arange(len(offsets)))
        small = (element >> np.uint64(32)).astype("<u4")
        out += [small[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.array(out, pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """The Jaccard similarity of two shingle sets."""
    out = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), dtype="<u4") for x in (a, b))
        both = len(np.intersect1d(a, b))
        out.append(both / max(1, len(np.unique(a)) + len(np.unique(b)) - both))
    return pa.array(out, pa.float64())


@F.arrow_udf(ArrayType(IntegerType()))
def members(sets: pa.Array) -> pa.Array:
    """The different hashes of a shingle set."""
    return pa.array([np.unique(np.frombuffer(x.as_buffer(), dtype="<i4")) for x in sets], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(LongType()))
def parities(sets: pa.Array) -> pa.Array:
    """Bits that each hash of a shingle set flips, as ``PARITY_WORDS`` numbers.

    Two sets differ in at least as many hashes as their bits differ, since common hashes flip both.
    """
    out = []
    for x in sets:
        bit = mixed(np.unique(np.frombuffer(x.as_buffer(), dtype="<u4")).astype(np.uint64)) % np.uint64(64 * PARITY_WORDS)
        odd = np.bincount(bit.astype(np.int64), minlength=64 * PARITY_WORDS) % 2
        out.append(np.packbits(odd.astype(bool)).view(np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def _key() -> Column:
    return F.unhex(F.md5("text")).alias("key")


def _id() -> Column:
    """doc_id for joins, where NULL has to equal NULL."""
    return F.coalesce("doc_id", F.lit(-(2**63))).alias("id")


def _leader_pairs(buckets: DataFrame, seed: int) -> DataFrame:
    """``(a, b)``: nodes and the leader of one of their buckets, where their classes differ.

    A bucket's leader is its first node in an order that depends on ``seed``, and so does the
    bucket that each node takes, so a node adds one row at most, however many buckets it is in.
    """
    order = F.struct(F.xxhash64(F.lit(seed), "key").alias("order"), "key", "root")
    leaders = buckets.groupBy("bucket").agg(F.min(order).alias("lead"))
    chosen = buckets.groupBy("key", "root").agg(F.min(F.struct(F.xxhash64(F.lit(seed), "bucket").alias("order"), "bucket")).alias("one"))
    return chosen.select("key", "root", "one.bucket").join(leaders, "bucket").where("root <> lead.root").select(
        F.col("key").alias("a"), F.col("lead.key").alias("b"))


def _open_buckets(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """``(key, bucket, root, size)`` for the buckets that hold several classes."""
    classed = buckets.join(roots, "key", "left").select("key", "bucket", F.coalesce("root", "key").alias("root"))
    mixed_up = classed.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    return stored(classed.join(mixed_up.select("bucket", "size"), "bucket"))


def _all_pairs(buckets: DataFrame) -> DataFrame:
    """Every pair of different classes within buckets of ``SMALL_BUCKET`` nodes at most."""
    small = buckets.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("key").alias("b"), F.col("root").alias("root_b"))
    return small.join(other, "bucket").where("key < b and root <> root_b").select(F.col("key").alias("a"), "b").distinct()


def _rare_pairs(nodes: DataFrame, similarity: float) -> DataFrame:
    """``(a, b)``: every pair of different classes that can reach ``similarity``, and few others.

    ``nodes``: key, root and set.  All texts rank their shingles alike, those in the fewest
    classes first.  Texts of x and y shingles are similar if they share at least
    ``s / (1 + s) * (x + y)``, so the first one they share has at least as many from there on
    in both.  Texts meet by that shingle and by steps of size, so that each looks no further
    down its ranking than the size of the other asks for.  Many texts made from one template
    meet that way, so those whose parities differ in too many bits are no pair.
    """
    part = similarity / (1 + similarity)
    sized = nodes.select("key", "root", members("set").alias("items")).withColumn("size", F.size("items"))
    bits = stored(nodes.select("key", parities("set").alias("bits")))
    items = stored(sized.select("key", "root", "size", F.explode("items").alias("item")))
    # A shingle within one class links no others; it only takes a place at the front.
    spread = items.select("item", "root").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    ranked = items.join(spread, "item").groupBy("key", "root", "size").agg(F.sort_array(F.collect_list(F.struct("classes", "item"))).alias("shared"))
    placed = ranked.select("key", "root", "size", (F.col("size") - F.size("shared")).alias("front"), F.posexplode("shared").alias("i", "at")).select(
        "key", "root", "size", F.col("at.item").alias("item"), (F.col("size") - F.col("front") - F.col("i")).alias("rest"))
    step = lambda size: F.floor(F.log(size) / np.log(SIZE_STEP)).cast("int")
    smallest, largest = F.col("size") * similarity - 1e-6, F.col("rest") / part - F.col("size") + 1e-6
    reach = stored(placed.where(largest >= smallest).join(bits, "key").select(
        "*", step(F.col("size")).alias("step"), F.explode(F.sequence(step(smallest), step(F.least(largest, F.col("size") / similarity + 1e-6)))).alias("other")))
    a, b = reach.alias("a"), reach.alias("b")
    enough = F.least("a.rest", "b.rest") >= part * (F.col("a.size") + F.col("b.size")) - 1e-6
    differing = reduce(Column.__add__, [F.bit_count(F.col("a.bits")[i].bitwiseXOR(F.col("b.bits")[i])) for i in range(PARITY_WORDS)])
    enough &= differing <= (1 - 2 * part) * (F.col("a.size") + F.col("b.size")) + 1e-6
    met = (F.col("a.item") == F.col("b.item")) & (F.col("a.step") == F.col("b.other")) & (F.col("a.other") == F.col("b.step"))
    return a.join(b, met & (F.col("a.key") < F.col("b.key")) & (F.col("a.root") != F.col("b.root")) & enough).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def text_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(key, root)`` for every text that is similar to a different one."""
    nodes = stored(docs.select(_key(), _id(), bands("text").alias("bands")).where("bands is not null")
                   .groupBy("key").agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    each = nodes.select("key", "id", F.posexplode("bands").alias("i", "value")).select(
        "key", "id", F.shiftleft(F.shiftright("value", 5), 5).bitwiseOR(F.col("i").cast("bigint")).alias("bucket"))
    shared = each.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stored(each.join(shared, "bucket").select("key", "id", "bucket", "n"))
    # One row of each text, found by doc_id too, so that the copies of a text are not gathered.
    wanted = stored(buckets.select("key", "id").distinct())
    texts = with_mark(docs.select(_key(), _id(), "text"), F.col("key"), wanted.select("key"), "mark").where("mark is not null")
    # Spark would do a semi join first, before the mark has thinned out the texts.
    sets = stored(texts.join(wanted, ["key", "id"])
                  .select("key", shingle_set("text").alias("set")).dropDuplicates(["key"]))

    def compared(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("key").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
        both = pairs.select("a", "b").join(left, "a").join(right, "b")
        return stored(both.where(jaccard("set_a", "set_b") >= similarity).select("a", "b"))

    # Most classes need one pair for each node, with the leader of its largest bucket.
    largest = buckets.groupBy("key").agg(F.max(F.struct("n", "bucket")).alias("largest"))
    links = compared(_leader_pairs(largest.select("key", "largest.bucket", F.col("key").alias("root")), 0))
    roots = components(links).withColumnRenamed("node", "key")
    left = _open_buckets(buckets, roots)
    # Each comparison shuffles the sets, so only those of texts still in question stay.
    in_question = lambda: stored(sets.join(left.select("key").distinct(), "key", "left_semi"))
    sets = in_question()
    small, left, seed = _all_pairs(left), left.where(F.col("size") > SMALL_BUCKET), 1
    before = left.select("root").distinct().count()
    while True:
        pairs = reduce(DataFrame.union, [_leader_pairs(left, seed + i) for i in range(LEADERS)])
        links = links.union(compared((pairs.union(small) if seed == 1 else pairs).distinct()))
        roots = components(links).withColumnRenamed("node", "key")
        left = _open_buckets(left.select("key", "bucket"), roots)
        sets = in_question()
        after, seed = left.select("root").distinct().count(), seed + LEADERS
        if not after or after > (1 - FEW_JOINED) * before:
            break
        before = after
    if left.isEmpty():
        return roots
    last = compared(_rare_pairs(sets.join(left.select("key", "root").distinct(), "key"), similarity))
    return roots if last.isEmpty() else components(links.union(last)).withColumnRenamed("node", "key")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, key, class_id, class_key, class_size)`` for every row.

    ``class_id`` is the smallest doc_id of the row's class, and ``class_key`` the smallest
    text key under that id; a text like no other is a class of its own.
    """
    roots = text_classes(docs)
    rows = docs.select("doc_id", _key(), F.rlike("text", F.lit(r"[^ \t\n\x0B\f\r]")).alias("has_words"))
    placed = stored(rows.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "doc_id", "key"))
    classes = placed.where("has_words").groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return placed.join(classes, "root", "left").select(
        "doc_id", "key", F.when(F.col("size") > 1, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("class_id"),
        F.coalesce("first.key", "key").alias("class_key"), F.coalesce("size", F.lit(1)).alias("class_size"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class, that with the smallest doc_id.

    Only rows that are not first in their class are looked up; of exactly repeated first
    rows one stays.
    """
    classes = stored(near_duplicates(docs))
    is_first = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("key") == F.col("class_key"))
    several = classes.where("class_size > 1")
    gone = several.where(~is_first).select(_id(), "key").distinct()
    repeated = several.where(is_first).groupBy(_id(), "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id", "key")
    marks = stored(gone.withColumn("again", F.lit(False)).union(repeated.withColumn("again", F.lit(True))))
    rows = with_mark(docs.select(F.struct("*").alias("row"), _key(), _id()), F.col("key"), marks.select("key"), "mark")
    marked = rows.where("mark is not null").join(marks, ["key", "id"], "left")
    once = marked.where("again").dropDuplicates(["key", "id"])
    return reduce(DataFrame.union, [x.select("row.*") for x in (rows.where("mark is null"), marked.where("again is null"), once)])
