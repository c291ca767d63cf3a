"""Interleaving sources to target weights with Pfair scheduling.

Each source's documents are lined up and cut into blocks of ``block_chars`` characters, and
each block into ``PARTS`` parts; a slot of the mix holds one part.  With a source's weight
``w`` as its share of all slots, its part ``k`` is released at slot ``(k - 1) / w`` and due by
``k / w``, and slots go to released parts by earliest deadline.

A single walk over all slots would take longer the larger the corpus is, so there are two.
The first walks over stretches of slots and decides how many parts of each source fall into
each; the second orders every stretch, all of them in parallel.  Each keeps a source within
one part of its target, so at any slot a source is off by less than two parts, which is less
than a block.  This holds for any number of sources and any length of the run.

The schedule lasts until the last source has run out; slots of sources that ended earlier
stay empty, so the others keep their proportions.  All documents stay, each once.  A document
longer than a part uses up the following parts of its source too.  A NULL source is a source
of its own, an empty text takes its place without using up room, and repeated rows are placed
one after another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.llm.store import stored

BLOCK_CHARS = 100_000
PARTS = 3
SHARDS = 4096

# The parts that every source has had by the end of each stretch.  Parts due by then are in; of
# those released before the end, the ones with the earliest deadlines fill up the stretch.
STRETCHES_SQL = """
aggregate(
  sequence(1L, stretches),
  struct(transform(weights, w -> 0L) AS done, cast(array() AS array<array<bigint>>) AS ends),
  (state, p) -> transform(transform(transform(
    array(transform(weights, (w, i) -> greatest(state.done[i], floor(w * p * width + 1e-6)))),
    due -> struct(due, array_sort(filter(
      transform(weights, (w, i) -> if(due[i] < ceil(w * p * width - 1e-6), struct((due[i] + 1) / w AS deadline, i AS i), null)),
      x -> x is not null)) AS open)),
    x -> struct(x.due, slice(x.open, 1, cast(p * width - aggregate(x.due, 0L, (a, b) -> a + b) AS int)).i AS early)),
    x -> transform(array(transform(x.due, (d, i) -> if(array_contains(x.early, i), d + 1, d))),
      next -> struct(next AS done, concat(state.ends, array(next)) AS ends))[0])[0]
).ends
"""

# The order of one stretch: at each slot the source whose next part is released and due first.
ORDER_SQL = """
aggregate(
  sequence(0L, width - 1),
  struct(transform(shares, s -> 0L) AS done, cast(array() AS array<struct<at:int,turn:bigint>>) AS turns),
  (state, t) -> transform(array(array_min(filter(
      transform(shares, (a, i) -> if((state.done[i] * width) div a <= t, struct((state.done[i] + 1) / a AS deadline, i AS i), null)),
      x -> x is not null)).i),
    next -> struct(
      transform(state.done, (d, i) -> if(i = next, d + 1, d)) AS done,
      concat(state.turns, array(struct(next AS at, state.done[next] AS turn))) AS turns))[0]
).turns
"""


def schedule(sources: DataFrame) -> DataFrame:
    """``(source, part, slot)``: the slot of every part, both counted from 0.

    ``sources``: source, weight above 0 and number of parts, one row for each source.
    """
    spark = sources.sparkSession
    listed = sources.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "weight", "parts"))).alias("sources"),
                                   F.sum("weight").alias("total"), F.max(F.col("parts") / F.col("weight")).alias("longest"))
    sized = listed.where("size(sources) > 0").selectExpr(
        "sources", "transform(sources, s -> s.weight / total) AS weights", "ceil(longest * total) AS slots",
        "ceil(sqrt(ceil(longest * total))) AS width").withColumn("stretches", F.expr("ceil(slots / width)"))
    ends = sized.select("sources", "width", F.expr(STRETCHES_SQL).alias("ends"))
    stretches = stored(ends.selectExpr("sources", "width", "ends", "explode(sequence(0, size(ends) - 1)) AS stretch").selectExpr(
        "stretch", "width", """filter(transform(sources, (s, i) -> struct(
            s.source, s.parts, if(stretch = 0, 0L, ends[greatest(stretch - 1, 0)][i]) AS first, ends[stretch][i] AS end)),
            s -> s.end > s.first) AS sources"""))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    turns = stretches.repartition(tasks, "stretch").selectExpr(
        "stretch", "width", "sources", "transform(sources, s -> s.end - s.first) AS shares").select(
        "stretch", "width", "sources", F.posexplode(F.expr(ORDER_SQL)).alias("at", "turn"))
    return turns.selectExpr("sources[turn.at].source AS source", "sources[turn.at].parts AS parts",
                            "sources[turn.at].first + turn.turn AS part", "stretch * width + at AS slot").where("part < parts").drop("parts")


def source_weights(docs: DataFrame) -> DataFrame:
    """Target weights that even out a corpus: the square root of each source's characters."""
    return docs.groupBy("source").agg(F.sqrt(F.coalesce(F.sum(F.length("text")), F.lit(0)) + 1.0).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` as ``(row, source, order, block, slot)``: each row's block and its slot in the mix.

    ``weights``: source and weight, one row for each source.  A source without a weight above 0
    is an error of the caller: its rows have a NULL slot and come last.  To place the rows of a
    large source in parallel they are numbered within shards, and each shard starts where the
    shards before it end.
    """
    part_chars = max(1, block_chars // PARTS)
    # A source's name in a struct, where NULL equals NULL, so that the join and the window share one shuffle.
    of = F.struct("source").alias("of")
    rows = docs.select(
        F.struct("*").alias("row"), of, F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"),
        F.xxhash64("doc_id", "text").alias("order")).withColumn("shard", F.pmod("order", F.lit(SHARDS)))
    before = Window.partitionBy("of").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored(rows.groupBy("of", "shard").agg(F.sum("chars").alias("chars")).select(
        "of", "shard", "chars", F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("offset")))
    sizes = shards.groupBy("of").agg(F.sum("chars").alias("chars"))
    sources = sizes.join(weights.where("weight > 0").select(of, F.col("weight").cast("double").alias("weight")), "of").select(
        "of.source", "weight", F.expr(f"chars div {part_chars} + 1").alias("parts"))
    slots = schedule(sources).select(of, "part", "slot")
    # The slots of a shard's few parts go with the shard, so that no row is shuffled to look up its slot.
    parts = shards.select("of", "shard", F.explode(F.expr(f"sequence(offset div {part_chars}, (offset + chars) div {part_chars})")).alias("part"))
    found = parts.join(slots, ["of", "part"]).groupBy("of", "shard").agg(F.map_from_entries(F.collect_list(F.struct("part", "slot"))).alias("slots"))
    starts = stored(shards.drop("chars").join(found, ["of", "shard"], "left"))
    earlier = Window.partitionBy("of", "shard").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(starts, ["of", "shard"]).withColumn("within", F.sum("chars").over(earlier))
    part = f"(offset + coalesce(within, 0)) div {part_chars}"
    return placed.select("row", "of.source", "order", F.expr(f"{part} div {PARTS}").alias("block"), F.expr(f"slots[{part}]").alias("slot"))


def in_mixed_order(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The rows of ``docs`` sorted by their place in the mix."""
    return mix_sources(docs, weights).orderBy(F.asc_nulls_last("slot"), "source", "order").select("row.*")
