"""Removing boilerplate lines with a tree of line templates.

Lines are parsed like log messages.  A fixed-depth tree leads from the number of tokens and
the leading tokens to a leaf, with digits generalised to ``0``.  A leaf that occurs in many
places gets a template: a position keeps its token where one token has most of the lines,
and is a variable field elsewhere.  Lines that fit a template with few variable fields are
boilerplate (notices, headers, counters) and are dropped from every document.

Copies of whole documents repeat their lines too, and must not lose their text for it.  They
have little text besides what recurs.  So a template counts only if ``MIN_TEXTS`` different
texts that hold it, and ``MIN_SHARE`` of all that do, have text of their own: lines without a
template make up at least ``OWN_TEXT`` of their characters.  What stands next to a line does
not matter.

Recurring is not enough for every line, as source code and lists recur too.  A notice goes
wherever it stands: a line that starts with a capital (or in a script without any) and is
mostly words, three or more.  A shorter line of words alone, such as a menu entry, goes with
its run of recurring lines, if that run holds a notice or stands at the edge of the text.  Any
other line (code, marks, numbers) goes only between two lines that go.  Blank lines always
stay and don't part the others.  A NULL text stays NULL.
Everything is computed per text, so repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.llm.store import stored

LEADING = 3
BLANKS = " \t\r\x0b\f"
MIN_TEXTS = 10
MIN_SHARE = 0.3
OWN_TEXT = 1 / 3
MIN_CONSTANT = 0.8
NOTICE, ENTRY, OTHER = 0, 1, 2
WORD = r"^[\p{L}'’-]+[.,:!?]?$"
CAPITAL = r"^[\p{Lu}\p{Lt}\p{Lo}]"


def _masked(text: Column) -> Column:
    return F.regexp_replace(text, r"[0-9]+", "0")


def _leaf(line: Column) -> Column:
    """Tree path of a line."""
    tokens = F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1
    return F.xxhash64(tokens, _masked(F.substring_index(line, " ", LEADING)))


def _kind(line: Column) -> Column:
    """How much a recurring line must prove to be boilerplate: NOTICE, ENTRY or OTHER."""
    tokens = F.split(line, " ")
    words = F.size(F.filter(tokens, lambda x: F.rlike(x, F.lit(WORD))))
    notice = (words >= 3) & (2 * words >= F.size(tokens))
    return F.when(~F.rlike(line, F.lit(CAPITAL)), OTHER).when(notice, NOTICE).when(words == F.size(tokens), ENTRY).otherwise(OTHER)


def _lines(docs: DataFrame) -> DataFrame:
    """Each text's key and characters, and its lines that aren't blank.

    A line has its number, its place among these lines, the last such place, its leaf and the
    line itself.
    """
    texts = docs.where("text is not null").select(F.md5("text").alias("key"), F.split("text", "\n").alias("lines"))
    trimmed = texts.select("key", F.transform("lines", lambda x: F.trim(x, F.lit(BLANKS))).alias("lines"))
    filled = trimmed.select("key", F.length(F.array_join("lines", "")).alias("total"), F.filter(
        F.transform("lines", lambda x, i: F.struct(i.alias("number"), x.alias("line"))), lambda x: x.line != "").alias("lines"))
    each = filled.select("key", "total", (F.size("lines") - 1).alias("last"), F.posexplode("lines").alias("place", "at"))
    return each.select("key", "total", "last", "place", "at.number", "at.line").withColumn("leaf", _leaf(F.col("line")))


def frequent_leaves(docs: DataFrame) -> DataFrame:
    """Leaves whose lines recur across different texts."""
    return _lines(docs).select("leaf", "key").distinct().groupBy("leaf").agg(F.count(F.lit(1)).alias("texts")).where(
        F.col("texts") >= MIN_TEXTS).select("leaf")


def templates(lines: DataFrame) -> DataFrame:
    """``(leaf, fields)``: the constant tokens of a leaf by position, NULL for variable ones."""
    same = lines.groupBy("leaf", "masked").agg(F.count(F.lit(1)).alias("times"))
    tokens = same.select("leaf", "times", F.posexplode(F.split("masked", " ")).alias("at", "token"))
    counted = tokens.groupBy("leaf", "at", "token").agg(F.sum("times").alias("n"))
    fields = counted.groupBy("leaf", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("all")).select(
        "leaf", "at", F.when(F.col("top.n") * 2 > F.col("all"), F.col("top.token")).alias("token"))
    listed = fields.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("at", "token"))).alias("fields"))
    return listed.select("leaf", F.col("fields.token").alias("fields")).where(
        F.size(F.array_compact("fields")) >= MIN_CONSTANT * F.size("fields"))


def _proven(hits: DataFrame) -> DataFrame:
    """``hits`` (key, number, place, last, kind) without the lines that prove too little."""
    in_text = Window.partitionBy("key").orderBy("place")
    worded = F.when(F.col("kind") != OTHER, F.col("place"))
    runs = hits.withColumn("run", worded - F.count(worded).over(in_text))
    run = Window.partitionBy("key", "run")
    edge = (F.min("place").over(run) == 0) | (F.max("place").over(run) == F.col("last"))
    marked = runs.withColumn("goes", F.col("run").isNotNull() & (edge | (F.min("kind").over(run) == NOTICE)))
    beside = lambda step: F.coalesce(F.lag(F.struct("place", "goes"), step).over(in_text) == F.struct(F.col("place") - step, F.lit(True)), F.lit(False))
    return marked.withColumn("between", beside(1) & beside(-1)).where("goes or between")


def boilerplate(docs: DataFrame) -> DataFrame:
    """``(key, dropped)``: for each text with boilerplate, the numbers of those lines."""
    leaves = stored(frequent_leaves(docs))
    lines = stored(_lines(docs).join(leaves, "leaf").select(
        "key", "total", "number", "place", "last", "leaf", F.length("line").alias("chars"), _kind(F.col("line")).alias("kind"), _masked(F.col("line")).alias("masked")))
    fits = F.forall(F.zip_with(F.split("masked", " "), "fields", lambda a, b: b.isNull() | (a == b)), lambda x: x)
    found = lines.join(stored(templates(lines)), "leaf").select("key", "total", F.struct("number", "place", "last", "leaf", "chars", "kind", fits.alias("fits")).alias("line"))
    texts = found.groupBy("key").agg(F.first("total").alias("total"), F.collect_set("line").alias("lines"))
    recurring = F.aggregate("lines", F.lit(0), lambda n, x: n + x.chars)
    texts = stored(texts.select("key", "lines", (F.col("total") - recurring >= OWN_TEXT * F.col("total")).cast("int").alias("own")))
    held = texts.select("own", F.explode(F.array_distinct("lines.leaf")).alias("leaf")).groupBy("leaf").agg(
        F.sum("own").alias("own"), F.count(F.lit(1)).alias("texts"))
    common = held.where((F.col("own") >= MIN_TEXTS) & (F.col("own") >= MIN_SHARE * F.col("texts"))).select("leaf")
    hits = texts.select("key", F.inline("lines")).where("fits").join(common, "leaf")
    return _proven(hits).groupBy("key").agg(F.collect_set("number").alias("dropped"))


def without_boilerplate(docs: DataFrame) -> DataFrame:
    """``(row, kept, dropped)``: each row, its text without boilerplate and how many lines went."""
    drops = stored(boilerplate(docs))
    rows = docs.select(F.struct("*").alias("row"), F.md5("text").alias("of"))
    joined = rows.join(drops, rows["of"] == drops["key"], "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda x, i: ~F.array_contains("dropped", i)), "\n")
    return joined.select("row", F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(kept).alias("kept"),
                         F.coalesce(F.array_size("dropped"), F.lit(0)).alias("dropped"))


def drop_boilerplate(docs: DataFrame) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``; ``n_chars`` follows the text."""
    out = without_boilerplate(docs)
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("dropped") == 0, F.col("row.n_chars")).otherwise(F.length("kept"))
               if "n_chars" in docs.columns else None}
    return out.select(*[changed[f.name].cast(f.dataType).alias(f.name) if f.name in changed else F.col("row")[f.name].alias(f.name)
                        for f in docs.schema.fields])
