"""Preparing a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns documents again; the
last returns packed token sequences.  ``run`` stores every stage's result in the session's
shared folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import lines, mixing, near_duplicates, packing, quality
from branchwise.llm.queries import read, tokenizer_file
from branchwise.llm.store import stored
from branchwise.llm.text import small_batches


def keep_good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drops the documents that break a quality rule."""
    return quality.keep_good_documents(docs, read(spark, path, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drops boilerplate lines from the documents' texts."""
    return lines.drop_boilerplate(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Puts the documents in an order that evens out the sources."""
    return mixing.in_mixed_order(docs, mixing.source_weights(docs))


def in_written_order(docs: DataFrame) -> DataFrame:
    """The rows of a stored table in the order they were written.

    Spark reads large files first, whatever their names.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    placed = docs.select("*", F.struct(F.length(file).alias("digits"), file.alias("file"), row.alias("row")).alias("_place"))
    return placed.orderBy("_place").drop("_place")


def pack_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Cuts the documents into token sequences whose lengths are powers of two.

    ``docs`` is a stored table; the sequences of each length keep the order it was written in.
    """
    small_batches(spark)
    return packing.pack_documents(in_written_order(docs), tokenizer_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_near_copy),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``path``."""
    docs = read(spark, path, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, path))
    return STAGES[-1][1](spark, docs, path)
