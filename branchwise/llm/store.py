"""Intermediate results that later steps read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.sources.stores import output_root

MARKS = 1 << 22


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read from there.

    This cuts the lineage, so a lost executor repeats nothing before this point, and it
    gives Spark the true size, so its own limit decides whether a later join broadcasts.
    """
    path = f"{output_root(df.sparkSession)}/branchwise/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_mark(df: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``name``: NULL in rows whose ``key`` is surely not in ``wanted``.

    ``wanted`` has the one column ``key``.  Its keys are sent to all tasks as numbers below
    ``MARKS``, so the list stays small however many there are, and large rows that no later
    join needs are not shuffled.  A few rows are marked by chance.
    """
    number = lambda k: F.pmod(F.xxhash64(k), F.lit(MARKS)).cast("int")
    marks = wanted.select(number(F.col("key")).alias(name)).distinct()
    return df.join(F.broadcast(marks), number(key) == F.col(name), "left")
