"""Join helpers.

Spark broadcasts a join side that it knows to be under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.  For a
file-backed lookup it knows the file size.  A side that is small only after a selective
filter (the day's clearing debits, the day's term deposits) is taken for as large as its
whole table, so such a side is stored first: its table is then read once, and Spark
chooses the join by the true size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from branchwise.sources.stores import output_root


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the cluster's shared folder and read from there.

    A lost executor repeats nothing before this point.
    """
    path = f"{output_root(df.sparkSession)}/branchwise/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup_matching(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str) -> DataFrame:
    """The rows of ``lookup`` whose key occurs in ``rows``, for a later outer join.

    Spark can broadcast only the right side of a left outer join, so a large lookup would
    be shuffled whole even for a few rows.  Cut down to their keys first, it is not.
    """
    keys = rows.select(rows[key].alias("_key"))
    return lookup.join(keys, lookup[lookup_key] == keys["_key"], "left_semi")
