"""Reading a source table from a relational database over JDBC.

The daily tables can come from the bank's database instead of Parquet files.  The read
is split into ``partitions`` parallel range queries on a numeric or date column when
one is given, so a large table is not pulled through one connection.  The results go
into ``Tables(spark, frames={name: ...})``, which every job takes in place of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.tables import as_declared


def read_jdbc(spark: SparkSession, url: str, name: str, *, table: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound: str | None = None, upper_bound: str | None = None,
              partitions: int | None = None) -> DataFrame:
    """Reads source ``name`` from database ``table`` (default: the same name).

    Its columns are matched and cast by ``as_declared``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", partitions or 8))
    return as_declared(reader.load(), name)
