"""Transfers loaded as they arrive, each delivery counted and conflicting ones set aside.

Every load has a name and is kept in a folder of its own under the store:

- ``accepted``: its different rows and how often each was delivered,
- ``quarantine``: rows whose ftid has several different rows, in this load or with earlier
  ones, together with the earlier rows that were accepted until then,
- ``withdrawn``: the ftids whose earlier rows no longer count as accepted.

A load looks up only its own ftids among earlier loads and rewrites nothing, so its cost grows
with what arrives.  The last step of a load enters it in the register ``loads``.  What a stopped
load left is never read, and a load that is in the register already changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.codes import branch_code
from branchwise.operators.joins import materialized
from branchwise.sources.schemas import SOURCE_SCHEMAS

SCHEMA = SOURCE_SCHEMAS["fund_transfers"]
ROW = [f.name for f in SCHEMA.fields]
SHOWN = ["ftid", "tbranch", "channel", "bank_date", "damount_amt"]


def _key() -> Column:
    """The ftid for joins; a row without one shares the blank ftid."""
    return F.coalesce("ftid", F.lit("")).alias("_key")


class TransferStore:
    """The transfers accepted so far, and those in conflict, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def loads(self) -> dict[str, str]:
        """The name and folder of every finished load."""
        try:
            register = self._spark.read.schema("name string, folder string").parquet(f"{self._folder}/loads")
            return {r.name: r.folder for r in register.collect()}
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise

    def load(self, name: str, transfers: DataFrame) -> bool:
        """Takes in ``transfers`` as the load ``name``; False if that load is in already."""
        if name in self.loads():
            return False
        folder = f"{self._folder}/load-{uuid.uuid4().hex}"
        arrived = transfers.select(*ROW, _key())
        # Most ftids arrive once, so whole rows are grouped and compared only for the others.
        ids = materialized(arrived.groupBy("_key").agg((F.count(F.lit(1)) > 1).alias("repeated")))
        known = self._current().select("_key").union(self._rows("quarantine").select(_key())).join(ids, "_key", "left_semi")
        again = materialized(ids.where("repeated").select("_key").union(known).distinct())
        marked = materialized(arrived.join(again.withColumn("again", F.lit(True)), "_key", "left"))
        once = marked.where("again is null").select(*ROW, F.lit(1).cast("bigint").alias("deliveries"))
        rows = materialized(marked.where("again").groupBy("_key", *ROW).agg(F.count(F.lit(1)).alias("deliveries")))
        earlier = materialized(self._current().join(again, "_key", "left_semi"))
        aside = self._rows("quarantine").select(_key()).join(again, "_key", "left_semi").distinct()
        # Rows are compared by all columns, so a row delivered again stays one.
        several = rows.unionByName(earlier).groupBy("_key", *ROW).agg(F.lit(1).alias("one")).groupBy("_key").agg(
            F.count("one").alias("n")).where("n > 1").select("_key")
        conflicts = materialized(several.union(aside).distinct())
        once.unionByName(rows.join(conflicts, "_key", "left_anti").drop("_key")).write.parquet(f"{folder}/accepted")
        rows.unionByName(earlier).join(conflicts, "_key", "left_semi").drop("_key").write.parquet(f"{folder}/quarantine")
        earlier.select("_key").join(conflicts, "_key", "left_semi").distinct().write.parquet(f"{folder}/withdrawn")
        self._spark.createDataFrame([(name, folder)], "name string, folder string").coalesce(1).write.mode("append").parquet(f"{self._folder}/loads")
        return True

    def _stored(self, part: str, schema: str) -> DataFrame:
        folders = list(self.loads().values())
        if not folders:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(*(f"{f}/{part}" for f in folders))

    def _rows(self, part: str) -> DataFrame:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMA.fields)
        return self._stored(part, f"{columns}, deliveries bigint")

    def _current(self) -> DataFrame:
        """The accepted rows of all loads that were not withdrawn since."""
        return self._rows("accepted").withColumn("_key", _key()).join(self._stored("withdrawn", "_key string"), "_key", "left_anti")

    def accepted(self, columns: Sequence[str] = ROW) -> DataFrame:
        """Each accepted transfer once, with the number of its deliveries.

        ``columns`` have to include ftid, which tells accepted transfers apart.
        """
        return self._current().groupBy(*columns).agg(F.sum("deliveries").alias("deliveries"))

    def quarantine(self) -> DataFrame:
        """Each row whose ftid is in conflict, with the number of its deliveries."""
        return self._rows("quarantine").groupBy(*ROW).agg(F.sum("deliveries").alias("deliveries"))

    def deliveries(self) -> DataFrame:
        """Every different row that arrived, how often, and whether it is accepted or in conflict."""
        status = lambda rows, name: rows.select(
            "ftid", branch_code("tbranch").alias("ac_branch"), "channel", "bank_date", "damount_amt", "deliveries", F.lit(name).alias("status"))
        return status(self.accepted(SHOWN), "accepted").union(status(self.quarantine(), "conflict"))
