"""The run's stores: sections, documents and the outbox, written to a shared folder.

Sections are stored as HTML text files in one folder per branch and section
(``ac_branch=XYZ/ordinal=12/part-….txt``), documents as one folder per branch, and the
outbox as a Parquet table.  Reading a store back yields the stored values exactly: the
branch stays text and the newline the text writer appends is removed.

The stores never delete anything.  Every run writes into a new attempt folder of its
own, made for that run under the day's folder, and every write refuses a target that
already exists.  A rerun after an interrupted run therefore cannot pick up the stopped
run's partial output, and what it reads back is exactly its own output.  A finished
run is marked as its last step, and ``current_run`` finds the newest one.  Earlier
attempts stay where they are until whoever keeps the shared folder removes them.

The stores live under the session's ``spark.checkpoint.dir``, the shared folder the
cluster provides for such output.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHECKPOINT_CONF = "spark.checkpoint.dir"


def output_root(spark: SparkSession) -> str:
    """The shared folder for the run's output: the session's checkpoint folder.

    A local session without one gets a new temporary folder, also set as its
    checkpoint folder; a cluster session without one is an error, since a machine's
    own temporary folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="branchwise-")
        sc.setCheckpointDir(folder)
        spark.conf.set(CHECKPOINT_CONF, folder)
        return folder
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")


def run_store(spark: SparkSession) -> str:
    """The folder that holds all days' runs unless another is named."""
    return f"{output_root(spark)}/branchwise"


def day_folder(spark: SparkSession, as_of: datetime, store: str | None = None) -> str:
    """The folder holding every attempt at the daily run dated ``as_of``."""
    return f"{store or run_store(spark)}/run-{as_of:%Y%m%dT%H%M%S}"


def run_folder(spark: SparkSession, as_of: datetime, store: str | None = None) -> str:
    """A new attempt folder for one run dated ``as_of``, named by the time it starts
    and a random suffix, so no two runs share one; the stores create it on write."""
    started = datetime.now(timezone.utc)
    return f"{day_folder(spark, as_of, store)}/attempt-{started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _strip_newline(c):
    return F.regexp_replace(c, r"\n\z", "")


def _branch():
    """Partition folders can't tell a blank branch code from a missing one; stored rows always have one."""
    return F.coalesce("ac_branch", F.lit("")).alias("ac_branch")


def write_sections(sections: DataFrame, path: str) -> None:
    """Stores each section's HTML in its branch and section folder under ``path``, which
    must not exist yet."""
    (sections.select("html", "ac_branch", "ordinal")
     .write.mode("errorifexists").partitionBy("ac_branch", "ordinal").text(path))


def read_sections(spark: SparkSession, path: str) -> DataFrame:
    """``(ac_branch, ordinal, html)`` for every stored section."""
    stored = spark.read.schema("html string, ac_branch string, ordinal int").text(path, wholetext=True)
    return stored.select(_branch(), "ordinal", _strip_newline(F.col("html")).alias("html"))


def write_documents(documents: DataFrame, path: str) -> None:
    """Stores one HTML document per branch folder under ``path``, which must not exist yet."""
    (documents.select("html", "ac_branch")
     .write.mode("errorifexists").partitionBy("ac_branch").text(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(ac_branch, html)`` for every stored document."""
    stored = spark.read.schema("html string, ac_branch string").text(path, wholetext=True)
    return stored.select(_branch(), _strip_newline(F.col("html")).alias("html"))


def write_outbox(messages: DataFrame, path: str) -> None:
    """Writes the outbox table to ``path``, which must not exist yet."""
    messages.write.mode("errorifexists").parquet(path)


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Records that the run in ``folder`` has written all its stores."""
    spark.range(1).select(F.current_timestamp().alias("finished_at")).write.mode("errorifexists").parquet(f"{folder}/finished")


def attempts(spark: SparkSession, store: str | None = None) -> DataFrame:
    """Every attempt that stored something, with what it stored.

    Columns: as_of, attempt (from 1 by start, for each as_of), finished, is_current, n_sections,
    n_documents, n_messages and folder.  Sections and documents are one file each; only file
    names are read for them.  An attempt without the record of ``mark_finished`` was stopped, and
    the newest finished one of its day is the current one.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store or run_store(spark)).select(
        F.regexp_extract("path", r"^(.*/run-\d{8}T\d{6}/attempt-[^/]+)/", 1).alias("folder"),
        F.regexp_extract("path", r"/attempt-[^/]+/(\w+)/", 1).alias("kind")).where("folder <> ''")
    of = lambda kind: F.count_if(F.col("kind") == kind)
    found = files.groupBy("folder").agg(of("sections").alias("n_sections"), of("documents").alias("n_documents"),
                                        (of("finished") > 0).alias("finished"), of("outbox").alias("outbox_files"))
    # One row for each attempt at a day, so both the list and the window stay small.
    outboxes = [r.folder for r in found.where("outbox_files > 0").select("folder").collect()]
    if outboxes:
        sent = spark.read.option("recursiveFileLookup", "true").parquet(*(f"{folder}/outbox" for folder in outboxes))
        messages = sent.groupBy(F.regexp_extract(F.col("_metadata.file_path"), r"/(attempt-[^/]+)/", 1).alias("name")).agg(
            F.count(F.lit(1)).alias("n_messages"))
    else:
        messages = spark.createDataFrame([], "name string, n_messages bigint")
    name = F.regexp_extract("folder", r"/(attempt-[^/]+)$", 1)
    as_of = F.to_timestamp_ntz(F.regexp_extract("folder", r"/run-(\d{8}T\d{6})/", 1), F.lit("yyyyMMdd'T'HHmmss"))
    day = Window.partitionBy("as_of")
    return found.withColumns({"name": name, "as_of": as_of}).join(messages, "name", "left").select(
        "as_of", F.row_number().over(day.orderBy("name")).alias("attempt"), "finished",
        F.coalesce(F.col("name") == F.max(F.when(F.col("finished"), F.col("name"))).over(day), F.lit(False)).alias("is_current"),
        "n_sections", "n_documents", F.coalesce("n_messages", F.lit(0)).alias("n_messages"), "folder")


def has_finished(spark: SparkSession, as_of: datetime, store: str | None = None) -> bool:
    """Whether the day dated ``as_of`` has a finished run."""
    try:
        return bool(current_run(spark, as_of, store))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def current_run(spark: SparkSession, as_of: datetime, store: str | None = None) -> str:
    """The folder of the newest attempt dated ``as_of`` that finished.

    An attempt without the record of ``mark_finished`` was stopped and doesn't count.
    """
    marks = spark.read.schema("finished_at timestamp").parquet(f"{day_folder(spark, as_of, store)}/attempt-*/finished")
    newest = marks.agg(F.max("_metadata.file_path").alias("path")).first()["path"]
    return newest.rsplit("/finished/", 1)[0]
