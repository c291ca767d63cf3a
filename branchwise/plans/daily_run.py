"""The whole daily run: reports → sections → documents → outbox.

``run_daily`` checks every source schema, renders every report and both trends into
per-branch sections, stores them, assembles one document per branch from the stored
sections, stores the documents, and writes the outbox with one message per recipient
row.  Each stage reads the previous stage back from its store, which cuts the
lineage: a lost executor costs a recomputation of one stage, not of the whole run.

Each run writes into a new attempt folder under the day's folder (see
``sources.stores``), so rerunning the same day after an interruption never reads what
the stopped run left behind, and nothing earlier is deleted.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators import burst, delivery
from branchwise.operators.render import build_reports, report_sections
from branchwise.operators.trends import trend_series
from branchwise.plans.catalog import BY_KEY, REPORTS, TREND_ORDINAL, TRENDS
from branchwise.plans.settings import STANDARD, RunSettings
from branchwise.sources import stores
from branchwise.sources.schemas import SOURCE_SCHEMAS


def all_sections(tables: Mapping[str, DataFrame], as_of: datetime, settings: RunSettings = STANDARD) -> DataFrame:
    specs = settings.reports()
    reports = build_reports(tables, as_of, specs)
    series = trend_series(reports["deposit_trend"], reports["loan_trend"])
    return report_sections(reports, series, specs)


def section_counts(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """``(ac_branch, n_sections)``: how many sections each branch's document holds.

    A branch gets one section per report with rows for it, and one for the trends when
    either trend has a point for it.  Counting report rows gives that without rendering
    any HTML, and Spark prunes the reports down to their branch columns.
    """
    reports = build_reports(tables, as_of)
    named = ([(str(spec.ordinal), reports[spec.key]) for spec in REPORTS]
             + [(str(TREND_ORDINAL), reports[spec.key]) for spec in TRENDS])
    counts = burst.report_row_counts(named)
    return counts.groupBy("ac_branch").agg(F.countDistinct("report").alias("n_sections"))


def documents_from(sections: DataFrame, tables: Mapping[str, DataFrame], settings: RunSettings = STANDARD) -> DataFrame:
    recipients = delivery.recipient_directory(tables["manager_directory"])
    return delivery.branch_documents(sections, delivery.branch_greetings(recipients, settings.greeting), settings.header, settings.footer)


def with_row_counts(documents: DataFrame, sections: DataFrame, settings: RunSettings) -> DataFrame:
    """``documents`` with the rows shown of the large movements, the clearing debits and all added reports."""
    rows = lambda *ordinals: F.coalesce(F.sum(F.when(F.col("ordinal").isin(*ordinals), F.col("n_rows"))), F.lit(0))
    counts = sections.groupBy("ac_branch").agg(
        rows(BY_KEY["large_debit_movements"].ordinal).alias("debit_rows"), rows(BY_KEY["large_credit_movements"].ordinal).alias("credit_rows"),
        rows(BY_KEY["large_inward_clearing"].ordinal).alias("clearing_rows"),
        rows(*[spec.ordinal for spec in settings.reports()[len(REPORTS):]]).alias("added_rows"))
    return documents.join(counts, "ac_branch")


def store_sections(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime,
                   folder: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Writes the run's sections to ``folder/sections`` and returns them as stored."""
    path = f"{folder}/sections"
    stores.write_sections(all_sections(tables, as_of, settings), path)
    return stores.read_sections(spark, path)


def store_documents(spark: SparkSession, sections: DataFrame, tables: Mapping[str, DataFrame],
                    folder: str, settings: RunSettings = STANDARD) -> DataFrame:
    """Writes one document per branch to ``folder/documents`` and returns them as stored."""
    path = f"{folder}/documents"
    stores.write_documents(documents_from(sections, tables, settings), path)
    return stores.read_documents(spark, path)


def run_daily(spark: SparkSession, tables: Mapping[str, DataFrame], as_of: datetime,
              folder: str | None = None, settings: RunSettings = STANDARD) -> DataFrame:
    """Runs the whole day and returns the outbox as written.

    Columns: ``ac_branch, firstname, addresses, subject, html, n_sections``.
    """
    if hasattr(tables, "preload"):
        tables.preload()
    for name in SOURCE_SCHEMAS:
        tables[name]
    folder = folder or stores.run_folder(spark, as_of)
    sections = store_sections(spark, tables, as_of, folder, settings)
    documents = store_documents(spark, sections, tables, folder, settings)
    counts = sections.groupBy("ac_branch").agg(F.count(F.lit(1)).alias("n_sections"))
    recipients = delivery.recipient_directory(tables["manager_directory"])
    messages = delivery.outbox(recipients, documents.join(counts, "ac_branch", "inner"))
    path = f"{folder}/outbox"
    stores.write_outbox(messages, path)
    stores.mark_finished(spark, folder)
    return stores.read_outbox(spark, path)


def catch_up(spark: SparkSession, tables: Mapping[str, DataFrame], days: Iterable[datetime], store: str | None = None) -> None:
    """Runs every one of ``days`` that has no finished run in ``store`` yet, the earliest first."""
    for as_of in sorted(set(days)):
        if not stores.has_finished(spark, as_of, store):
            run_daily(spark, tables, as_of, stores.run_folder(spark, as_of, store))
