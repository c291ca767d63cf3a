"""Entry points: each job takes a session and the folder holding the source tables.

``job(spark, path, as_of=None)`` reads the tables it needs from ``{path}/{table}.parquet``
with their declared schemas and returns the job's DataFrame, still lazy.  ``as_of``
fixes the run clock; without it the run is dated the morning after the latest
account snapshot (see ``branchwise.functions.clock``).

In place of the folder a job takes ready-made ``Tables``, from a database or a catalog.
Reports with a limit take it as a keyword: ``at_least`` for the large movements and
clearing debits, ``days`` for the maturing deposits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.clock import at, parse_as_of, resolve_as_of
from branchwise.operators import burst, delivery, display
from branchwise.operators.joins import materialized
from branchwise.operators.render import build_reports
from branchwise.operators.render import report_sections as _report_sections
from branchwise.operators.trends import trend_series as _trend_series
from branchwise.plans import daily_run, loan_analysis, overview, positions
from branchwise.plans import loan_history as loan_terms
from branchwise.plans.catalog import BY_KEY, REPORTS, TRENDS
from branchwise.plans.settings import LARGE_BRANCHES, RunSettings
from branchwise.sources import stores
from branchwise.sources.intake import TransferStore
from branchwise.sources.tables import Tables, open_tables
from branchwise.sources.tables import load_sources as _load_sources

Job = Callable[..., DataFrame]


def run_context(spark: SparkSession, path: str | Tables,
                as_of: str | datetime | None = None) -> tuple[Tables, datetime]:
    tables = open_tables(spark, path)
    return tables, resolve_as_of(spark, tables["account_live"], as_of)


def _report_job(key: str) -> Job:
    spec = BY_KEY[key]

    def job(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None, **limits: int) -> DataFrame:
        tables = open_tables(spark, path)
        when = resolve_as_of(spark, tables["account_live"], as_of) if spec.dated else None
        report = spec.build(tables, when, **limits)
        # A range sort, so a branch with many rows is sorted by several tasks.
        return report.orderBy(*burst.row_order(report.columns, (burst.BRANCH, *spec.order_by))) if spec.order_by else report

    job.__name__ = key
    job.__qualname__ = key
    job.__doc__ = spec.build.__doc__
    return job


deposit_budget_variance = _report_job("deposit_budget_variance")
loan_budget_variance = _report_job("loan_budget_variance")
ratio_vs_budget = _report_job("ratio_vs_budget")
account_campaign_progress = _report_job("account_campaign_progress")
net_interest_income = _report_job("net_interest_income")
overdraft_utilization = _report_job("overdraft_utilization")
loans_settled = _report_job("loans_settled")
loans_disbursed = _report_job("loans_disbursed")
income_vs_budget = _report_job("income_vs_budget")
expenses_vs_budget = _report_job("expenses_vs_budget")
activity_vs_budget = _report_job("activity_vs_budget")
cash_position = _report_job("cash_position")
large_debit_movements = _report_job("large_debit_movements")
large_credit_movements = _report_job("large_credit_movements")
unmapped_gl_balances = _report_job("unmapped_gl_balances")
teller_transactions = _report_job("teller_transactions")
fund_transfers_by_type = _report_job("fund_transfers_by_type")
large_inward_clearing = _report_job("large_inward_clearing")
channel_enrollments = _report_job("channel_enrollments")
remittance_transactions = _report_job("remittance_transactions")
accounts_opened = _report_job("accounts_opened")
fixed_deposits_opened = _report_job("fixed_deposits_opened")
fixed_deposits_maturing = _report_job("fixed_deposits_maturing")
account_kyc_status = _report_job("account_kyc_status")
accounts_closed = _report_job("accounts_closed")
atm_transactions = _report_job("atm_transactions")
loans_expiring = _report_job("loans_expiring")
letters_of_credit_expired = _report_job("letters_of_credit_expired")
acceptances_maturing = _report_job("acceptances_maturing")
guarantees_expired = _report_job("guarantees_expired")
loans_closed = _report_job("loans_closed")
deposit_product_movement = _report_job("deposit_product_movement")
gl_difference = _report_job("gl_difference")
atm_cash_status = _report_job("atm_cash_status")
overdrawn_accounts = _report_job("overdrawn_accounts")
pl_transactions = _report_job("pl_transactions")
deposit_trend = _report_job("deposit_trend")
loan_trend = _report_job("loan_trend")


def load_sources(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Reads and checks all twelve source tables; one row per table with its row count."""
    return _load_sources(open_tables(spark, path))


def minimum_deposit_slice(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The deposit variance with NULL figures filled, rows numbered per branch by group,
    and a total row per branch."""
    tables = open_tables(spark, path)
    return burst.deposit_slice(BY_KEY["deposit_budget_variance"].build(tables, None))


def trend_series(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Both balance trends as ordered points per branch, in millions, with chart labels."""
    tables, when = run_context(spark, path, as_of)
    return _trend_series(BY_KEY["deposit_trend"].build(tables, when),
                         BY_KEY["loan_trend"].build(tables, when))


def trend_attachments(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Per recipient row, both balance trends of its branch as ordered, labelled points."""
    tables, when = run_context(spark, path, as_of)
    recipients = delivery.recipient_directory(tables["manager_directory"])
    series = _trend_series(BY_KEY["deposit_trend"].build(tables, when),
                           BY_KEY["loan_trend"].build(tables, when))
    return delivery.trend_attachments(recipients, series)


def report_row_counts(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Control summary: detail rows per report (and trend) and branch in the run."""
    tables, when = run_context(spark, path, as_of)
    reports = build_reports(tables, when)
    return burst.report_row_counts([(spec.key, reports[spec.key]) for spec in REPORTS + TRENDS])


def report_totals(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """For every report with a total row, the per-branch total of each numeric column."""
    tables, when = run_context(spark, path, as_of)
    reports = build_reports(tables, when)
    return burst.report_column_totals([(spec.key, reports[spec.key])
                                       for spec in REPORTS if spec.totals])


def cell_display(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Every budget mart figure as a report cell shows it."""
    return display.cell_display(open_tables(spark, path)["budget_marts"])


def recipient_directory(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The manager list cleaned into one recipient row per usable entry."""
    return delivery.recipient_directory(open_tables(spark, path)["manager_directory"])


def recipient_addresses(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Each recipient's clean address list and mail header line."""
    return delivery.recipient_addresses(recipient_directory(spark, path))


def branch_greetings(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """One greeting per recipient row, numbered per branch."""
    return delivery.branch_greetings(recipient_directory(spark, path))


def branch_keys(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The branches in any report or trend of the run, with directory and manager flags."""
    tables, when = run_context(spark, path, as_of)
    counts = report_row_counts(spark, path, when)
    recipients = delivery.recipient_directory(tables["manager_directory"])
    return display.branch_keys(counts, tables["branch_directory"], recipients)


def report_sections(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Every report and both trends rendered as one titled, numbered HTML table per branch."""
    tables, when = run_context(spark, path, as_of)
    return daily_run.all_sections(tables, when)


def section_sizes(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Per branch and section: rows shown and HTML size in bytes.

    Each section, and each branch document, is a single value, so these sizes are what
    one task must hold when a branch's pack is assembled; this is the run's own gauge
    of its largest values.
    """
    sections = report_sections(spark, path, as_of)
    return sections.selectExpr(
        "ac_branch", "ordinal", "n_rows", "CAST(octet_length(html) AS BIGINT) AS html_bytes")


def branch_documents(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """One assembled document per branch: greetings, then every section in order."""
    tables, when = run_context(spark, path, as_of)
    return daily_run.documents_from(daily_run.all_sections(tables, when), tables)


def configured_daily_run(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None,
                         settings: RunSettings = LARGE_BRANCHES) -> DataFrame:
    """Branch documents under the user's own limits, texts and added reports, with the rows of the reports these touch."""
    tables, when = run_context(spark, path, as_of)
    sections = materialized(daily_run.all_sections(tables, when, settings))
    return daily_run.with_row_counts(daily_run.documents_from(sections, tables, settings), sections, settings)


def delivery_manifest(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Every recipient row with whether its branch has a document, and its section count.

    A branch has a document exactly when it has a section, so the section counts come
    from the reports' row counts, without rendering the documents.
    """
    tables, when = run_context(spark, path, as_of)
    recipients = delivery.recipient_directory(tables["manager_directory"])
    return delivery.delivery_manifest(recipients, daily_run.section_counts(tables, when))


def section_store_roundtrip(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Writes the run's sections to a new section store of this run and reads them back."""
    tables, when = run_context(spark, path, as_of)
    return daily_run.store_sections(spark, tables, when, stores.run_folder(spark, when))


def document_store_roundtrip(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Writes one document per branch to a new document store of this run and reads them back."""
    tables, when = run_context(spark, path, as_of)
    sections = daily_run.all_sections(tables, when)
    return daily_run.store_documents(spark, sections, tables, stores.run_folder(spark, when))


def daily_branch_outbox(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The whole daily run, written to its stores; returns the outbox as written."""
    tables, when = run_context(spark, path, as_of)
    return daily_run.run_daily(spark, tables, when)


def current_outbox(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The outbox of the newest finished run of the day; unfinished runs are passed over."""
    _, when = run_context(spark, path, as_of)
    return stores.read_outbox(spark, f"{stores.current_run(spark, when)}/outbox")


def transfer_intake(spark: SparkSession, path: str | Tables, store: str, name: str) -> DataFrame:
    """Takes the folder's transfers into the store in ``store`` as the load ``name``.

    Returns every transfer that the store has seen, with its deliveries and status.  Loading the
    same name again changes nothing.
    """
    transfers = TransferStore(spark, store)
    transfers.load(name, open_tables(spark, path)["fund_transfers"])
    return transfers.deliveries()


def run_register(spark: SparkSession, path: str | Tables, days: Iterable[str | datetime] = (), store: str | None = None) -> DataFrame:
    """Runs those of ``days`` that lack a finished run, and lists every attempt in the store."""
    daily_run.catch_up(spark, open_tables(spark, path), [parse_as_of(day) for day in days], store)
    return stores.attempts(spark, store).drop("folder")


def loan_budget_refresh(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The loan budget mart built from the snapshots, written as a table and read back.

    ``loan_analysis.with_loan_mart`` puts it in the place of the delivered loan lines.
    """
    tables, when = run_context(spark, path, as_of)
    return materialized(loan_analysis.loan_budget_refresh(tables, when))


def loan_trend_drivers(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """What changed in each branch's loan trend from one date to the next."""
    return loan_analysis.loan_trend_drivers(*run_context(spark, path, as_of))


def loan_history(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """What terms each loan had from when to when, written as a table.

    The snapshots up to the day before yesterday are loaded first, and yesterday's extend the history.
    """
    tables, when = run_context(spark, path, as_of)
    yesterday = at(datetime(when.year, when.month, when.day) - timedelta(days=1))
    snapshots = tables["loan_snapshots"]
    history = materialized(loan_terms.loan_history(snapshots.where(F.col("bank_date") < yesterday)))
    return materialized(loan_terms.loan_history(snapshots.where(F.col("bank_date") >= yesterday), history))


def interbranch_positions(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """What the account holders of each pair of branches paid each other per day."""
    return positions.interbranch_positions(open_tables(spark, path))


def movement_sources(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """The transfers behind every large account movement."""
    return positions.movement_sources(open_tables(spark, path))


def customer_followups(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Customers each branch should contact today, with every reason."""
    return overview.customer_followups(*run_context(spark, path, as_of))


def branch_scorecard(spark: SparkSession, path: str | Tables, as_of: str | datetime | None = None) -> DataFrame:
    """One row per branch with budget attainment, open risks and its rank within the region."""
    return overview.branch_scorecard(*run_context(spark, path, as_of))
