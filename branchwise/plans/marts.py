"""Reports read from the upstream budget marts.

``budget_marts`` holds one row per mart, branch and group with figures computed
upstream: deposits and loans against budget and the fiscal-year baseline (the
"Ashad end" actual), the monthly income, expense and ratio lines, net interest income,
digital activity and the account-opening campaign.  These reports only select, rename
and derive variances; they run as narrow projections over a small table.

Arithmetic keeps NULLs (a NULL figure gives a NULL variance); filling for display
happens later, when a report is rendered.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.codes import branch_code, label_in
from branchwise.functions.numbers import pct

# Mart line descriptions, compared ignoring case and trailing spaces.
RATIO_LINE = "Ratio"
INCOME_LINES = ("Transaction Income", "Fee, Commission & Other Income", "FOREX Income")
EXPENSE_LINES = ("Interest Expenses_Deposits", "Expenses")


def mart(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The rows of one mart, with the branch code normalised to ``ac_branch``."""
    return (
        tables["budget_marts"]
        .where(F.col("mart") == name)
        .withColumn("ac_branch", branch_code("branch"))
    )


def deposit_budget_variance(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Deposit totals and counts per branch and deposit group against the budget to date.

    The target is the budget plus the fiscal-year baseline; the variance is the actual
    minus the target, also shown as a percentage of the target.
    """
    m = mart(tables, "DEPOSIT")
    target = F.col("budget") + F.col("ashad_end_actual")
    variance = F.col("actual") - target
    return m.select(
        "ac_branch",
        "grp",
        F.col("actual").alias("yesterday_total"),
        F.col("count_now").alias("yesterday_noof"),
        (F.col("actual") - F.col("previous")).alias("daily_growth"),
        (F.col("count_now") - F.col("count_prev")).alias("daily_growth_noof"),
        (F.col("actual") - F.col("ashad_end_actual")).alias("growth_from_ashad"),
        (F.col("count_now") - F.col("count_ashad")).alias("growth_noof_frm_ashad"),
        variance.alias("budget_variance"),
        pct(variance, target).alias("variance_pct_change"),
        target.alias("budgeted_till_month"),
        "ashad_end_actual",
        F.col("count_ashad").alias("ashad_end_noof"),
    )


def loan_budget_variance(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Loan limits, outstanding and counts per branch and segment against the budget."""
    m = mart(tables, "LOAN")
    target = F.col("budget") + F.col("ashad_end_actual")
    variance = F.col("actual") - target
    return m.select(
        "ac_branch",
        "grp",
        F.col("limit_amt").alias("yesterday_limit"),
        F.col("actual").alias("yesterday_outs"),
        F.col("count_now").alias("yesterday_noof"),
        (F.col("actual") - F.col("previous")).alias("daily_growth"),
        (F.col("actual") - F.col("ashad_end_actual")).alias("growth_frm_ashad"),
        variance.alias("budget_variance"),
        pct(variance, target).alias("variance_pct_change"),
        target.alias("budgeted_os_till_month"),
        "ashad_end_actual",
        F.col("count_ashad").alias("ashad_end_noof"),
    )


def ratio_vs_budget(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Monthly ratio lines as percentages (the mart stores them as fractions)."""
    m = mart(tables, "MONTHLY").where(label_in("total_desc", RATIO_LINE))
    return m.select(
        "ac_branch",
        F.col("grp").alias("particulars"),
        as_percent("actual").alias("actual"),
        as_percent("variance").alias("variance"),
        as_percent("budget").alias("budget"),
        as_percent("ashad_end_actual").alias("ashad"),
    )


def as_percent(name: str):
    """A mart fraction times 100, exactly: decimal(18,6) times an int fits decimal(29,6)."""
    return (F.col(name) * 100).cast("decimal(29,6)")


def _monthly_lines(tables: Mapping[str, DataFrame], lines: tuple[str, ...]) -> DataFrame:
    m = mart(tables, "MONTHLY").where(label_in("total_desc", *lines))
    return m.select(
        "ac_branch",
        F.col("total_desc").alias("particulars"),
        "grp",
        "actual",
        "variance",
        "budget",
        F.col("ashad_end_actual").alias("ashad"),
    )


def income_vs_budget(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Monthly income lines: transaction, fee and commission, and foreign exchange income."""
    return _monthly_lines(tables, INCOME_LINES)


def expenses_vs_budget(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Monthly expense lines: deposit interest expense and operating expenses."""
    return _monthly_lines(tables, EXPENSE_LINES)


def net_interest_income(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Net interest income lines with ``sn``, their display order within the branch."""
    m = mart(tables, "NII")
    return m.select(
        "ac_branch",
        F.col("total_desc").alias("particulars"),
        "sn",
        "actual",
        "variance",
        "budget",
        F.col("ashad_end_actual").alias("ashad"),
    )


def account_campaign_progress(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Accounts opened in the current campaign per account type, against the target."""
    m = mart(tables, "CAMPAIGN")
    return m.select(
        "ac_branch",
        F.col("grp").alias("account_type"),
        F.col("count_now").alias("noof_acc_opened"),
        F.col("target").alias("acc_target"),
        F.col("points").alias("total_points"),
        "remaining_days",
    )


def activity_vs_budget(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Digital activity growth per activity type against the cumulative budget.

    The variance and the budget are shown as whole numbers, truncated toward zero.  A
    figure beyond the int range fails the run, since a blank would be reported as zero.
    """
    m = mart(tables, "ACTIVITY")
    return m.select(
        "ac_branch",
        "grp",
        "weekly_growth",
        "monthly_growth",
        (F.col("actual") - F.col("ashad_end_actual")).alias("growth_frm_ashad"),
        F.col("variance").cast("int").alias("budget_variance"),
        F.col("actual").alias("total_actual"),
        "ashad_end_actual",
        F.col("budget").cast("int").alias("monthly_cumulative_budget"),
    )
