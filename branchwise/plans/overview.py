"""Overviews drawn from several reports: whom a branch should call, and how branches compare."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.functions.codes import branch_code
from branchwise.functions.numbers import percent
from branchwise.operators.joins import lookup_matching, materialized
from branchwise.plans import accounts, deals, ledger, loans, marts

# Report, its customer, item and date columns, and the name of the count.
REASONS = (
    (deals.fixed_deposits_maturing, "custno", "mmid", "mat_date", "deposits"),
    (loans.loans_expiring, "customer", "contract", "limit_expirty", "loans"),
    (deals.letters_of_credit_expired, "cust_no", "id", "lc_expiry_date", "credits"),
    (deals.acceptances_maturing, "cust_no", "id", "expiry_date", "acceptances"),
    (deals.guarantees_expired, "cust_no", "id", "expiry_date", "guarantees"),
    (accounts.overdrawn_accounts, "customer", "account", None, "overdrawn"),
)


def customer_followups(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Customers with a deposit, loan, credit, acceptance, guarantee or account that needs a call.

    An item counts once, however often it is reported.  Rows of each report first become one per
    item, so a customer with very many items is counted in parts.  Rows without a customer number
    share one line of their branch.
    """
    def items(report, customer, item, date, reason):
        when = F.col(date) if date else F.lit(None).cast("timestamp_ntz")
        return report(tables, as_of).groupBy("ac_branch", F.col(customer).alias("customer"), F.col(item).alias("item")).agg(
            F.min(when).alias("first_date")).withColumn("reason", F.lit(reason))

    due = reduce(DataFrame.unionByName, [items(*reason) for reason in REASONS])
    # An item without an id doesn't count, but its customer is named.
    counts = [F.count_if((F.col("reason") == reason) & F.col("item").isNotNull()).alias(reason) for *_, reason in REASONS]
    calls = materialized(due.groupBy("ac_branch", "customer").agg(*counts, F.min("first_date").alias("first_date")))
    known = lookup_matching(calls, tables["customer_live"], "customer", "customer").select(F.col("customer").alias("_customer"), "name", "mobile")
    return calls.join(known, F.col("customer") == F.col("_customer"), "left").select(
        "ac_branch", "customer", "name", "mobile", *(reason for *_, reason in REASONS), "first_date")


def branch_scorecard(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """One row per branch of the directory: budget attainment, open risks and its rank in the region.

    Branches with equal attainment share a rank, and those without a region are ranked together.
    """
    def attained(report: DataFrame, actual: str, target: str, name: str) -> DataFrame:
        both = report.where(F.col(actual).isNotNull() & F.col(target).isNotNull())
        return both.groupBy("ac_branch").agg(percent(F.sum(actual), F.sum(target)).alias(name))

    def counted(report: DataFrame, name: str, *more) -> DataFrame:
        return report.groupBy("ac_branch").agg(F.count(F.lit(1)).alias(name), *more)

    parts = [
        attained(marts.deposit_budget_variance(tables), "yesterday_total", "budgeted_till_month", "deposit_pct"),
        attained(marts.loan_budget_variance(tables), "yesterday_outs", "budgeted_os_till_month", "loan_pct"),
        counted(accounts.overdrawn_accounts(tables), "overdrawn_noof", F.sum("current_bal").alias("overdrawn_total")),
        counted(deals.letters_of_credit_expired(tables, as_of), "expired_credits"),
        counted(deals.guarantees_expired(tables, as_of), "expired_guarantees"),
        ledger.gl_difference(tables, as_of),
    ]
    rows = tables["branch_directory"].select(F.col("mnemonic").alias("branch"), "region", branch_code("mnemonic").alias("ac_branch"))
    for part in parts:  # each has one row for a branch at most
        rows = rows.join(part, "ac_branch", "left")
    in_region = Window.partitionBy("region").orderBy(F.desc_nulls_last("deposit_pct"))
    or_zero = lambda name, kind="bigint": F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return rows.select(
        F.col("branch").alias("ac_branch"), "region", "deposit_pct", "loan_pct",
        F.when(F.col("deposit_pct").isNotNull(), F.rank().over(in_region)).cast("bigint").alias("deposit_rank"),
        or_zero("overdrawn_noof"), or_zero("overdrawn_total", "decimal(28,2)"), or_zero("expired_credits"), or_zero("expired_guarantees"), "gl_difference")
