"""The loan budget mart built from the snapshots, and what moved a branch's loan trend."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.functions.clock import at, recent
from branchwise.functions.codes import branch_code, code_in
from branchwise.operators.joins import materialized
from branchwise.plans.loans import TREND_DAYS, branch_segment, loans
from branchwise.sources.schemas import SOURCE_SCHEMAS

LOAN_MART = "LOAN"


def _standing(moment: datetime) -> Column:
    """A contract's latest snapshot before ``moment``; snapshots of one date go by their figures."""
    snapshot = F.struct("bank_date", "limit_amt", "outstanding_amt", branch_code("tbranch").alias("ac_branch"),
                        branch_code("segment").alias("segment"), code_in("remarks", "closed").alias("closed"))
    return F.max(F.when(F.col("bank_date") < at(moment), snapshot))


def loan_budget_refresh(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Loans standing at the start of the day and a day earlier, per branch and segment, with budgets.

    A contract stands with its latest snapshot before the moment, unless that one closed it.  Both
    moments come from one pass over the snapshots, and contracts and budget lines meet in one
    aggregate, so a segment with only one of the two still has its row.
    """
    today = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    contracts = tables["loan_snapshots"].where(F.col("bank_date") < at(today)).groupBy("contract").agg(
        F.array(_standing(today), _standing(today - timedelta(days=1))).alias("states"))
    states = contracts.select(F.posexplode("states").alias("days_ago", "s")).where("s is not null and not coalesce(s.closed, false)")
    now = F.col("days_ago") == 0
    standing = states.select(
        "s.ac_branch", "s.segment", F.when(now, F.col("s.limit_amt")).alias("limit_amt"), F.when(now, F.col("s.outstanding_amt")).alias("outstanding"),
        F.when(now, 1).alias("stands"), F.when(~now, F.col("s.outstanding_amt")).alias("before"))
    budgets = tables["budget_marts"].where(code_in("mart", LOAN_MART)).select(
        branch_code("branch").alias("ac_branch"), branch_code("grp").alias("segment"), "budget", "ashad_end_actual", "count_ashad")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return standing.unionByName(budgets, allowMissingColumns=True).groupBy("ac_branch", "segment").agg(
        total("limit_amt", "decimal(28,2)").alias("currlimit"),
        total("outstanding", "decimal(28,2)").alias("currout"),
        F.count("stands").alias("currnooff"),
        total("before", "decimal(28,2)").alias("prvout"),
        F.sum("budget").alias("monthly_budget"),
        F.sum("ashad_end_actual").alias("ashad_end_actual"),
        F.sum("count_ashad").alias("ashad_end_noof"))


def with_loan_mart(tables: Mapping[str, DataFrame], mart: DataFrame) -> DataFrame:
    """``budget_marts`` with its loan lines replaced by those of ``loan_budget_refresh``."""
    lines = mart.select(
        F.lit(LOAN_MART).alias("mart"), F.col("ac_branch").alias("branch"), F.col("segment").alias("grp"), F.col("currlimit").alias("limit_amt"),
        F.col("currout").alias("actual"), F.col("prvout").alias("previous"), F.col("monthly_budget").alias("budget"), "ashad_end_actual",
        F.col("currnooff").alias("count_now"), F.col("ashad_end_noof").alias("count_ashad"))
    declared = SOURCE_SCHEMAS["budget_marts"].fields
    typed = [(F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in declared]
    return tables["budget_marts"].where(~F.coalesce(code_in("mart", LOAN_MART), F.lit(False))).unionByName(lines.select(*typed))


def loan_trend_drivers(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Per branch and date of the loan trend, what changed since the branch's previous date.

    Each balance is set against the contract's balance on that previous date: every row counts
    for its own date and, as the earlier balance, for the branch's next one.  A missing balance is 0.
    """
    kept = loans(tables).where(recent("bank_date", as_of, TREND_DAYS) & branch_segment()).select(
        "ac_branch", "contract", "bank_date", F.coalesce("outstanding_amt", F.lit(0)).cast("decimal(18,2)").alias("balance"))
    by_date = Window.partitionBy("ac_branch").orderBy("bank_date")
    # A branch has at most one row for each day of the trend here.
    dates = materialized(kept.select("ac_branch", "bank_date").distinct().select(
        "ac_branch", "bank_date", F.lag("bank_date").over(by_date).alias("previous_date"), F.lead("bank_date").over(by_date).alias("next_date")))
    sides = kept.join(dates, ["ac_branch", "bank_date"]).select("ac_branch", "contract", F.inline(F.array(
        F.struct("bank_date", F.col("balance").alias("now"), F.lit(None).cast("decimal(18,2)").alias("before")),
        F.struct(F.col("next_date").alias("bank_date"), F.lit(None).cast("decimal(18,2)").alias("now"), F.col("balance").alias("before")))))
    steps = sides.where("bank_date is not null").groupBy("ac_branch", "contract", "bank_date").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    change = F.col("now") - F.col("before")
    new, gone = F.col("before").isNull(), F.col("now").isNull()
    moved = steps.groupBy("ac_branch", "bank_date").agg(
        total("before").alias("opening"),
        total(F.when(new, F.col("now"))).alias("appeared"), F.count_if(new).alias("n_appeared"),
        total(F.when(gone, F.col("before"))).alias("dropped"), F.count_if(gone).alias("n_dropped"),
        total(F.when(change > 0, change)).alias("raised"), total(F.when(change < 0, -change)).alias("lowered"),
        total("now").alias("closing"))
    later = dates.where("previous_date is not null").select("ac_branch", "bank_date", "previous_date")
    return moved.join(later, ["ac_branch", "bank_date"]).select(
        "ac_branch", "bank_date", "previous_date", "opening", "appeared", "n_appeared", "dropped", "n_dropped", "raised", "lowered", "closing")
