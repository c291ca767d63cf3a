"""Reports on the loan snapshots ``loan_snapshots``.

One row per loan contract and business date on which it was reported.  The branch
is ``tbranch`` trimmed and upper-cased.  ``remarks`` marks a contract ``NEW`` in its
first days and ``closed`` on the day it is settled; ``limit_ref_group`` 100 marks
overdrafts; segments whose name contains ``HO`` are head-office segments.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.clock import recent, shifted
from branchwise.functions.codes import branch_code, code_in, code_is_not, contains_ci
from branchwise.functions.numbers import pct

HEAD_OFFICE = "KTM"
CENTRAL_OPERATIONS = "BNK"
# Fragment that marks head-office segments; any case, so it also drops 'Home' and 'Wholesale'.
HEAD_OFFICE_SEGMENT = "HO"
OVERDRAFT_GROUP = "100"
TREND_DAYS = 15


def loans(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["loan_snapshots"].withColumn("ac_branch", branch_code("tbranch"))


def branch_segment(segment: str = "segment"):
    """Segment present and not a head-office segment."""
    return F.col(segment).isNotNull() & ~contains_ci(segment, HEAD_OFFICE_SEGMENT)


def overdraft_utilization(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Overdraft limits, outstanding and utilisation per branch.

    Every overdraft snapshot of the last two days is added, so a contract reported on
    two dates counts twice.  A zero total limit gives NULL percentages.
    """
    l = loans(tables).where(
        recent("bank_date", as_of)
        & (F.col("ac_branch") != CENTRAL_OPERATIONS)
        & code_in("limit_ref_group", OVERDRAFT_GROUP)
    )
    agg = l.groupBy("ac_branch").agg(
        F.sum("limit_amt").alias("total_limit"),
        F.sum("outstanding_amt").alias("outstanding"),
    )
    unused = F.col("total_limit") - F.col("outstanding")
    return agg.select(
        "ac_branch",
        "total_limit",
        "outstanding",
        unused.alias("unutilise"),
        pct(F.col("outstanding"), F.col("total_limit")).alias("utilise_percent"),
        pct(unused, F.col("total_limit")).alias("unutilise_percent"),
    )


def _loan_events(tables: Mapping[str, DataFrame], as_of: datetime, remark: str) -> DataFrame:
    l = loans(tables).where(
        recent("bank_date", as_of) & code_in("remarks", remark) & branch_segment()
    )
    return l.select(
        "ac_branch",
        F.col("ac_branch").alias("grp"),
        "contract",
        F.col("name").alias("cust_name"),
        "segment",
        "cpgtype",
        "open_date",
        "bank_date",
        F.col("outstanding_amt").alias("total"),
        "remarks",
    )


def loans_settled(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Contracts reported as closed in the last two days, outside head-office segments."""
    return _loan_events(tables, as_of, "closed")


def loans_disbursed(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Contracts reported as new in the last two days, outside head-office segments."""
    return _loan_events(tables, as_of, "NEW")


def loans_expiring(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Limits expiring from tomorrow to a week ahead, except head-office officers' loans."""
    l = loans(tables).where(
        recent("bank_date", as_of)
        & F.col("limit_exp").between(shifted(as_of, 1), shifted(as_of, 7))
        & code_is_not("acc_officer_branch", HEAD_OFFICE)
    )
    return l.select(
        "ac_branch",
        "contract",
        "bank_date",
        "customer",
        "name",
        "open_date",
        "category",
        "limit_amt",
        "outstanding_amt",
        F.col("limit_exp").alias("limit_expirty"),
    )


def loans_closed(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Loans closed in the last two days, outside the head office."""
    l = loans(tables).where(
        recent("closed_date", as_of) & (F.col("ac_branch") != HEAD_OFFICE)
    )
    return l.select(
        "ac_branch",
        F.col("segment").alias("segment_desc"),
        "contract",
        "bank_date",
        "name",
        "rate",
        "category",
        "open_date",
        F.col("outstanding_amt").alias("total_outstanding"),
        "closed_date",
    )


def loan_trend(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Daily total outstanding per branch over the last fifteen days, outside head-office
    segments.  Dates without snapshots are not filled."""
    l = loans(tables).where(recent("bank_date", as_of, TREND_DAYS) & branch_segment())
    return l.groupBy("ac_branch", "bank_date").agg(F.sum("outstanding_amt").alias("balance"))
