"""Reports on the account snapshot ``account_live``.

One row per account with today's balance and yesterday's, its category, KYC and
activity flags, and the closing details of closed accounts.  The branch is
``ac_branch`` trimmed and upper-cased.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.clock import recent
from branchwise.functions.codes import branch_code, code_in, starts_ci

# A day-on-day balance change at or beyond this size is a large movement.
LARGE_MOVEMENT = 1000000
# Category of the ATM cash accounts, and the name prefix of the system's record accounts.
ATM_CASH_CATEGORY = "10103"
SYSTEM_RECORD_PREFIX = "RECORD.AUTOMATICA"


def accounts(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["account_live"].withColumn("ac_branch", branch_code("ac_branch"))


def account_kyc_status(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Open accounts per branch and account group: active, inactive, KYC updated or not."""
    a = accounts(tables).where(F.col("closed_date").isNull())
    kyc = F.count_if(code_in("kyc_updated", "Y"))
    return a.groupBy("ac_branch", F.col("categ_name").alias("grp")).agg(
        F.count_if(code_in("inactive", "N")).alias("active_account"),
        F.count_if(code_in("inactive", "Y")).alias("inactive_account"),
        (F.count(F.lit(1)) - kyc).alias("kyc_not_updated"),
        kyc.alias("kyc_updated"),
    )


def _movements(tables: Mapping[str, DataFrame], debit: bool, at_least: int) -> DataFrame:
    diff = F.col("amount") - F.col("prev_amount")
    moved = diff <= -at_least if debit else diff >= at_least
    return accounts(tables).where(moved).select(
        "ac_branch",
        "account",
        "name",
        "categ_name",
        F.col("amount").alias("balance"),
        diff.alias("dr_cr_movement"),
        "bank_date",
    )


def large_debit_movements(tables: Mapping[str, DataFrame], as_of: datetime | None = None,
                          at_least: int = LARGE_MOVEMENT) -> DataFrame:
    """Accounts whose balance fell by at least one million since the previous day.

    Shown largest debit first (ascending movement).
    """
    return _movements(tables, True, at_least)


def large_credit_movements(tables: Mapping[str, DataFrame], as_of: datetime | None = None,
                           at_least: int = LARGE_MOVEMENT) -> DataFrame:
    """Accounts whose balance rose by at least one million since the previous day.

    Shown in ascending movement, so the smallest qualifying credit comes first.
    """
    return _movements(tables, False, at_least)


def accounts_opened(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Accounts opened in the last two days, counted and summed per category and snapshot."""
    a = accounts(tables).where(recent("open_date", as_of))
    return a.groupBy("ac_branch", F.col("categ_name").alias("grp"), "bank_date").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("noof"),
    ).select("ac_branch", "grp", "amount", "noof", "bank_date")


def accounts_closed(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Accounts closed in the last two days, with the settlement account and reason."""
    a = accounts(tables).where(recent("closed_date", as_of))
    return a.select(
        "ac_branch",
        F.col("account").alias("closed_account"),
        F.col("amount").alias("total_amount"),
        "settlement_account",
        "closed_reason",
        F.col("closed_date").alias("bank_date"),
    )


def atm_cash_status(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Balances of ATM cash accounts, leaving out the system's record accounts."""
    a = accounts(tables).where(
        code_in("category", ATM_CASH_CATEGORY)
        & F.col("amount").isNotNull()
        & ~starts_ci("name", SYSTEM_RECORD_PREFIX)
    )
    return a.select(
        "ac_branch",
        "account",
        F.col("name").alias("account_name"),
        F.col("amount").alias("outstanding_balance"),
    )


def overdrawn_accounts(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Accounts with a negative balance, with yesterday's balance beside today's."""
    a = accounts(tables).where(F.col("amount") < 0)
    return a.select(
        "ac_branch",
        "account",
        "customer",
        "name",
        F.col("categ_name").alias("acc_type"),
        F.col("amount").alias("current_bal"),
        F.col("prev_amount").alias("previous_bal"),
    )
