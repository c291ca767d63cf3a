"""Reports on the transfer feed ``fund_transfers`` and the customer file.

``fund_transfers`` is the largest table: every fund transfer, teller, ATM, remittance
and clearing entry, with ``channel`` telling them apart.  Rows delivered twice count
twice, as stored.  The branch is ``tbranch`` trimmed and upper-cased.

Every aggregate here groups by branch first, and Spark combines partial aggregates on
the map side, so a branch holding a large share of the transfers sends one partial row
per task and key through the shuffle, not its raw rows.  The small lookups (transfer
types, remittance partners, ATM terminals) are joined by Spark's size-checked
broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.clock import day_at_least, recent
from branchwise.functions.codes import branch_code, code_in
from branchwise.operators.joins import lookup_matching, materialized

INWARD_CLEARING = "ACCL"
LARGE_CLEARING = 1000000


def transfers(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["fund_transfers"].withColumn("ac_branch", branch_code("tbranch"))


def teller_transactions(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent teller transaction counts and amounts per teller and booking date."""
    t = transfers(tables).where(code_in("channel", "TELLER") & recent("bank_date", as_of))
    agg = t.groupBy("ac_branch", "tellid", "bank_date").agg(
        F.count(F.lit(1)).alias("noof"),
        F.sum("damount_amt").alias("total_txn_amount"),
    )
    return agg.select(
        "ac_branch",
        F.col("tellid").alias("grp"),
        F.col("tellid").alias("teller_id"),
        "noof",
        "total_txn_amount",
        "bank_date",
    )


def fund_transfers_by_type(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent fund transfers per transfer type with counts and debited amounts.

    Transfers of a type missing from the type list are dropped by the inner join.
    """
    t = transfers(tables).where(code_in("channel", "FT", "CLEARING") & recent("bank_date", as_of))
    t = t.withColumn("ft_txn_type", branch_code("ft_txn_type"))
    types = tables["transfer_types"].select(branch_code("txn_id").alias("_type"), "txn_desc")
    joined = t.join(types, t["ft_txn_type"] == types["_type"], "inner")
    agg = joined.groupBy("ac_branch", "ft_txn_type", "txn_desc", "bank_date").agg(
        F.count(F.lit(1)).alias("noof"),
        F.sum("debited_amt").alias("txn_amount"),
    )
    return agg.select(
        "ac_branch",
        "ft_txn_type",
        F.col("txn_desc").alias("transaction_type"),
        "noof",
        "txn_amount",
        "bank_date",
    )


def large_inward_clearing(tables: Mapping[str, DataFrame], as_of: datetime,
                          at_least: int = LARGE_CLEARING) -> DataFrame:
    """Recent inward clearing debits of at least one million, under the debited account's
    branch, with the account holder's mobile number where the customer is known.

    The clearing rows are usually few next to the account and customer files.  They are
    stored once, so Spark sees their size and needs to shuffle neither large file for them.
    """
    t = materialized(tables["fund_transfers"].where(
        code_in("ft_txn_type", INWARD_CLEARING)
        & recent("bank_date", as_of)
        & (F.col("damount_amt") >= at_least)
    ).select("clr_bank_code", "ft_dr_acc_no", "dr_cust_name", "damount_amt",
             "dvalue_date", "ftid", "bank_date"))
    acc = tables["account_live"].select(
        F.col("account"), branch_code("ac_branch").alias("ac_branch"), F.col("customer")
    )
    with_acc = materialized(t.join(acc, t["ft_dr_acc_no"] == acc["account"], "inner"))
    cust = lookup_matching(
        with_acc, tables["customer_live"].select(F.col("customer").alias("_cust"), "mobile"), "customer", "_cust")
    joined = with_acc.join(cust, with_acc["customer"] == cust["_cust"], "left")
    return joined.select(
        "ac_branch",
        F.col("clr_bank_code").alias("clearing_bank"),
        F.col("ft_dr_acc_no").alias("debit_account"),
        "dr_cust_name",
        F.col("damount_amt").alias("debit_amount"),
        "dvalue_date",
        F.col("ftid").alias("txn_id"),
        "mobile",
        "bank_date",
    )


def channel_enrollments(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Active mobile-channel enrolments made in the recent days, per enrolment branch code
    and status.

    The count is by the full enrolment code (branch plus a digit), shown under its
    first three characters, so one branch can get several rows.  The enrolment date
    counts by its day: a late enrolment on the day before the window is out.
    """
    c = tables["customer_live"].where(
        code_in("channel_active", "Y") & day_at_least("channel_created", as_of - timedelta(days=2))
    )
    agg = c.groupBy(
        branch_code("channel_branch_code").alias("branch_code"),
        F.col("channel_status").alias("status"),
        F.col("channel_active").alias("active"),
    ).agg(F.count(F.lit(1)).alias("noof"))
    return agg.select(
        F.left(F.col("branch_code"), F.lit(3)).alias("ac_branch"),
        "branch_code",
        "status",
        "active",
        "noof",
    )


def remittance_transactions(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent remittance debits, credits and counts per remittance partner.

    The booking day counts, not its time; rows on accounts missing from the partner
    list are dropped by the inner join.
    """
    t = transfers(tables).where(
        code_in("channel", "REMIT") & day_at_least("bank_date", as_of - timedelta(days=2))
    )
    partners = tables["remit_accounts"].select(
        branch_code("account_number").alias("_account"), "remittance_account_name"
    )
    joined = t.join(partners, branch_code(t["remit_account"]) == partners["_account"], "inner")
    agg = joined.groupBy("ac_branch", "remittance_account_name").agg(
        F.sum("debited_amt").alias("dr_amount"),
        F.sum("credited_amt").alias("cr_amount"),
        F.count(F.lit(1)).alias("noof"),
    )
    return agg.select(
        "ac_branch",
        F.col("remittance_account_name").alias("grp"),
        "dr_amount",
        "cr_amount",
        "noof",
    )


def atm_transactions(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent ATM withdrawal counts and amounts per branch and ATM.

    Terminal numbers repeat across branches, so the terminal is matched on its number
    and the branch together.
    """
    t = transfers(tables).where(code_in("channel", "ATM") & recent("dvalue_date", as_of))
    atms = tables["atm_terminals"].select(
        branch_code("atm_terminal_id").alias("_terminal"),
        branch_code("branch_short_code").alias("_branch"),
        "atm_name",
    )
    joined = t.join(
        atms,
        (branch_code(t["ft_termid"]) == atms["_terminal"]) & (t["ac_branch"] == atms["_branch"]),
        "inner",
    )
    agg = joined.groupBy("ac_branch", "atm_name").agg(
        F.sum("noof").alias("noof_txn"),
        F.sum("damount_amt").alias("total_amount"),
    )
    return agg.select(
        "ac_branch",
        F.col("ac_branch").alias("grp"),
        "atm_name",
        "noof_txn",
        "total_amount",
    )


def pl_transactions(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Counts and amounts of every transfer per booking date, narrative and channel."""
    t = transfers(tables)
    agg = t.groupBy("ac_branch", "bank_date", "narrative", "channel").agg(
        F.sum("damount_amt").alias("amount"),
        F.count(F.lit(1)).alias("noof_txn"),
    )
    return agg.select(
        "ac_branch",
        "bank_date",
        F.col("narrative").alias("txn_type"),
        "amount",
        "noof_txn",
        F.col("channel").alias("txn_mode"),
    )


