"""Who moved money: positions between branches, and the transfers behind large movements."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.codes import branch_code
from branchwise.operators.joins import materialized
from branchwise.plans.accounts import large_credit_movements, large_debit_movements

UNKNOWN_SHARDS = 64


def _with_branch(rows: DataFrame, accounts: DataFrame, account: str, branch: str, other: str) -> DataFrame:
    """``rows`` with the branch that holds ``account``; NULL if no branch does.

    Rows without an account number would all go to one task of the join, so a second key, which
    only they have above 0, spreads them by the account at the other end.
    """
    shard = F.when(F.col(account).isNull(), 1 + F.pmod(F.hash(other), F.lit(UNKNOWN_SHARDS))).otherwise(0)
    held = accounts.select(F.col("account").alias("_account"), F.col("ac_branch").alias(branch), F.lit(0).alias("_none"))
    return rows.withColumn("_shard", shard).join(
        held, (F.col(account) == F.col("_account")) & (F.col("_shard") == F.col("_none")), "left").drop("_account", "_none", "_shard")


def interbranch_positions(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Per day and pair of branches, what account holders of one paid to and received from the other.

    Transfers are summed by day and pair of accounts before any look-up, so a busy account adds
    one row for each of its partners.  An account that no branch holds has no counterparty branch.
    """
    accounts = tables["account_live"].groupBy("account").agg(F.min(branch_code("ac_branch")).alias("ac_branch"))
    day = F.to_date("bank_date").alias("bank_day")
    pairs = tables["fund_transfers"].groupBy(day, F.col("ft_dr_acc_no").alias("payer"), F.col("ft_cr_acc_no").alias("payee")).agg(
        F.sum("damount_amt").alias("amount"), F.count(F.lit(1)).alias("n"))
    to_branch = _with_branch(pairs, accounts, "payee", "payee_branch", "payer").groupBy("bank_day", "payer", "payee_branch").agg(
        F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    both = _with_branch(to_branch, accounts, "payer", "payer_branch", "payee_branch").where(~F.col("payer_branch").eqNullSafe(F.col("payee_branch")))
    none, zero = F.lit(None).cast("decimal(38,2)"), F.lit(0).cast("bigint")
    side = lambda own, other, paid, n_paid, received, n_received: F.struct(
        F.col(own).alias("ac_branch"), F.col(other).alias("counterparty"), paid.alias("paid"), n_paid.alias("n_paid"),
        received.alias("received"), n_received.alias("n_received"))
    amount, n = F.col("amount").cast("decimal(38,2)"), F.col("n")
    sides = both.select("bank_day", F.inline(F.array(
        side("payer_branch", "payee_branch", amount, n, none, zero), side("payee_branch", "payer_branch", none, zero, amount, n)))).where("ac_branch is not null")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    return sides.groupBy("bank_day", "ac_branch", "counterparty").agg(
        total("paid").alias("paid"), F.sum("n_paid").alias("n_paid"), total("received").alias("received"), F.sum("n_received").alias("n_received")
    ).withColumn("net", (F.col("received") - F.col("paid")).cast("decimal(29,2)"))


def movement_sources(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Every account movement of a million or more with that day's transfers of the account.

    ``unexplained`` is what the transfers leave open, and ``main_party`` the account at the other
    end with the largest sum in both directions.  Transfers delivered repeatedly count once.
    """
    columns = ["ac_branch", "account", F.col("dr_cr_movement").alias("movement"), F.to_date("bank_date").alias("day")]
    large = materialized(large_debit_movements(tables).select(*columns).union(large_credit_movements(tables).select(*columns)))
    sides = lambda own, other, received: F.struct(F.col(own).alias("account"), F.col(other).alias("party"), F.lit(received).alias("received"))
    # The feed is cut down to the accounts' own transfers before repeats are taken out.
    named = large.select(F.col("account").alias("_account"), F.col("day").alias("_day"))
    feed = tables["fund_transfers"].withColumn("day", F.to_date("bank_date"))
    own = lambda c: feed.join(named, (F.col(c) == F.col("_account")) & (F.col("day") == F.col("_day")), "left_semi")
    transfers = own("ft_cr_acc_no").select(*feed.columns).union(own("ft_dr_acc_no").select(*feed.columns)).distinct()
    ends = transfers.select("day", "damount_amt", F.inline(F.array(
        sides("ft_cr_acc_no", "ft_dr_acc_no", True), sides("ft_dr_acc_no", "ft_cr_acc_no", False))))
    amount = lambda got: F.sum(F.when(F.col("received") == got, F.col("damount_amt")))
    parties = ends.groupBy("account", "day", "party").agg(
        amount(True).alias("received"), F.count_if("received").alias("n_received"),
        amount(False).alias("paid"), F.count_if(~F.col("received")).alias("n_paid"), F.sum("damount_amt").alias("both"))
    largest = F.min(F.when(F.col("party").isNotNull(), F.struct((-F.col("both")).alias("minus"), F.col("party").alias("name"))))
    found = parties.groupBy("account", "day").agg(
        F.sum("received").alias("received"), F.sum("n_received").alias("n_received"), F.sum("paid").alias("paid"), F.sum("n_paid").alias("n_paid"),
        largest.alias("main"))
    or_zero = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind)
    out = large.join(found, ["account", "day"], "left").select(
        "ac_branch", "account", "movement", or_zero("received", "decimal(28,2)").alias("received"), or_zero("n_received", "bigint").alias("n_received"),
        or_zero("paid", "decimal(28,2)").alias("paid"), or_zero("n_paid", "bigint").alias("n_paid"),
        F.col("main.name").alias("main_party"), (-F.col("main.minus")).cast("decimal(28,2)").alias("main_amount"))
    unexplained = (F.col("movement") - F.col("received") + F.col("paid")).cast("decimal(30,2)")
    return out.select("ac_branch", "account", "movement", "received", "n_received", "paid", "n_paid", unexplained.alias("unexplained"), "main_party", "main_amount")
