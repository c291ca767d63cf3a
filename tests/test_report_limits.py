"""Hand-worked rows on, inside and outside the reports' limits; all rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from branchwise import jobs
from branchwise.plans.catalog import BY_KEY
from branchwise.sources.tables import SchemaMismatch, as_declared
from tests.conftest import AS_OF
from tests.rows import tables


def test_large_movements_include_the_limit(spark):
    moves = {"fell": (0, 1000000), "nearly": (0, 999999.99), "rose": (1000000, 0), "unknown": (None, 5000000), "small": (5, 15)}
    given = tables(spark, account_live=[
        {"account": a, "ac_branch": " ktm", "amount": now, "prev_amount": was} for a, (now, was) in moves.items()])
    assert [(r.ac_branch, r.account) for r in jobs.large_debit_movements(spark, given).collect()] == [("KTM", "fell")]
    assert [r.account for r in jobs.large_credit_movements(spark, given).collect()] == ["rose"]
    assert [r.account for r in jobs.large_debit_movements(spark, given, at_least=10).collect()] == ["fell", "nearly", "small"]


def test_maturing_deposits_at_their_bounds(spark):
    def deal(name, matures="2026-01-05", seen="2025-12-31", customer=1, status="CUR"):
        return {"deal_id": name, "kind": "MM", "branch": "KTM", "cust_no": customer, "status": status, "mat_date": matures, "bank_date": seen}

    given = tables(spark, customer_live=[{"customer": 1, "name": "A", "mobile": "98"}], deal_book=[
        deal("last", "2026-01-11 08:00:00"), deal("late", "2026-01-11 08:00:01"),
        deal("matured", "2025-11-01"), deal("first seen", seen="2025-12-30 08:00:00"), deal("stale", seen="2025-12-30 07:59:59"),
        deal("liquidated", status="liq "), deal("unknown customer", customer=9), deal("no customer", customer=None),
        deal("undated", None), deal("twice"), deal("twice")])
    found = [r.mmid for r in jobs.fixed_deposits_maturing(spark, given, AS_OF).collect()]
    assert found == ["matured", "first seen", "twice", "twice", "last"]
    assert "last" not in [r.mmid for r in jobs.fixed_deposits_maturing(spark, given, AS_OF, days=9).collect()]


def test_clearing_debits_keep_rows_without_a_known_customer(spark):
    def debit(name, account="A1", amount=1000000, kind="accl ", seen="2025-12-31"):
        return {"ftid": name, "ft_dr_acc_no": account, "damount_amt": amount, "ft_txn_type": kind, "bank_date": seen}

    given = tables(
        spark,
        account_live=[{"account": "A1", "ac_branch": "KTM", "customer": 1}, {"account": "A2", "ac_branch": "BNK", "customer": 2},
                      {"account": "A3", "ac_branch": "BNK"}],
        customer_live=[{"customer": 1, "mobile": "98"}, {"customer": 3, "mobile": "97"}, {"mobile": "96"}],
        fund_transfers=[debit("known"), debit("known"), debit("customer missing", "A2"), debit("no customer", "A3"),
                        debit("no account", "A9"), debit("less", amount=999999.99), debit("no amount", amount=None),
                        debit("other", kind="ACCX"), debit("old", seen="2025-12-30")])
    rows = [(r.ac_branch, r.txn_id, r.mobile) for r in jobs.large_inward_clearing(spark, given, AS_OF).collect()]
    assert sorted(rows, key=str) == [
        ("BNK", "customer missing", None), ("BNK", "no customer", None), ("KTM", "known", "98"), ("KTM", "known", "98")]


def test_only_dated_reports_read_the_clock(spark):
    assert BY_KEY["teller_transactions"].dated and not BY_KEY["overdrawn_accounts"].dated
    # No account has a snapshot date here, so a report that asked for the clock would fail.
    given = tables(spark, account_live=[{"account": "A1", "ac_branch": "KTM", "amount": -1}])
    assert jobs.overdrawn_accounts(spark, given).count() == 1
    with pytest.raises(ValueError, match="as_of"):
        jobs.teller_transactions(spark, given)


def test_foreign_types_become_the_declared_ones(spark):
    raw = spark.createDataFrame([("KTM", "Head", "C", "2020-01-02 00:00:00", 7)],
                                "MNEMONIC string, Name string, region string, opened_on string, extra int")
    row = as_declared(raw, "branch_directory").first()
    assert row.asDict() == {"mnemonic": "KTM", "name": "Head", "region": "C", "opened_on": datetime(2020, 1, 2)}
    with pytest.raises(SchemaMismatch, match="region"):
        as_declared(raw.drop("region"), "branch_directory")
    accounts = tables(spark, account_live=[{"amount": 2.5}])["account_live"]
    floating = accounts.withColumn("amount", accounts["amount"].cast("double"))
    assert as_declared(floating, "account_live").first().amount == Decimal("2.50")
