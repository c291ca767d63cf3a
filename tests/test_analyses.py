"""Analyses beside the daily reports: equal to their SQL, and worked by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from branchwise.plans import loan_analysis, marts, overview, positions
from branchwise.sources.tables import Tables
from tests.conftest import AS_OF
from tests.frames import diff
from tests.rows import tables

NAMES = ["loan_budget_refresh", "loan_trend_drivers", "interbranch_positions", "movement_sources",
         "customer_followups", "branch_scorecard", "loan_history"]


def loan(contract, day, amount, branch="AAA", **more):
    return {"contract": contract, "bank_date": datetime(2025, 12, day), "outstanding_amt": amount, "limit_amt": 100, "tbranch": branch,
            "segment": "Retail", "remarks": "OLD"} | more


def test_loan_mart_by_hand(spark):
    rows = [loan("a", 30, 10), loan("a", 31, 12, segment=" retail "), loan("b", 30, 7), loan("b", 31, 0, remarks=" CLOSED "),
            loan("c", 29, 5, segment=None), loan("d", 31, None, branch=" bbb")]
    budgets = [{"mart": "LOAN", "branch": "CCC", "grp": "Retail", "budget": 4, "count_ashad": 2}, {"mart": "DEPOSIT", "branch": "DDD", "grp": "Retail"},
               {"mart": "LOAN", "branch": "aaa ", "grp": "RETAIL", "ashad_end_actual": 3, "budget": 1}]
    source = tables(spark, loan_snapshots=rows, budget_marts=budgets)
    mart = loan_analysis.loan_budget_refresh(source, AS_OF)
    got = {(r.ac_branch, r.segment): tuple(r)[2:] for r in mart.collect()}
    assert got == {("AAA", "RETAIL"): (100, 12, 1, 17, 1, 3, None), ("AAA", None): (100, 5, 1, 5, None, None, None),
                   ("BBB", "RETAIL"): (100, 0, 1, 0, None, None, None), ("CCC", "RETAIL"): (0, 0, 0, 0, 4, None, 2)}
    report = marts.loan_budget_variance({"budget_marts": loan_analysis.with_loan_mart(source, mart)})
    line = {(r.ac_branch, r.grp): r for r in report.collect()}["AAA", "RETAIL"]
    assert (line.yesterday_outs, line.daily_growth, line.budgeted_os_till_month) == (12, -5, 4)


def test_trend_drivers_by_hand(spark):
    rows = [loan("a", 20, 10), loan("b", 20, 5), loan("c", 20, 8), loan("a", 23, 14), loan("b", 23, None), loan("d", 23, 2), loan("c", 23, 8, "BBB"),
            loan("a", 24, 14), loan("x", 24, 99, segment="HO loans"), loan("c", 24, 9, "BBB")]
    got = {(r.ac_branch, r.bank_date.day): r for r in loan_analysis.loan_trend_drivers(tables(spark, loan_snapshots=rows), AS_OF).collect()}
    assert set(got) == {("AAA", 23), ("AAA", 24), ("BBB", 24)} and got["AAA", 23].previous_date.day == 20
    assert tuple(got["AAA", 23])[3:] == (23, 2, 1, 8, 1, 4, 5, 16)
    assert tuple(got["AAA", 24])[3:] == (16, 0, 0, 2, 2, 0, 0, 14)
    assert tuple(got["BBB", 24])[3:] == (8, 0, 0, 0, 0, 1, 0, 9)


def test_positions_mirror_each_other(spark):
    accounts = [{"account": a, "ac_branch": b} for a, b in (("1", "AAA"), ("2", " bbb"), ("3", "AAA"))]
    moves = [("1", "2", 10), ("1", "2", 10), ("2", "3", 4), ("1", "3", 50), ("1", None, 7), ("9", "2", 1), (None, "9", 3)]
    transfers = [{"ftid": "x", "bank_date": datetime(2025, 12, 30, 9), "ft_dr_acc_no": a, "ft_cr_acc_no": b, "damount_amt": m} for a, b, m in moves]
    got = {(r.ac_branch, r.counterparty): tuple(r)[3:] for r in positions.interbranch_positions(
        tables(spark, account_live=accounts, fund_transfers=transfers)).collect()}
    assert got == {("AAA", "BBB"): (20, 2, 4, 1, -16), ("BBB", "AAA"): (4, 1, 20, 2, 16), ("AAA", None): (7, 1, 0, 0, -7), ("BBB", None): (0, 0, 1, 1, 1)}


def test_sources_of_a_movement(spark):
    day = datetime(2025, 12, 31)
    accounts = [{"account": "1", "ac_branch": "AAA", "amount": 3_000_000, "prev_amount": 0, "bank_date": day},
                {"account": "2", "ac_branch": "AAA", "amount": 0, "prev_amount": 1_000_000, "bank_date": day}, {"account": "3", "amount": 5, "prev_amount": 0}]
    moves = [("f", "8", "1", 2_000_000, 0), ("f", "8", "1", 2_000_000, 0), ("g", "1", "7", 500_000, 5), ("h", "7", "1", 1_500_000, 0), ("i", "1", "1", 9, 1),
             ("j", "8", "1", 77, 24)]
    transfers = [{"ftid": i, "bank_date": day.replace(hour=h % 24, day=31 - h // 24), "ft_dr_acc_no": a, "ft_cr_acc_no": b, "damount_amt": m} for i, a, b, m, h in moves]
    got = {r.account: tuple(r)[2:] for r in positions.movement_sources(tables(spark, account_live=accounts, fund_transfers=transfers)).collect()}
    assert got == {"1": (3_000_000, 3_500_009, 3, 500_009, 2, 0, "7", 2_000_000), "2": (-1_000_000, 0, 0, 0, 0, -1_000_000, None, None)}
    assert all(isinstance(v, Decimal) for v in got["2"][:2])


def test_followups_by_hand(spark):
    rows = [loan("a", day, 10, customer=1, limit_exp=datetime(2026, 1, 4), acc_officer_branch="AAA") for day in (30, 31)]
    source = tables(spark, loan_snapshots=rows, customer_live=[{"customer": 1, "name": "N", "mobile": "9"}],
                    account_live=[{"account": "x", "ac_branch": "AAA", "customer": c, "amount": -1} for c in (1, 2)])
    got = {r.customer: tuple(r)[2:] for r in overview.customer_followups(source, datetime(2026, 1, 1)).collect()}
    assert got == {1: ("N", "9", 0, 1, 0, 0, 0, 1, datetime(2026, 1, 4)), 2: (None, None, 0, 0, 0, 0, 0, 1, None)}


def test_ranks_by_hand(spark):
    branches = [("A", "r", 50), ("B", "r", 80), ("C", "r", 80), ("D", None, 10), ("E", None, 20), ("F", "r", None)]
    source = tables(spark, branch_directory=[{"mnemonic": b, "region": r} for b, r, _ in branches], budget_marts=[
        {"mart": "DEPOSIT", "branch": b, "grp": "g", "actual": a, "budget": 60, "ashad_end_actual": 40} for b, _, a in branches])
    got = {r.ac_branch: (r.deposit_pct, r.deposit_rank) for r in overview.branch_scorecard(source, AS_OF).collect()}
    assert got == {"A": (50, 3), "B": (80, 1), "C": (80, 1), "D": (10, 2), "E": (20, 1), "F": (None, None)}


def test_attempts_by_hand(spark, scratch_dir):
    """Stores hold made-up sections here: only their numbers matter."""
    from branchwise.sources import stores

    store, days = f"{scratch_dir}/runs", [datetime(2025, 12, 31, 8), AS_OF]
    assert not stores.has_finished(spark, AS_OF, store)
    sections = spark.createDataFrame([("A", 1, "x"), ("A", 2, "y\ny"), ("B", 1, "z")], "ac_branch string, ordinal int, html string")
    for day, finished in ((days[0], True), (AS_OF, True), (AS_OF, False)):
        folder = stores.run_folder(spark, day, store)
        stores.write_sections(sections, f"{folder}/sections")
        if finished:
            stores.write_documents(sections.where("ordinal = 1"), f"{folder}/documents")
            stores.write_outbox(sections.limit(2 if day == AS_OF else 0), f"{folder}/outbox")
            stores.mark_finished(spark, folder)
    got = [tuple(r)[:-1] for r in stores.attempts(spark, store).orderBy("as_of", "attempt").collect()]
    assert got == [(days[0], 1, True, True, 3, 2, 0), (AS_OF, 1, True, True, 3, 2, 2), (AS_OF, 2, False, False, 3, 0, 0)]
    assert stores.has_finished(spark, AS_OF, store)
