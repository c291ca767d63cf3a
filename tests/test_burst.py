"""Bursting by branch: filled values, totals, row numbers, sections and control counts."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from branchwise.operators import burst
from branchwise.plans import marts
from tests.rows import tables

DEPOSITS = [
    {"mart": "DEPOSIT", "branch": "BRA", "grp": "Current", "actual": 50, "previous": None,
     "ashad_end_actual": 0, "budget": 0, "count_now": 1, "count_prev": 1, "count_ashad": 0},
    {"mart": "DEPOSIT", "branch": "bra ", "grp": "Savings", "actual": 1200, "previous": 1100,
     "ashad_end_actual": 1000, "budget": 500, "count_now": 12, "count_prev": 10, "count_ashad": 8},
    {"mart": "LOAN", "branch": "BRA", "grp": "Retail", "actual": 7},
]


def test_deposit_slice_worked_case(spark):
    t = tables(spark, budget_marts=DEPOSITS)
    rows = burst.deposit_slice(marts.deposit_budget_variance(t)).orderBy("row_no").collect()
    assert [(r.ac_branch, r.row_no, r.is_total, r.grp) for r in rows] == [
        ("BRA", 1, False, "Current"), ("BRA", 2, False, "Savings"), ("BRA", 3, True, "Total")]
    first, second, total = rows
    # NULLs are filled after the arithmetic, so the first row's growth is 0, not 50.
    assert first.daily_growth == 0 and first.growth_from_ashad == 50
    assert first.variance_pct_change is None
    assert second.budget_variance == -300 and second.variance_pct_change == "-20.00 %"
    assert second.budgeted_till_month == 1500
    assert total.yesterday_total == 1250 and total.daily_growth == 100
    assert total.daily_growth_noof == 2 and total.growth_from_ashad == 250
    assert total.budget_variance == -250 and total.budgeted_till_month == 1500
    assert total.variance_pct_change is None


def test_report_without_branch_is_kept_under_zero(spark):
    t = tables(spark, budget_marts=[{"mart": "NII", "branch": None, "grp": "x", "total_desc": "A", "sn": 1}])
    counts = burst.row_counts("net_interest_income", marts.net_interest_income(t)).collect()
    assert [(r.ac_branch, r.rows) for r in counts] == [("0", 1)]


amounts = st.lists(
    st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]),
              st.one_of(st.none(), st.integers(-10**9, 10**9).map(lambda c: Decimal(c) / 100))),
    min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(amounts)
def test_totals_equal_sum_of_details(spark, rows):
    data = [{"mart": "DEPOSIT", "branch": b, "grp": f"g{i}", "actual": a, "count_now": i}
            for i, (b, a) in enumerate(rows)]
    t = tables(spark, budget_marts=data)
    report = marts.deposit_budget_variance(t)
    totals = {(r.ac_branch, r.column_name): (r.total, r.detail_rows)
              for r in burst.column_totals("deposit_budget_variance", report).collect()}
    for branch in {b for b, _ in rows}:
        mine = [(a, i) for i, (b, a) in enumerate(rows) if b == branch]
        assert totals[(branch, "yesterday_total")] == (sum((a or 0) for a, _ in mine), len(mine))
        assert totals[(branch, "yesterday_noof")][0] == sum(i for _, i in mine)
    sliced = burst.deposit_slice(report).collect()
    assert sum(1 for r in sliced if not r.is_total) == len(rows)
    for branch in {b for b, _ in rows}:
        numbers = sorted(r.row_no for r in sliced if r.ac_branch == branch)
        assert numbers == list(range(1, len(numbers) + 1))


def test_branch_split_keeps_branches_whole_and_ordered(spark):
    from pyspark.sql import functions as F

    rows = [{"mart": "NII", "branch": b, "grp": f"g{i}", "total_desc": f"t{i}", "sn": (7 * i) % 5}
            for i, b in enumerate(["AAA", "BBB", "AAA", "CCC", "BBB", "AAA"])]
    report = marts.net_interest_income(tables(spark, budget_marts=rows))
    split = burst.branch_split(report, ("sn",)).withColumn("part", F.spark_partition_id()).collect()
    assert len(split) == len(rows)
    parts = {}
    for r in split:
        parts.setdefault(r.ac_branch, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    aaa = [r.sn for r in split if r.ac_branch == "AAA"]
    assert aaa == sorted(aaa)
