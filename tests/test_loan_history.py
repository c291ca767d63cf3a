"""Periods of equal loan terms, loaded at once or day by day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from branchwise.plans.loan_history import loan_history
from tests.rows import table


def test_periods_by_hand(spark):
    # Made-up loans: terms change, return, change twice at once, or never; balances don't matter.
    rates = {"a": [(1, 5, "x"), (2, 5, "x"), (5, 6, "x"), (6, 5, "x"), (7, 5, "x")], "b": [(2, None, None), (3, 4, "y"), (7, 4, "y")], "c": [(7, 1, "z")]}
    rows = [{"contract": c, "bank_date": datetime(2025, 12, d), "rate": r, "segment": s, "outstanding_amt": d} for c, days in rates.items() for d, r, s in days]
    snapshots = table(spark, "loan_snapshots", rows)
    once = loan_history(snapshots)
    day = lambda t: t and t.day
    got = {(r.contract, r.period_no): (day(r.valid_from), day(r.valid_to), r.n_snapshots, r.changed) for r in once.collect()}
    assert got == {("a", 1): (1, 5, 2, []), ("a", 2): (5, 6, 1, ["rate"]), ("a", 3): (6, None, 2, ["rate"]),
                   ("b", 1): (2, 3, 1, []), ("b", 2): (3, None, 2, ["segment", "rate"]), ("c", 1): (7, None, 1, [])}
    history = None
    for first, end in ((1, 3), (3, 6), (6, 7), (7, 8)):
        load = snapshots.where((F.dayofmonth("bank_date") >= first) & (F.dayofmonth("bank_date") < end))
        history = loan_history(load, history)
    assert history.columns == once.columns and sorted(map(str, history.collect())) == sorted(map(str, once.collect()))
