"""A run under its own limits, texts and an added report; the standard run stays as it was."""

from __future__ import annotations

from datetime import datetime

import pytest

from branchwise import jobs
from tests.conftest import AS_OF
from tests.rows import tables

DAY = datetime(2025, 12, 31)


def account(number, branch, now, before, **more):
    return {"account": number, "ac_branch": branch, "amount": now, "prev_amount": before, "bank_date": DAY, "categ_name": "Savings", "customer": 1} | more


def source(spark):
    # Made-up accounts and managers.
    accounts = [account("1", "AAA", 0, 5_000_000), account("2", "AAA", 0, 4_999_999), account("3", "AAA", 5_000_000, 0), account("4", "AAA", 4_999_999, 0),
                account("5", " bbb", 7, 7, inactive=" y"), account("6", "BBB", 5, 5, inactive="Y"), account("7", "BBB", 5, 5, inactive="N")]
    clearing = [{"ftid": f"c{m}", "ft_txn_type": "ACCL", "ft_dr_acc_no": "5", "tbranch": "BBB", "damount_amt": m, "bank_date": DAY} for m in (2_500_000, 2_499_999)]
    managers = [{"branch_code": "AAA", "branch_managers": "A<b Li", "email": "a@example.test"}, {"branch_code": "BBB", "email": "b@example.test"}]
    return tables(spark, account_live=accounts, fund_transfers=clearing, manager_directory=managers)


def test_settings_reach_the_whole_run(spark):
    got = {r.ac_branch: r for r in jobs.configured_daily_run(spark, source(spark), AS_OF).collect()}
    counts = {b: (r.debit_rows, r.credit_rows, r.clearing_rows, r.added_rows) for b, r in got.items()}
    assert counts == {"AAA": (1, 1, 0, 0), "BBB": (0, 0, 1, 1)}
    assert got["AAA"].html.startswith("<html><body>Good morning A&lt;b\n") and got["BBB"].html.startswith("<html><body>Good morning\n")
    assert all(r.html.endswith("</body></html>") for r in got.values())
    added = got["BBB"].html.split("<h3>")[-1]
    assert added.startswith("Inactive accounts</h3>") and "<td>Savings</td><td>2</td><td>12</td>" in added and "Total" not in added
