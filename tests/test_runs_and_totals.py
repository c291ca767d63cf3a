"""Total rows, row order, whole-number figures and the run that counts."""

from __future__ import annotations

import pytest

from branchwise import jobs
from branchwise.plans import marts
from branchwise.sources import stores
from tests.conftest import AS_OF, scale_dir
from tests.rows import tables

WITH_TOTALS = {"deposit_budget_variance", "loan_budget_variance", "loans_settled", "loans_disbursed", "activity_vs_budget",
               "cash_position", "teller_transactions", "remittance_transactions", "accounts_opened", "account_kyc_status",
               "atm_transactions", "deposit_product_movement"}
ORDERED = {"large_debit_movements": ("dr_cr_movement", "account"), "large_credit_movements": ("dr_cr_movement", "account"),
           "fixed_deposits_maturing": ("mat_date", "mmid"), "loans_expiring": ("limit_expirty", "contract"),
           "loans_closed": ("closed_date", "segment_desc"), "overdrawn_accounts": ("acc_type", "account"),
           "pl_transactions": ("txn_mode", "bank_date", "txn_type")}


def test_totals_only_where_declared(spark):
    path = scale_dir("sf0.01")
    assert {r.report for r in jobs.report_totals(spark, path, AS_OF).select("report").distinct().collect()} == WITH_TOTALS
    rows = jobs.report_sections(spark, path, AS_OF).where("ordinal in (1, 9, 10)").collect()
    assert rows and all(('class="total"' in r.html) == (r.ordinal == 1) for r in rows)


@pytest.mark.parametrize("name", ORDERED)
def test_rows_come_in_order(spark, name):
    rows = getattr(jobs, name)(spark, scale_dir("sf0.01"), AS_OF).collect()
    keys = [tuple((r[c] is not None, r[c]) for c in ("ac_branch", *ORDERED[name])) for r in rows]
    assert len(keys) > 1 and keys == sorted(keys)


def test_a_figure_beyond_int_fails(spark):
    rows = [{"mart": "ACTIVITY", "branch": "KTM", "grp": "x", "variance": v, "budget": -1.9} for v in (-7.9, 2**31)]
    first = marts.activity_vs_budget(tables(spark, budget_marts=rows[:1])).first()
    assert (first.budget_variance, first.monthly_cumulative_budget) == (-7, -1)
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        marts.activity_vs_budget(tables(spark, budget_marts=rows)).collect()


def test_an_unfinished_run_does_not_count(spark):
    path = scale_dir("sf0.001")
    done = jobs.daily_branch_outbox(spark, path, AS_OF)
    finished = stores.current_run(spark, AS_OF)
    # Made up: what a later run leaves when it is stopped before its end.
    stores.write_outbox(done.limit(1), f"{stores.run_folder(spark, AS_OF)}/outbox")
    assert stores.current_run(spark, AS_OF) == finished
    assert jobs.current_outbox(spark, path, AS_OF).count() == done.count() > 1
    jobs.daily_branch_outbox(spark, path, AS_OF)
    assert stores.current_run(spark, AS_OF) > finished
