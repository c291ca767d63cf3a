"""Source checks and the shape of the physical plans."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from branchwise import jobs
from branchwise.plans.catalog import BY_KEY
from branchwise.sources.tables import SchemaMismatch, Tables
from tests.conftest import AS_OF, scale_dir


def test_load_sources_counts_every_table(spark):
    rows = {r.table_name: (r.row_count, r.column_count)
            for r in jobs.load_sources(spark, scale_dir("sf0.001")).collect()}
    assert len(rows) == 12
    assert rows["branch_directory"] == (80, 4)
    assert rows["fund_transfers"][1] == 18


def test_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="badsource-")
    spark.createDataFrame([("X", 1)], "mnemonic string, name int").write.parquet(
        f"{folder}/branch_directory.parquet")
    with pytest.raises(SchemaMismatch):
        Tables(spark, folder)["branch_directory"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("key, column", [
    ("teller_transactions", "bank_date"), ("loans_expiring", "limit_exp"),
    ("cash_position", "bank_date"), ("accounts_closed", "closed_date"),
    ("guarantees_expired", "bank_date"), ("remittance_transactions", "bank_date"),
])
def test_date_windows_reach_the_scan(spark, key, column):
    df = BY_KEY[key].build(Tables(spark, scale_dir("sf0.01")), AS_OF)
    plan = plan_of(df)
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert f"GreaterThanOrEqual({column}," in pushed


def test_scans_read_only_needed_columns(spark):
    df = BY_KEY["teller_transactions"].build(Tables(spark, scale_dir("sf0.01")), AS_OF)
    schema = plan_of(df).split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "narrative" not in schema and "ft_cr_acc_no" not in schema


def test_no_python_udf_or_cartesian_product(spark):
    df = jobs.report_sections(spark, scale_dir("sf0.001"), AS_OF)
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("key, filtered", [
    ("large_inward_clearing", "fund_transfers"), ("fixed_deposits_opened", "deal_book"),
    ("fixed_deposits_maturing", "deal_book"),
])
def test_joins_give_equal_rows_broadcast_or_shuffled(spark, key, filtered):
    tables = Tables(spark, scale_dir("sf0.01"))
    broadcast = BY_KEY[key].build(tables, AS_OF)
    # The filtered table was read once, when its rows were stored.
    assert "BroadcastHashJoin" in plan_of(broadcast) and f"{filtered}.parquet" not in plan_of(broadcast)
    rows = Counter(map(tuple, broadcast.collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = BY_KEY[key].build(tables, AS_OF)
        assert "BroadcastHashJoin" not in plan_of(shuffled)
        assert Counter(map(tuple, shuffled.collect())) == rows and rows
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_all_sections_share_one_range_shuffle(spark):
    df = jobs.report_sections(spark, scale_dir("sf0.001"), AS_OF)
    plan = plan_of(df)
    assert plan.count("rangepartitioning(") == 1
    # The report rows were stored once before numbering, so no report runs in this plan.
    assert "fund_transfers.parquet" not in plan and "account_live.parquet" not in plan


def test_section_sizes_measure_the_rendered_sections(spark):
    folder = scale_dir("odd")
    sizes = {(r.ac_branch, r.ordinal): (r.n_rows, r.html_bytes)
             for r in jobs.section_sizes(spark, folder, AS_OF).collect()}
    sections = {(r.ac_branch, r.ordinal): (r.n_rows, len(r.html.encode("utf-8")))
                for r in jobs.report_sections(spark, folder, AS_OF).collect()}
    assert sizes == sections and sizes


def test_trend_attachments_hold_each_branch_points_in_order(spark):
    folder = scale_dir("odd")
    attached = jobs.trend_attachments(spark, folder, AS_OF).collect()
    points = {}
    for r in jobs.trend_series(spark, folder, AS_OF).collect():
        points.setdefault((r.ac_branch or "0", r.trend_no), []).append(
            (r.point_no, r.bank_date, r.balance_m, r.date_label, r.value_label))
    recipients = [r for r in jobs.recipient_directory(spark, folder).collect()
                  if any(b == r.branch_code for b, _ in points)]
    assert len(attached) == len(recipients) and attached
    for row in attached:
        for trend_no, got in ((1, row.deposit_points), (2, row.loan_points)):
            want = sorted(points.get((row.ac_branch, trend_no), []), key=lambda p: p[0])
            assert [tuple(p) for p in (got or [])] == want
