"""Loads add up to one load of everything, whatever their order and repeats."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest

from branchwise import jobs
from branchwise.plans.reference_sql import reference_sql
from branchwise.operators.joins import materialized
from branchwise.sources import intake
from branchwise.sources.intake import TransferStore
from branchwise.sources.tables import Tables
from tests.conftest import AS_OF, scale_dir
from tests.frames import diff, duck, spark_bag, sql_bag
from tests.rows import table


def rows(spark, *ids):
    """Made-up transfers: id and amount."""
    return table(spark, "fund_transfers", [{"ftid": i, "tbranch": " ktm ", "damount_amt": a, "bank_date": datetime(2025, 12, 30)} for i, a in ids])


def seen(store):
    return sorted((r.ftid, int(r.damount_amt), r.deliveries, r.status) for r in store.deliveries().collect())


def test_conflicts_across_loads(spark, scratch_dir):
    store = TransferStore(spark, f"{scratch_dir}/intake-{uuid.uuid4().hex}")
    assert seen(store) == []
    assert store.load("a", rows(spark, ("1", 5), ("1", 5), ("2", 7), ("3", 1), ("3", 2)))
    assert seen(store) == [("1", 5, 2, "accepted"), ("2", 7, 1, "accepted"), ("3", 1, 1, "conflict"), ("3", 2, 1, "conflict")]
    # 1 comes again as it was, 2 with another amount, and one of the rows of 3 once more.
    assert store.load("b", rows(spark, ("1", 5), ("2", 8), ("3", 2), ("4", 4)))
    after = [("1", 5, 3, "accepted"), ("2", 7, 1, "conflict"), ("2", 8, 1, "conflict"), ("3", 1, 1, "conflict"), ("3", 2, 2, "conflict"), ("4", 4, 1, "accepted")]
    assert seen(store) == after
    assert not store.load("b", rows(spark, ("1", 5), ("2", 8))) and not store.load("a", rows(spark, ("9", 9)))
    assert seen(store) == after
    store.load("c", rows(spark, ("2", 7), ("2", 7)))
    assert ("2", 7, 3, "conflict") in seen(store) and len(seen(store)) == len(after)


def test_only_repeated_ids_are_compared(spark, scratch_dir, monkeypatch):
    grouped = []

    def spy(df):
        out = materialized(df)
        if "deliveries" in df.columns:
            grouped.append(out.count())
        return out

    monkeypatch.setattr(intake, "materialized", spy)
    store = TransferStore(spark, f"{scratch_dir}/intake-{uuid.uuid4().hex}")
    store.load("a", rows(spark, *((str(i), i) for i in range(50)), ("7", 7)))
    store.load("b", rows(spark, *((str(i), i) for i in range(49, 90))))
    # Rows of this load and earlier ones: "7" in the first, "49" in the second.
    assert grouped == [1, 0, 1, 1]
    assert len(seen(store)) == 90 and ("7", 7, 2, "accepted") in seen(store) and ("49", 49, 2, "accepted") in seen(store)


def test_a_stopped_load_does_not_count(spark, scratch_dir):
    folder = f"{scratch_dir}/intake-{uuid.uuid4().hex}"
    store = TransferStore(spark, folder)
    store.load("a", rows(spark, ("1", 5)))
    # Made up: what a load leaves when it is stopped before its end.
    store.accepted().write.parquet(f"{folder}/load-stopped/accepted")
    assert seen(store) == [("1", 5, 1, "accepted")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_equal_one_load(spark, scratch_dir, folder):
    path, store = scale_dir(folder), f"{scratch_dir}/intake-{uuid.uuid4().hex}"
    transfers = Tables(spark, path)["fund_transfers"]
    late = "coalesce(bank_date >= timestamp_ntz'2025-12-30', false)"
    for name, part in (("late", transfers.where(late)), ("early", transfers.where(f"not {late}"))):
        got = jobs.transfer_intake(spark, Tables(spark, frames={"fund_transfers": part}), store, name)
    cols, want = sql_bag(duck(path), reference_sql("transfer_intake", AS_OF))
    have = spark_bag(got)
    assert got.columns == cols and have == want, diff(have, want)
