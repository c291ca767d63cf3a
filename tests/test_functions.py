"""Shared expressions: percentages, cell display, escaping, codes and the run clock."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from branchwise.functions.clock import day_at_least, day_at_most, recent, resolve_as_of
from branchwise.functions.codes import code_in, code_is_not, contains_ci, label_in
from branchwise.functions.numbers import display_number, millions, millions_label, pct
from tests.conftest import AS_OF
from tests.rows import table


def test_pct_rounds_half_up_exactly(spark):
    rows = [("-300", "1500"), ("0.02345", "1"), ("9905025.08", "16062637"), ("5", "0"),
            (None, "3"), ("-0.00004", "1"), ("1", "3"), ("2", "-3"), ("1234567", "100")]
    df = spark.createDataFrame(
        [(None if n is None else Decimal(n), Decimal(d)) for n, d in rows],
        "n decimal(20,6), d decimal(19,6)")
    got = [r.p for r in df.select(pct(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == ["-20.00 %", "2.35 %", "61.66 %", None, None, "0.00 %", "33.33 %",
                   "-66.67 %", "1,234,567.00 %"]


def test_display_number(spark):
    values = ["1234.00", "1234.50", "-5", "0.004", "-0.004", "0.005", "1234567.891", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "x decimal(18,6)")
    got = [r.s for r in df.select(display_number("x").alias("s")).collect()]
    assert got == ["1,234", "1,234.50", "-5", "0.00", "0.00", "0.01", "1,234,567.89", "0"]


def test_trend_labels(spark):
    df = spark.createDataFrame([(Decimal("1234500000.00"),), (Decimal("-50000"),), (None,)],
                               "b decimal(28,2)")
    got = df.select(millions(F.col("b")).alias("m")).select(
        "m", millions_label(F.col("m")).alias("label")).collect()
    assert [r.label for r in got] == ["1,234.5M", "-0.1M", None]
    assert got[0].m == Decimal("1234.50000000")


def test_code_tests_ignore_case_and_padding(spark):
    df = spark.createDataFrame([("liq",), (" LIQ ",), ("CUR",), (None,)], "s string")
    assert df.where(code_in("s", "LIQ")).count() == 2
    assert [r.s for r in df.where(code_is_not("s", "LIQ")).collect()] == ["CUR"]
    labels = spark.createDataFrame([("EXPENSES",), ("Expenses ",), (" Expenses",)], "s string")
    assert labels.where(label_in("s", "Expenses")).count() == 2
    segments = spark.createDataFrame([("HO Corporate",), ("Home",), ("Wholesale",), ("Retail",), (None,)],
                                     "s string")
    kept = segments.where(F.col("s").isNotNull() & ~contains_ci("s", "HO"))
    assert [r.s for r in kept.collect()] == ["Retail"]


def test_recent_keeps_time_of_day(spark):
    stamps = ["2025-12-30 00:00:00", "2025-12-30 08:00:00", "2025-12-31 00:00:00", "2026-01-06 00:00:00"]
    df = spark.createDataFrame([(datetime.fromisoformat(s),) for s in stamps], "t timestamp_ntz")
    kept = [r.t for r in df.where(recent("t", AS_OF)).collect()]
    assert kept == [datetime.fromisoformat(s) for s in stamps[1:]]


def test_day_bounds(spark):
    stamps = ["2025-12-30 23:00:00", "2025-12-31 00:00:00", "2025-12-31 23:59:59", "2026-01-01 00:00:00"]
    df = spark.createDataFrame([(datetime.fromisoformat(s),) for s in stamps], "t timestamp_ntz")
    # The date of t, as its midnight, reaches 2025-12-30 08:00 only from 2025-12-31 on.
    at_least = [r.t for r in df.where(day_at_least("t", datetime(2025, 12, 30, 8))).collect()]
    assert at_least == [datetime.fromisoformat(s) for s in stamps[1:]]
    at_most = [r.t for r in df.where(day_at_most("t", datetime(2025, 12, 31, 8))).collect()]
    assert at_most == [datetime.fromisoformat(s) for s in stamps[:3]]


def test_default_as_of_is_morning_after_latest_snapshot(spark):
    accounts = table(spark, "account_live", [
        {"account": "1", "bank_date": "2025-12-30"}, {"account": "2", "bank_date": "2025-12-31"}])
    assert resolve_as_of(spark, accounts) == datetime(2026, 1, 1, 8, 0)
    assert resolve_as_of(spark, accounts, "2025-06-01 09:30:00") == datetime(2025, 6, 1, 9, 30)
