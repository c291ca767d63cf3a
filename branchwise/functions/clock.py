"""The run clock: one ``as_of`` timestamp for the whole run.

Every report window is measured from ``as_of`` with the time of day kept, so with
midnight business dates and an 08:00 run, "the last two days" starts at 08:00 two days
back and admits one business date.  The bounds are computed in Python and enter the
plan as TIMESTAMP_NTZ literals, so Catalyst pushes them into the Parquet scan.

When no ``as_of`` is given the run is dated the morning after the latest business date
of the account snapshot, at ``RUN_HOUR``.  A rerun over the same inputs therefore gets
the same ``as_of`` and the same output.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Reports run at 08:00 on the day after the business date they cover.
RUN_HOUR = 8
# Conf key that pins the run clock for a session, as 'YYYY-MM-DD HH:MM:SS'.
AS_OF_CONF = "branchwise.as_of"


def parse_as_of(value: str | datetime) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(value.strip())


def at(ts: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; casting from text keeps it independent of the session zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def shifted(as_of: datetime, days: int) -> Column:
    return at(as_of + timedelta(days=days))


def recent(c: Column | str, as_of: datetime, days: int = 2) -> Column:
    """``c >= as_of - days``, time of day kept."""
    col = F.col(c) if isinstance(c, str) else c
    return col >= shifted(as_of, -days)


def _midnight(ts: datetime) -> datetime:
    return ts.replace(hour=0, minute=0, second=0, microsecond=0)


def day_at_least(c: Column | str, bound: datetime) -> Column:
    """The date of ``c``, taken as its midnight, is ``>= bound``.

    Rewritten on the raw column so it stays a pushable range test: a timestamp's
    midnight reaches ``bound`` exactly when the timestamp reaches the first midnight
    at or after ``bound``.
    """
    col = F.col(c) if isinstance(c, str) else c
    first = bound if bound == _midnight(bound) else _midnight(bound) + timedelta(days=1)
    return col >= at(first)


def day_at_most(c: Column | str, bound: datetime) -> Column:
    """The date of ``c``, taken as its midnight, is ``<= bound``."""
    col = F.col(c) if isinstance(c, str) else c
    return col < at(_midnight(bound) + timedelta(days=1))


def resolve_as_of(spark: SparkSession, account_live: DataFrame,
                  as_of: str | datetime | None = None) -> datetime:
    """The explicit ``as_of``, else the session's pinned clock, else the day after the
    latest account snapshot at ``RUN_HOUR``."""
    if as_of is not None:
        return parse_as_of(as_of)
    pinned = spark.conf.get(AS_OF_CONF, None)
    if pinned:
        return parse_as_of(pinned)
    latest = account_live.agg(F.max("bank_date").alias("d")).first()["d"]
    if latest is None:
        raise ValueError("account_live holds no snapshot date; pass as_of explicitly")
    return _midnight(latest) + timedelta(days=1, hours=RUN_HOUR)
