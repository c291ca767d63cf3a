"""Bursting a report by branch: branch keys, filled values, row numbers and totals.

A report holds every branch at once.  These operators work per branch inside one
plan: the branch is a partitioning key, never a driver-side loop.  A report row with
no branch is kept under the key ``'0'``, which has no recipient.

Totals and row counts are aggregates by branch, so Spark combines them partially on
the map side and a branch with many rows sends one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, NumericType

from branchwise.functions.numbers import WIDE

BRANCH = "ac_branch"
NO_BRANCH = "0"
GROUP = "grp"
TOTAL_LABEL = "Total"


def branch_key(df: DataFrame) -> Column:
    """The burst key: the report's branch, or ``'0'`` when it has none."""
    return F.coalesce(F.col(BRANCH), F.lit(NO_BRANCH))


def numeric_columns(df: DataFrame, skip: Iterable[str] = ()) -> list[str]:
    skipped = set(skip)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skipped]


def widened(df: DataFrame, name: str) -> Column:
    """A numeric column as a total carries it: integers as bigint, others decimal(38,6)."""
    kind = df.schema[name].dataType
    return F.col(name).cast("bigint") if isinstance(kind, IntegralType) else F.col(name).cast(WIDE)


def fill_nulls(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Numeric NULLs become 0, after all report arithmetic, keeping each column's type."""
    cols = set(numeric_columns(df, skip))
    return df.select(*[
        F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name) if f.name in cols
        else F.col(f.name)
        for f in df.schema.fields
    ])


def branch_split(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """The report split by branch: hash-partitioned on the branch key and sorted within
    each partition by branch, then in the report's order.  A partition holds whole
    branches, so a writer or a per-partition consumer sees each branch's rows together
    and in order.  A branch with no rows gets no slice.
    """
    key = branch_key(df)
    return df.repartition(key).sortWithinPartitions(key, *row_order(df.columns, order_by))


def row_order(columns: Sequence[str], order_by: Sequence[str] = (),
              skip: Iterable[str] = ()) -> list[Column]:
    """A total order for a report's rows: its declared keys, then every other column,
    ascending with NULLs first.  Ties between identical rows do not change the output."""
    skipped = set(skip)
    rest = [c for c in columns if c not in order_by and c not in skipped]
    return [F.col(c).asc_nulls_first() for c in list(order_by) + rest]


def with_row_numbers(df: DataFrame, order_by: Sequence[str] = (), name: str = "row_no") -> DataFrame:
    """Numbers each branch's rows from 1 in the report's order.

    The window partitions by branch, so one task sorts one branch's rows of this
    report; the sort spills to disk, so a branch with a large share of rows is slow
    but never runs out of memory.
    """
    key = branch_key(df)
    w = Window.partitionBy(key).orderBy(*row_order(df.columns, order_by))
    return df.withColumn(name, F.row_number().over(w))


def deposit_slice(report: DataFrame) -> DataFrame:
    """The deposit variance burst by branch: NULL figures filled with 0, detail rows
    numbered by group, and one total row per branch summing every numeric column.

    The percentage column is text, so it stays as computed and is blank (NULL) on the
    total row.  Numbers are widened so the totals cannot overflow.
    """
    nums = numeric_columns(report)
    filled = fill_nulls(report)
    wide = filled.select(
        branch_key(filled).alias(BRANCH),
        F.col(GROUP),
        *[widened(filled, c).alias(c) if c in nums else F.col(c)
          for c in filled.columns if c not in (BRANCH, GROUP)],
    )
    details = with_row_numbers(wide, (GROUP,)).withColumn("is_total", F.lit(False))
    totals = wide.groupBy(BRANCH).agg(
        (F.count(F.lit(1)) + 1).cast("int").alias("row_no"),
        *[F.sum(c).alias(c) for c in nums],
    ).select(
        BRANCH, "row_no", F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias(GROUP),
        *[widened(wide, c).alias(c) if c in nums else F.lit(None).cast("string").alias(c)
          for c in wide.columns if c not in (BRANCH, GROUP)],
    )
    cols = [BRANCH, "row_no", "is_total", GROUP] + [c for c in wide.columns if c not in (BRANCH, GROUP)]
    return details.select(*cols).withColumn("row_no", F.col("row_no").cast("int")).unionByName(
        totals.select(*cols)
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union of frames with the same columns in the same order, built as a balanced tree:
    each union re-checks the plan under it, so a chain of n unions costs n² checks."""
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    return union_all(parts[:mid]).union(union_all(parts[mid:]))


def report_row_counts(reports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Detail rows per report and branch: ``(report, ac_branch, rows)``.

    Every report is cut to its name and branch key first, and one aggregate counts
    them all, so the whole run's counts take one shuffle of partial counts.
    """
    keyed = union_all([r.select(F.lit(name).alias("report"), branch_key(r).alias(BRANCH))
                       for name, r in reports])
    return keyed.groupBy("report", BRANCH).agg(F.count(F.lit(1)).alias("rows"))


def row_counts(name: str, report: DataFrame) -> DataFrame:
    """Detail rows per branch of one report: ``(report, ac_branch, rows)``."""
    return report_row_counts([(name, report)])


def report_column_totals(reports: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per report, branch and numeric column, the total a report's total row carries:
    ``(report, ac_branch, column_name, total, detail_rows)``.

    NULLs count as 0.  Each report's numeric columns are unpivoted to one value per row
    and column before aggregating, so one aggregate serves every report; its partial
    sums on the map side keep the shuffle to one row per task, report, branch and
    column.  Reports without numeric columns have no totals.
    """
    parts = []
    for name, report in reports:
        nums = numeric_columns(report)
        if not nums:
            continue
        wide = report.select(
            F.lit(name).alias("report"), branch_key(report).alias(BRANCH),
            *[F.coalesce(F.col(c).cast(WIDE), F.lit(0).cast(WIDE)).alias(c) for c in nums])
        parts.append(wide.unpivot(["report", BRANCH], nums, "column_name", "value"))
    return union_all(parts).groupBy("report", BRANCH, "column_name").agg(
        F.sum("value").cast(DecimalType(38, 6)).alias("total"),
        F.count(F.lit(1)).alias("detail_rows"),
    )


def column_totals(name: str, report: DataFrame) -> DataFrame:
    """Per branch and numeric column of one report, the total its total row carries."""
    return report_column_totals([(name, report)])
