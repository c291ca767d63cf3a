"""Display checks over the run: every mart figure as report text, and the branch list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from branchwise.functions.codes import branch_code
from branchwise.functions.numbers import WIDE, display_number
from branchwise.operators.burst import BRANCH

# The mart's display order is a sort key, not a figure.
NOT_FIGURES = ("sn",)


def cell_display(marts: DataFrame) -> DataFrame:
    """``(mart, ac_branch, grp, field, shown)``: every numeric mart figure as a report cell
    shows it.  The figures are unpivoted to one row per field, all as decimal(38,6)."""
    fields = [f.name for f in marts.schema.fields
              if isinstance(f.dataType, NumericType) and f.name not in NOT_FIGURES]
    wide = marts.select(
        "mart", branch_code("branch").alias(BRANCH), "grp",
        *[F.col(c).cast(WIDE).alias(c) for c in fields],
    )
    long = wide.unpivot(["mart", BRANCH, "grp"], fields, "field", "value")
    return long.select("mart", BRANCH, "grp", "field", display_number("value").alias("shown"))


def branch_keys(row_counts: DataFrame, directory: DataFrame, recipients: DataFrame) -> DataFrame:
    """``(ac_branch, in_directory, has_manager)`` for every branch in any report or trend."""
    keys = row_counts.select(BRANCH).distinct()
    known = directory.select(branch_code("mnemonic").alias(BRANCH)).distinct().withColumn(
        "in_directory", F.lit(True))
    managed = recipients.select(F.col("branch_code").alias(BRANCH)).distinct().withColumn(
        "has_manager", F.lit(True))
    out = keys.join(known, BRANCH, "left").join(managed, BRANCH, "left")
    return out.select(
        BRANCH,
        F.coalesce(F.col("in_directory"), F.lit(False)).alias("in_directory"),
        F.coalesce(F.col("has_manager"), F.lit(False)).alias("has_manager"),
    )
