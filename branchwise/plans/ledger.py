"""Reports on the general ledger balances ``gl_balances``.

Daily line balances per branch (``comp``) and currency.  ``MACGL.*`` lines are the
balancing lines, ``MACGL.9999`` the unmapped suspense line, and ``DEPGL.*`` the
deposit product lines, which carry the day's debit-credit movement in ``drcr``.
A line can be reported more than once a day; every report row counts as stored.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.clock import recent
from branchwise.functions.codes import branch_code, code_in, contains_ci, starts_ci

LOCAL_CCY = "LOCAL"
CASH_GROUP = "CASH"
SUSPENSE_LINE = "MACGL.9999"
BALANCING_PREFIX = "MACGL"
# Balancing lines up to this suffix (compared as text) must sum to zero per branch.
LAST_BALANCING_SUFFIX = "5860"
DEPOSIT_PREFIX = "DEPGL"


def ledger(tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables["gl_balances"].withColumn("ac_branch", branch_code("comp"))


def cash_position(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent cash lines per branch with opening and closing local-currency balances."""
    g = ledger(tables).where(recent("bank_date", as_of) & contains_ci("mis_group_name", CASH_GROUP))
    return g.select(
        "ac_branch",
        F.col("line_name").alias("grp"),
        "gl_line",
        "bank_date",
        F.col("ccy").alias("currency"),
        "lcy_open_bal",
        "lcy_close_bal",
    )


def unmapped_gl_balances(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent local-currency balances left on the unmapped suspense line."""
    g = ledger(tables).where(
        recent("bank_date", as_of)
        & code_in("gl_line", SUSPENSE_LINE)
        & F.col("lcy_close_bal").isNotNull()
        & code_in("ccy", LOCAL_CCY)
    )
    return g.select("ac_branch", "line_name", "lcy_open_bal", "lcy_close_bal", "bank_date")


def gl_difference(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Per branch, the summed recent closing balance of the balancing lines; zero when the
    ledger balances, and kept when it does."""
    g = ledger(tables).where(
        recent("bank_date", as_of)
        & starts_ci("gl_line", BALANCING_PREFIX)
        & (F.right(F.col("gl_line"), F.lit(4)) <= LAST_BALANCING_SUFFIX)
        & code_in("ccy", LOCAL_CCY)
    )
    return g.groupBy("ac_branch").agg(F.sum("lcy_close_bal").alias("gl_difference"))


def deposit_product_movement(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Recent debit-credit movement and balances of deposit products per branch.

    Lines with no movement are dropped before summing.  The ledger names the branch,
    so the branch code comes from the branch directory, matched on the name ignoring
    case and surrounding spaces.  The directory has one row per branch, so Spark's
    size check broadcasts it and the ledger side is never shuffled for the join.
    """
    g = ledger(tables).where(
        recent("bank_date", as_of) & F.col("drcr").isNotNull() & (F.col("drcr") != 0)
    ).withColumn("_name", branch_code("branch_name"))
    directory = tables["branch_directory"].select(
        F.col("mnemonic"), branch_code("name").alias("_name")
    )
    joined = g.join(directory, "_name", "inner")
    agg = joined.groupBy("mnemonic", "line_name", "bank_date").agg(
        F.sum("drcr").alias("drcr_movement"),
        F.sum("lcy_open_bal").alias("opening_balance"),
        F.sum("lcy_close_bal").alias("closing_balance"),
    )
    return agg.select(
        F.col("mnemonic").alias("ac_branch"),
        F.col("mnemonic").alias("grp"),
        F.col("line_name").alias("product_name"),
        "bank_date",
        "drcr_movement",
        "opening_balance",
        "closing_balance",
    )


def deposit_trend(tables: Mapping[str, DataFrame], as_of: datetime | None = None) -> DataFrame:
    """Daily total deposit balance per branch over every date in the ledger."""
    g = ledger(tables).where(starts_ci("gl_line", DEPOSIT_PREFIX))
    return g.groupBy("ac_branch", "bank_date").agg(F.sum("lcy_close_bal").alias("balance"))
