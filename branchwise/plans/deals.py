"""Reports on the deal book ``deal_book``: term deposits, letters of credit, acceptances
and guarantees.

``kind`` tells the deals apart: ``MM`` term deposits, ``LC`` letters of credit, ``DR``
drawings (``type`` ``AC`` for acceptances) and ``MD`` guarantees.  ``status`` is
``LIQ`` once liquidated; a guarantee with no status is live.  Rows are counted as
stored, repeats included, except where a report asks for distinct rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.functions.clock import day_at_most, recent, shifted
from branchwise.functions.codes import branch_code, code_in, code_is_not
from branchwise.operators.joins import materialized

HEAD_OFFICE = "KTM"
LIQUIDATED = "LIQ"
MATURING_DAYS = 10


def deals(tables: Mapping[str, DataFrame], kind: str) -> DataFrame:
    return tables["deal_book"].where(code_in("kind", kind)).withColumn(
        "ac_branch", branch_code("branch")
    )


def _with_customer(deposits: DataFrame, tables: Mapping[str, DataFrame],
                   with_mobile: bool) -> DataFrame:
    """Joins term deposits to the customer file; deposits of unknown customers drop out.

    The day's deposits are usually few next to the customer file.  They are stored once,
    so Spark sees their size and needs no shuffle of the customer file for them.
    """
    customers = tables["customer_live"].select(
        F.col("customer"), F.col("name").alias("_customer_name"), "mobile"
    )
    day = materialized(deposits.select(
        "ac_branch", "deal_id", "cust_no", "category", "amount", "open_date", "mat_date", "rate",
        "int_amount", "tax_amount", "cust_ref", "ccy", "bank_date"))
    joined = day.join(customers, F.col("cust_no") == F.col("customer"), "inner")
    cols = [
        "ac_branch",
        F.col("deal_id").alias("mmid"),
        F.col("cust_no").alias("custno"),
        F.col("_customer_name").alias("name"),
        "category",
        F.col("amount").alias("amountpr"),
        "open_date",
        "mat_date",
        "rate",
        "int_amount",
        "tax_amount",
        "cust_ref",
        F.col("ccy").alias("currency"),
    ]
    if with_mobile:
        cols.append("mobile")
    cols.append("bank_date")
    return joined.select(*cols)


def fixed_deposits_opened(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Term deposits opened in the last two days and not liquidated, with customer names."""
    d = deals(tables, "MM").where(
        recent("bank_date", as_of)
        & recent("open_date", as_of)
        & code_is_not("status", LIQUIDATED)
    )
    return _with_customer(d, tables, with_mobile=False)


def fixed_deposits_maturing(tables: Mapping[str, DataFrame], as_of: datetime,
                            days: int = MATURING_DAYS) -> DataFrame:
    """Term deposits maturing within ten days, including those already matured, with the
    customer's mobile; soonest first."""
    d = deals(tables, "MM").where(
        recent("bank_date", as_of)
        & (F.col("mat_date") <= shifted(as_of, days))
        & code_is_not("status", LIQUIDATED)
    )
    return _with_customer(d, tables, with_mobile=True)


def letters_of_credit_expired(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Letters of credit whose system expiry is two or more days past, outside the head
    office."""
    d = deals(tables, "LC").where(
        recent("bank_date", as_of)
        & (F.col("system_exp") <= shifted(as_of, -2))
        & (F.col("ac_branch") != HEAD_OFFICE)
    )
    return d.select(
        "ac_branch",
        F.col("deal_id").alias("id"),
        "lc_no",
        "cust_no",
        "cust_name",
        "benef",
        F.col("open_date").alias("issue_date"),
        F.col("system_exp").alias("lc_expiry_date"),
        F.col("mat_date").alias("system_exp_date"),
        F.col("close_date").alias("history_exp_date"),
        "ccy",
        F.col("amount").alias("lc_amount"),
        F.col("liab_amount").alias("lc_liab_amount"),
    )


def acceptances_maturing(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Distinct acceptance drawings maturing from yesterday to a week ahead, outside the
    head office.  The snapshot must be strictly within the last two days."""
    d = deals(tables, "DR").where(
        code_in("type", "AC")
        & F.col("mat_date").between(shifted(as_of, -1), shifted(as_of, 7))
        & (F.col("bank_date") > shifted(as_of, -2))
        & (F.col("ac_branch") != HEAD_OFFICE)
    )
    return d.select(
        "ac_branch",
        F.col("deal_id").alias("id"),
        "ccy",
        "cust_no",
        "draw_acc",
        "cust_name",
        "type",
        F.col("mat_date").alias("expiry_date"),
        F.col("ref_no").alias("lc_no"),
        F.col("prov_amt").alias("provision_amount"),
        F.col("amount").alias("drawing_amount"),
    ).distinct()


def guarantees_expired(tables: Mapping[str, DataFrame], as_of: datetime) -> DataFrame:
    """Live guarantees whose maturity date is yesterday or earlier, outside the head
    office.  The maturity counts by its day."""
    d = deals(tables, "MD").where(
        F.col("status").isNull()
        & day_at_most("mat_date", as_of - timedelta(days=1))
        & recent("bank_date", as_of)
        & (F.col("ac_branch") != HEAD_OFFICE)
    )
    return d.select(
        "ac_branch",
        F.col("deal_id").alias("id"),
        "cust_no",
        "cust_name",
        "amount",
        "md_limit",
        "ref_no",
        "department",
        F.col("mat_date").alias("expiry_date"),
        "ccy",
        "prov_amt",
        "type",
    )
