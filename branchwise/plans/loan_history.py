"""The history of each loan's terms: what applied from when to when, and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from branchwise.sources.schemas import SOURCE_SCHEMAS

NOT_TERMS = ("contract", "bank_date", "outstanding_amt", "closed_date")
TERMS = [c for c in SOURCE_SCHEMAS["loan_snapshots"].fieldNames() if c not in NOT_TERMS]


def _periods(rows: DataFrame) -> DataFrame:
    """Periods of equal terms from rows that each stand for ``n_snapshots`` snapshots from ``valid_from`` on.

    A row with a ``period_no`` is a contract's open period; later ones count on from it.
    """
    terms = F.struct(*TERMS)
    by_date = Window.partitionBy("contract").orderBy("valid_from", *TERMS)
    new = ~terms.eqNullSafe(F.lag(terms).over(by_date))
    runs = rows.withColumn("new", new.cast("int")).withColumn("run", F.sum("new").over(by_date))
    periods = runs.groupBy("contract", "run", *TERMS).agg(
        F.min("valid_from").alias("valid_from"), F.sum("n_snapshots").alias("n_snapshots"),
        F.max("period_no").alias("open_no"), F.max("changed").alias("open_changed"))
    in_order = Window.partitionBy("contract").orderBy("run")
    first_no = F.coalesce(F.max("open_no").over(Window.partitionBy("contract")), F.lit(1))
    before = F.lag(terms).over(in_order)
    differ = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in TERMS]))
    return periods.select(
        "contract", (first_no + F.col("run") - 1).alias("period_no"), "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
        "n_snapshots", F.when(before.isNotNull(), differ).otherwise(F.coalesce("open_changed", F.array().cast("array<string>"))).alias("changed"), *TERMS)


def loan_history(snapshots: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per contract and period in which its terms stayed equal.

    ``history`` is an earlier result to extend with ``snapshots``, which must be later than those
    it was built from.  Only the open period of each contract is looked at again; ended ones stay
    as they are.  Days without a snapshot don't end a period, and terms that return begin a new
    one.
    """
    rows = snapshots.select("contract", F.col("bank_date").alias("valid_from"), F.lit(1).cast("bigint").alias("n_snapshots"), *TERMS)
    if history is None:
        return _periods(rows.withColumns({"period_no": F.lit(None).cast("bigint"), "changed": F.lit(None).cast("array<string>")}))
    still_open = history.where("valid_to is null").drop("valid_to")
    return history.where("valid_to is not null").unionByName(_periods(still_open.unionByName(rows, allowMissingColumns=True)))
