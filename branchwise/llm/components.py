"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node with a link in ``links`` (columns a, b).

    Each round gives a node the smallest root among its neighbours and itself, then the
    root of that root, until no root changes.  A node with very many links adds one row
    for each link and task to the aggregate, never one group to one task.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots, both["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots["node"] == near["a"]).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        up = roots.select(F.col("node").alias("at"), F.col("root").alias("above"))
        after = stored(lower.join(up, lower["root"] == up["at"]).select("node", "was", F.least("root", "above").alias("root")))
        roots = after.select("node", "root")
        if after.where("root <> was").isEmpty():
            return roots
