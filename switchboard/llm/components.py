"""Connected components of a table of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.llm.store import discard, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns a and b, long): columns node and root.

    Each round points every node to the smallest root among its own and its
    neighbours' and then to the root of that root, so long chains shrink by
    more than half. Every round is a written table, which replaces the one before.
    """
    edges = stored(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
                   .distinct(), "edges")
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root"))
    roots, before = stored(roots, "roots"), None
    while True:
        # a sum of all roots falls with every change and stands still at the end
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if now == before:
            discard(edges)
            return roots
        before = now
        near = edges.join(roots, edges["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        best = roots.join(near, roots["node"] == near["a"]).select(
            "node", "root", F.least("root", "near").alias("best"))
        # roots hear of the best of those below them
        heard = best.groupBy(F.col("root").alias("top")).agg(F.min("best").alias("heard"))
        nearer = stored(best.join(heard, F.col("best") == F.col("top"), "left").select(
            "node", F.least("best", "heard").alias("root")), "roots")
        discard(roots)
        roots = nearer
