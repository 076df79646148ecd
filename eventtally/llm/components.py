"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventtally.llm.tables import free, staged


def _pull(edges: DataFrame, onto: DataFrame) -> DataFrame:
    """Points the far ends ``b`` of each ``a`` at the smallest node that ``onto`` gives for ``a``."""
    return edges.join(onto, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node's larger neighbours are pointed at its
    smallest neighbour, then its smaller ones. A node with very many links only ever contributes a
    minimum, and each link moves on its own. Every round is staged, so the lineage stays short.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges, before = staged(links.where("a <> b").select(*down).distinct(), "links"), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = _pull(both.where("b > a"), least).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = _pull(large, least).unionAll(least.select("a", F.col("least").alias("b")))
        last, edges = edges, staged(small.where("a <> b").select(*down).distinct(), "links")
        free(last)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct()
    found = edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots.select("b", "b"))
    found = staged(found, "components")
    free(edges)
    return found
