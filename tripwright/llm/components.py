"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.storage import written


def _state(links: DataFrame):
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (long). Returns ``node`` and ``component``.
    Alternates two steps until nothing changes: larger neighbours move to a node's
    smallest neighbour, then so do the smaller ones. Each step is an aggregation
    and a join, so a node with very many links is never gathered in one task, and
    the number of steps grows with the logarithm of the longest chain. Rows with a
    null on either side are no links; no links give no rows.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, _state(links)
    while now != before and now[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        # A root's own links to smaller nodes are kept by those nodes' larger neighbours.
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"),
                                                    F.col("m").alias("b")))).alias("x"))
                 .select("x.a", "x.b").where("a <> b").distinct())
        links = written(small, "links")
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
