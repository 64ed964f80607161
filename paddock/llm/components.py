"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (``a``, ``b``).

    Alternating star contraction: every node hands its larger neighbours to its smallest one, then
    its smaller ones, until only stars around the smallest ids are left. The number of rounds grows
    with the logarithm of the graph; every round is stored, so lost executors cost one round.
    """
    edges = stored(_ordered(links), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("low")
        )
        large = both.join(least, F.col("a") == F.col("node")).where("b > a").select(
            F.col("low").alias("a"), "b"
        )
        large = _ordered(large)
        down = large.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        small = large.join(down, F.col("b") == F.col("node")).select(F.col("low").alias("a"), F.col("a").alias("b"))
        edges = stored(_ordered(small.union(down.select(F.col("low").alias("a"), F.col("node").alias("b")))), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component")).union(
        edges.select("a", F.col("a").alias("component")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the smaller to the larger id, without loops."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
