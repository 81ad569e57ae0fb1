"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import materialize


def _attach(links: DataFrame, smaller: bool) -> DataFrame:
    """Link each node's larger (or smaller and own) neighbours to its smallest one."""
    if smaller:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    met = near.join(least, "a")
    if smaller:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    else:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of nodes; returns ``node`` and ``component``, its smallest node.

    Nodes without a link to another node are left out; repeated links and links to oneself
    change nothing, and links with a null are ignored. Each round writes the remaining links
    to shared storage, and their number of rounds grows with the logarithm of the longest
    chain.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = materialize(_attach(_attach(links, smaller=False), smaller=True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
