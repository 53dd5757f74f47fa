"""Connected components of a link table by alternating star contractions.

Each round joins links to the smallest neighbour of their end, so a component becomes a
star around its smallest id after a number of rounds that grows with the logarithm of its
size. Minima are combined before the shuffle, and each round is written to the checkpoint
folder, so the plan stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node (only its smaller ones, or all) to the smallest of them."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = seen.join(smallest, "a")
    if both_ways:  # larger neighbours move to the smallest; the node's own link to it comes from its other side
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has the columns ``a`` and ``b``; returns ``node`` and ``component``, its smallest node.

    Nodes without a link to another node are not listed. Null ends and repeated links have
    no effect.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = state
        links = _contract(_contract(links, both_ways=True), both_ways=False).checkpoint()
