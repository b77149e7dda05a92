"""Connected components of a graph given as links between ids.

Alternates two steps that tie the neighbours of a node to the smallest id among them: first its
larger neighbours, then the smaller ones and the node itself. A component ends as a star around its smallest
id, after a number of rounds that grows with the logarithm of the longest path.
A node's neighbours are never gathered, so a node may have any number of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import ensure_checkpoint_dir


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(least, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest id) for all nodes of ``links`` (a, b); nodes without a link are not in it."""
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = ends.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        ends = _tie_smaller(_tie_larger(ends)).checkpoint()
    roots = ends.select(F.col("b").alias("node")).distinct()
    return ends.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
