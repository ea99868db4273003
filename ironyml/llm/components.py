"""Connected components of large graphs, without gathering one in a task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ironyml.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; ``links`` holds ``a, b``.

    The component is its smallest node. Each round points all neighbours of a
    node, first the larger then the smaller ones, at the smallest of them
    (large-star and small-star), until every node points straight at its
    component's smallest. Links of a node to itself and repeated ones are
    harmless; nodes without links to others are not returned.
    """
    links = staged(_downward(links.select("a", "b")), "links")
    before = None
    while True:
        links = staged(_small_star(_large_star(links)), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _downward(links: DataFrame) -> DataFrame:
    """Every link once, from its larger node ``a`` to its smaller ``b``."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a > b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    larger = both.where("b > a").join(smallest, "a", "left")
    return _downward(larger.select(F.col("b").alias("a"), F.coalesce("m", "a").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(smallest.select("a", F.col("m").alias("b"))))
