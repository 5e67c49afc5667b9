"""Connected components of a graph of links, as DataFrame joins and aggregates.

Each round hangs every node's larger neighbours on the smallest node in sight
(the large star), then does the same for its smaller neighbours (the small
star), until nothing moves. That takes a number of rounds that grows with the
logarithm of the longest chain. Between rounds the links are written to the
shared checkpoint folder, so no round repeats the ones before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm import tables


def _downward(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links from the larger to the smaller end."""
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    return ends.distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("low").alias("seen")).union(links.select("high", "low"))
    smallest = both.groupBy("node").agg(F.min("seen").alias("root"))
    return _downward(links.join(smallest, links["low"] == smallest["node"]).select("high", "root"), "high", "root")


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
    moved = links.join(smallest, links["high"] == smallest["node"]).select("low", "root")
    return _downward(moved.union(smallest.select("node", "root")), "low", "root")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` joins column ``a`` to column ``b``, in either direction, repeats
    and self-links allowed. A component's smallest node has no row of its own,
    nor has a node without links; links with a null end join nothing.
    """
    spark = links.sparkSession
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("high", "low")))
    links = tables.materialize(spark, _downward(links, a, b), "links")
    before, now = None, links.select(state).first()
    while now != before:
        links = tables.materialize(spark, _small_star(_large_star(links)), "links")
        before, now = now, links.select(state).first()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
