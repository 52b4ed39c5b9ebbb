"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.frames import checkpointed


def _nearest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour; the node itself where that is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    mixed: Column = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns); component is the smallest node reachable.

    Alternates two rewirings until nothing changes: larger neighbours are hung
    on a node's smallest neighbour, then smaller ones are.  Every link yields at
    most one link per step, so a node with very many neighbours makes no more
    rows than it has, and the depth shrinks geometrically.  Links with a null
    end and links from a node to itself are left out.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    pairs = checkpointed(pairs.distinct())
    before = None
    while (now := _state(pairs)) != before and now[0]:
        before = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = checkpointed(small.unionByName(low.withColumnRenamed("low", "b")).distinct())
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
