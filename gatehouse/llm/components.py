"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.config import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links (u, v): each u with the smallest node it is linked to."""
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _stars_of_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest one near it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    nearest = _to_smallest(both).select("u", F.least("u", "m").alias("m"))
    return (both.join(nearest, "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _stars_of_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    nearest = _to_smallest(links)
    moved = (links.join(nearest, "u").where("v > m")
             .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return moved.unionByName(nearest.withColumnRenamed("m", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for linked nodes.

    ``links`` has two columns of one orderable type; order and repetition don't
    matter, links of a node with itself or with nothing are ignored.  Links are
    rewired until all nodes of a component point at its smallest: the number of
    passes grows with the logarithm of the longest chain, and each pass keeps at
    most one link per link before it.
    """
    a, b = links.columns
    current = materialize(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())

    def state(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, now = None, state(current)
    while now != before and now[0]:
        current = materialize(_stars_of_smaller(_stars_of_larger(current)))
        before, now = now, state(current)
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
