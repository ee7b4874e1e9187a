"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``: long).

    A component is named by its smallest node.  Stars are contracted in turns:
    each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until every node hangs on its component's name.
    That takes about log(n) turns, and only minima per node are aggregated, so
    a node with very many links costs no task more than its share.  Links with
    a null end and links of a node with itself are ignored; without links the
    result is empty.
    """
    edges = scratch.keep(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = scratch.keep(both.groupBy("u").agg(F.min("v").alias("m")), "neighbours")
        wide = (both.join(least, "u").where("v > u")
                .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        wide = scratch.keep(wide, "wide")
        least_below = scratch.keep(wide.groupBy("u").agg(F.min("v").alias("m")), "below")
        near = (wide.join(least_below, "u")
                .select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                          F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
                .select("e.*").where("u <> v").distinct())
        near = scratch.keep(near, "near")
        scratch.drop(edges, least, wide, least_below)
        edges = near
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if seen == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state = seen
