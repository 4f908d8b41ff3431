"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.corpus import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) of every linked node; the root is the smallest node that links lead to.

    Every round hangs a node's larger neighbours on its smallest neighbour, then
    its smaller ones. Long chains shorten by half or more each time, no node's
    neighbours are ever gathered, and the rounds end when nothing moves. Links
    that already form stars take one round.
    """
    edges = saved(links.where(F.col(a) != F.col(b))
                  .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state = _state(edges)
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(edges.select("lo", "hi"))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(nearest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
                 .distinct())
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = saved(large.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                      .unionAll(lowest).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionAll(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
