"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has ``a`` and ``b`` of one orderable type, in either order and
    possibly repeated; links to itself and nulls are ignored.  Returns
    ``node`` and ``component``.

    Every round points each node at the smallest of its neighbours, first from
    the larger side and then from the smaller one, until only stars around the
    smallest nodes are left.  Neighbours are never gathered in one place:
    minima are aggregated before the shuffle and joined back.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(),
                   "component-links")
    state = None
    while True:
        # Larger neighbours of a node move to the smallest neighbour of that node.
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("least")) \
            .select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
        moved = edges.select(F.col("a").alias("far"), F.col("b").alias("centre")) \
            .join(least, "centre").select(F.col("far").alias("a"), F.col("least").alias("b"))
        # Smaller neighbours of a node, and the node, move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("least"))
        joined = moved.join(least, "a")
        edges = stored(joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .union(joined.select("a", "least").toDF("a", "b")).distinct(),
                       "component-links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
