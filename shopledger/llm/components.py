"""Connected components of a large graph by repeated stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.common import saved


def star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang neighbours on the smallest one: those above the node, or with ``small`` those below it and the node."""
    if small:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.min("v").alias("m"))
    found = near.join(least.withColumn("m", F.least("u", "m")), "u")
    moved = found.where("v <> m" if small else "v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    return moved.union(least.select(F.col("m").alias("a"), F.col("u").alias("b"))).distinct() if small else moved.distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternating large and small stars shorten all paths until every node hangs
    on its component's smallest node. Minima are aggregated before the joins,
    so a node with very many neighbours is no single task's work.
    """
    edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while True:
        roots = edges.select(F.col("a").alias("b")).distinct()
        flat = edges.join(roots, "b", "left_semi").isEmpty() and edges.groupBy("b").count().where("count > 1").isEmpty()
        if flat:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")) \
                .union(edges.select("a", "a").distinct())
        edges = saved(star(star(edges, False), True), "edges")
