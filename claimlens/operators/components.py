"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.sources.scratch import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``); the least node names its component.

    Works by contraction into stars: in turn, every node hands its larger
    neighbours, then its smaller ones, to the least node that it knows. Paths
    shrink geometrically, so few rounds suffice whatever the graph's diameter.
    It ends when a round changes no edge; each round's edges are stored, so a
    lost executor repeats no earlier round. Nodes are of any type that can be
    ordered; edges with a null end are left out, and an edge from a node to
    itself only makes that node known.
    """
    known = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = stored(known.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(inner.union(least).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    nodes = known.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), digest).first())
