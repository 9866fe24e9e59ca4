"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.stage import materialize


def connected_components(links: DataFrame, left: str, right: str, purpose: str = "components") -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its smallest node.

    Each round draws a new random order of the nodes, and every node joins the first of itself
    and its neighbours in that order. Joined nodes become one and links inside them vanish,
    so each round leaves a fraction of the links, for long chains as for stars. What a round
    reads was written by the round before, so a lost executor never sends work back further.
    No group of nodes or links is gathered in one place: a node with very many links is a
    minimum that is combined before the shuffle, and a join that adaptive execution may split.

    Links may repeat and may point either way. Links with a null end are ignored; a link from
    a node to itself makes it known but joins nothing.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    open_links = materialize(ends.union(ends.select("b", "a")).distinct(), purpose)
    rounds: list[DataFrame] = []
    while not rounds or not open_links.isEmpty():
        place = lambda node: F.struct(F.xxhash64(F.lit(len(rounds)), node).alias("place"), node.alias("node"))
        nearest = open_links.groupBy("a").agg(F.min(place(F.col("b"))).alias("first"))
        joined = materialize(nearest.select("a", F.least("first", place(F.col("a")))["node"].alias("into")), purpose)
        rounds.append(joined)
        open_links = materialize(
            open_links.join(joined, "a").select(F.col("into").alias("from"), F.col("b").alias("a"))
            .join(joined, "a").select(F.col("from").alias("a"), F.col("into").alias("b"))
            .where("a != b").distinct(), purpose)
    roots = rounds.pop()
    for joined in reversed(rounds):
        later = roots.select(F.col("a").alias("into"), F.col("into").alias("root"))
        roots = joined.join(later, "into", "left").select("a", F.coalesce("root", "into").alias("into"))
    roots = materialize(roots, purpose)
    names = roots.groupBy("into").agg(F.min("a").alias("component"))
    return roots.join(names, "into").select(F.col("a").alias("node"), "component")
