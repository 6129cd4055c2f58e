"""Connected components of a graph given as links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round puts the nodes in a new random order, every node moves to the
    first among itself and its neighbours, and links follow.  That leaves a
    fixed share of the nodes on average, whatever the graph looks like, so the
    rounds grow with the logarithm of its size.  A hub's neighbours are reduced
    by a partial minimum before they are shuffled.  Links with a null end are
    ignored; no links give an empty result.
    """
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component")).limit(0)
    turn = 0
    while not links.isEmpty():

        def place(node: Column, turn: int = turn) -> Column:
            return F.struct(F.xxhash64(node, F.lit(turn)).alias("place"), node.alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(place(F.col("b"))).alias("first"))
        moves = stored(first.select("node", F.least("first", place(F.col("node")))["node"].alias("to")), "moves")
        if turn == 0:
            labels = moves.select("node", F.col("to").alias("component"))
        else:
            step = moves.select(F.col("node").alias("component"), "to")
            labels = labels.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            labels = stored(labels, "labels")
        ends = (F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(
            links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b")
            .where(F.col("to_a") != F.col("to_b"))
            .select(*ends)
            .distinct(),
            "links",
        )
        turn += 1
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
