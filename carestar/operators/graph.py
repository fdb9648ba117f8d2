"""Connected components as DataFrame iterations, without a limit on their number.

Links are contracted by alternating star steps: every node's neighbours are linked to the
smallest node the node knows. Trees flatten quickly (a chain of n nodes in about log n
rounds), each step is a partial aggregate and a join, and no group's pairs are listed.
Each round's links are written out, cutting lineage; the loop ends when a round changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("to", "node")).toDF("node", "to")
    least = both.groupBy("node").agg(F.min("to").alias("_m")).select("node", F.least("node", "_m").alias("_m"))
    return both.where(F.col("to") > F.col("node")).join(least, "node").select(
        F.col("to").alias("node"), F.col("_m").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("_m"))
    moved = links.join(least, "node").where(F.col("to") != F.col("_m")).select(
        F.col("to").alias("node"), F.col("_m").alias("to"))
    return moved.union(least.toDF("node", "to")).distinct()


def linked_components(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for every node that appears in ``links`` with another one.

    ``links`` has two columns of nodes; the component is its smallest node. ``stage``
    writes a DataFrame to a shared folder and returns it read back.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()

    before = state(links)
    while True:
        links = stage(_small_star(_large_star(links)))
        after = state(links)
        if after == before:
            return links.withColumnRenamed("to", "component")
        before = after


def connected_components(nodes: DataFrame, edges: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for nodes such as emails that link through hubs such as phones.

    ``nodes`` has a column ``node``; ``edges`` has ``node`` and ``hub``. Every node of a hub
    is linked to the hub's smallest node, never to all others.
    """
    edges = stage(edges.select("node", "hub").distinct())
    first = edges.groupBy("hub").agg(F.min("node").alias("to"))
    found = linked_components(edges.join(first, "hub").select("node", "to"), stage)
    return nodes.select("node").distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def chain_ends(links: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, end): where following each node's link to the next node ends.

    ``links`` has each ``node`` once, with the node ``to`` which it leads, and no circles.
    Every round doubles the steps taken so far.
    """
    ends = stage(links.select("node", F.col("to").alias("end")))
    while True:
        further = ends.select(F.col("node").alias("end"), F.col("end").alias("_next"))
        found = stage(ends.join(further, "end", "left").select("node", F.coalesce("_next", "end").alias("end"), "_next"))
        if found.where("_next is not null").isEmpty():
            return found.select("node", "end")
        ends = found.select("node", "end")
