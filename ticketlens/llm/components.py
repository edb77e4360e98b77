"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node in ``links`` (``a``, ``b``): two nodes have one root if links connect them.

    In each turn every node moves to that neighbour, or itself, whose hash is
    smallest, and the links follow.  A hash serves two turns, after which a hub
    and all around it are one node; a new one then shrinks what is left by a
    steady factor, whatever the shape of the graph.  A hub's links are combined
    before the shuffle.
    """
    moves, turn = [], 0
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(F.lit(turn // 2), c).alias("by"), F.col(c).alias("node"))
        move = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("best"))
        move = saved(move.select("node", F.least("best", order("node")).getField("node").alias("to")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        links = saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        turn += 1
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = moves[0].withColumnRenamed("to", "root")
    for move in moves[1:]:
        step = move.select(F.col("node").alias("root"), "to")
        roots = roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return saved(roots, "roots")


def add_links(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``roots`` (from ``connected_components``, None at first) after further links: only the roots that these join are looked at."""
    if roots is None:
        return connected_components(links)
    for end in ("a", "b"):
        links = links.join(roots.withColumnRenamed("node", end), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    joined = connected_components(links)
    moved = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return saved(moved.union(joined.join(roots.select("node"), "node", "left_anti")), "roots")
