"""Trees and cycles in a table where every row points to at most one other, such as a manager.

Pointers double their reach each round, so chains of any length take a
logarithmic number of rounds. Each round is a join on the pointer, written to
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def cycles(links: DataFrame) -> DataFrame:
    """For rows ``(node, up)``, those on a cycle, as ``(node, cycle)``: the cycle's smallest node.

    Nodes are unique; an ``up`` that is null or no node leads nowhere. Pointers
    that run off a top drop out. Once a round loses none, all that are left lead
    to cycles, and after as many steps as there are such rows, each is on one.
    """
    shared_dir(links.sparkSession)
    ahead = links.where("up is not null").select("node", F.col("up").alias("to"), F.least("node", "up").alias("least")).checkpoint()
    steps, before, left = 1, -1, ahead.count()
    while left and (left != before or steps < left):
        further = ahead.toDF("to", "beyond", "least_beyond")
        ahead = ahead.join(further, "to").select("node", F.col("beyond").alias("to"), F.least("least", "least_beyond").alias("least")).checkpoint()
        steps, before, left = 2 * steps, left, ahead.count()
    return ahead.join(ahead.select(F.col("to").alias("node")).distinct(), "node").select("node", F.col("least").alias("cycle"))


def sums_below(tree: DataFrame, values: list[str]) -> DataFrame:
    """Add ``below_<value>`` to rows ``(node, up, *values)`` without cycles: its sum over all nodes below, at any depth.

    After round k a node knows its sum down to depth 2**k, and its pointer is as far
    up; the next round adds what the nodes pointing to it know.
    """
    shared_dir(tree.sparkSession)
    zero = lambda value: F.lit(0).cast(tree.schema[value].dataType)
    state = tree.select("node", F.col("up").alias("far"), *values, *[zero(v).alias(f"below_{v}") for v in values]).checkpoint()
    while not state.where("far is not null").isEmpty():
        gained = state.where("far is not null").groupBy(F.col("far").alias("node")).agg(*[F.sum(F.col(v) + F.col(f"below_{v}")).alias(f"more_{v}") for v in values])
        above = state.select(F.col("node").alias("far"), F.col("far").alias("farther"))
        added = [(F.col(f"below_{v}") + F.coalesce(f"more_{v}", zero(v))).alias(f"below_{v}") for v in values]
        state = state.join(gained, "node", "left").join(above, "far", "left").select("node", F.col("farther").alias("far"), *values, *added).checkpoint()
    return tree.join(state.select("node", *[f"below_{v}" for v in values]), "node")


def nearest_above(links: DataFrame, value: str) -> DataFrame:
    """For rows ``(node, up, value)``, the value of the nearest row at or above each that has one.

    Returns ``node``, ``value`` and ``source``, the row it comes from, where there is one.
    """
    shared_dir(links.sparkSession)
    known = links.where(F.col(value).isNotNull()).select("node", value, F.col("node").alias("source")).checkpoint()
    waiting = links.where(F.col(value).isNull() & F.col("up").isNotNull()).select("node", "up").checkpoint()
    before, left = -1, waiting.count()
    while left and left != before:
        state = known.withColumnRenamed("node", "up").unionByName(waiting.select(F.col("node").alias("up"), F.col("up").alias("next")), allowMissingColumns=True)
        moved = waiting.join(state, "up").checkpoint()
        known = known.unionByName(moved.where("source is not null").select("node", value, "source"))
        waiting = moved.where("next is not null").select("node", F.col("next").alias("up"))
        before, left = left, waiting.count()
    return known
