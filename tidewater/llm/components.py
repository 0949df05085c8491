"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_dir


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to its smallest neighbour.

    With ``larger``, only neighbours above the node move; otherwise the node and
    those below it do. Minima are aggregated before the join, so a node with
    very many links is no burden to a single task.
    """
    if larger:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = both.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = down.groupBy("node").agg(F.min("other").alias("least"))
        moved = down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select("node", "least"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``, the smallest node that every linked node reaches.

    Returns ``node, component`` for nodes with a link to another node; the
    smallest node of a component is in it too. Links with a null end are
    ignored. The graph shrinks to stars by alternating rounds, each written to
    the shared checkpoint folder, until a round changes nothing.
    """
    shared_dir(links.sparkSession)
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    before = state(links)
    while True:
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
        after = state(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "component").union(links.select("b", "b").distinct())
