"""Connected components of a graph given by its links, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlake.warehouse import Warehouse


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link neighbours to the smallest of them: larger ones (large) or smaller ones and the node."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = down.unionAll(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else down
    least = around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    near = around.join(least, "a")
    if large:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, tables: Warehouse, name: str) -> DataFrame:
    """``node, component`` for all nodes with links; a component is named by its smallest node.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered. Each step is stored
    in ``tables``, so that a lost executor doesn't repeat all of them.
    """
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    links = tables.write(links.where("a != b").distinct(), "scratch", f"{name}_0")
    before, step = state(links), 0
    while before[0]:
        step += 1
        links = tables.write(_star(_star(links, large=True), large=False), "scratch", f"{name}_{step}")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
