"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the least one around it.

    Either the neighbours larger than the node move, or the others and the node itself.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked node can reach: node, root.

    ``links`` has columns a and b of one ordered type, in any direction and with
    repeats. Nodes without a link to another node don't appear. Every round links
    nodes to smaller ones until each component is a star around its least node;
    the number of rounds grows with the logarithm of the component size.
    """
    current = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct())
    state = None
    while True:
        current = stored(_star(_star(current, larger=True), larger=False))
        seen = current.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = seen
