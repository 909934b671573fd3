"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import cut


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, root).

    ``links`` has the columns ``a`` and ``b``; nodes are integers. Each pass hangs
    the larger neighbours of every node on its smallest neighbour, then the smaller
    ones, until nothing moves. Chains halve with each pass, and no pass makes more
    links than there were. Every pass is written to the checkpoint folder.
    """
    links = _ordered(links)
    state = None
    while True:
        links = cut(_hang(_hang(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Links every node's larger, or smaller, neighbours to the smallest of them all."""
    if larger:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    moved = links.join(smallest, links["a"] == smallest["node"])
    if larger:
        return _ordered(moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    return _ordered(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
