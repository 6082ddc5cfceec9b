"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.storage import stored


def _nearer(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of each node to the smallest of all."""
    both = links if not larger else links.unionByName(links.select(F.col("low").alias("high"),
                                                                   F.col("high").alias("low")))
    near = both.toDF("node", "other")
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = near.join(least, "node")
    if larger:
        moved = moved.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("node", "other")).alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` (two columns of ids) as node and component, the smallest id that can be
    reached. Nodes without links and the smallest ones themselves are left out.

    Each turn hangs larger neighbours, then smaller ones, on the smallest known node,
    until all components are stars. The turns grow with the logarithm of the longest
    path, and a node's neighbours are never gathered in one place.
    """
    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        links = stored(_nearer(_nearer(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum("low"), F.sum(F.xxhash64("high", "low") % 2**31)).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now
