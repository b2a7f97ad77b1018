"""Connected components of a graph given as a table of links, by alternating star contractions.

Every step is a minimum per node and a join, so a node with very many links is combined before it is shuffled, and
no part of the graph passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefeed.llm.frames import stored


def _stars(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours, then its smaller ones, to the smallest node it knows of."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    upward = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()
    least = upward.groupBy("high").agg(F.min("low").alias("root"))
    pairs = upward.join(least, "high").select(F.explode(F.array(
        F.struct("high", F.col("root").alias("low")),
        F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("link"))
    return pairs.select("link.*").where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links`` (two columns) that are not the smallest of their component.

    ``component`` is that smallest node. Links may repeat and run either way; a link with a null end, or from a node
    to itself, is ignored.
    """
    ends = [F.col(c) for c in links.columns]
    links = stored(links.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
                   .where(ends[0] != ends[1]).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state or not found[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state, links = found, stored(_stars(links), "links")
