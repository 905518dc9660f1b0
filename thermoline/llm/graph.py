"""Groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoline.sources.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each end of ``links (a, b)``; a component is named by its smallest node.

    Each pass takes the smallest name among a node's neighbours and then the
    name that this one has itself, so long chains close in few passes.  A node
    with very many links is pre-aggregated before it is shuffled, and both sides
    of each join are plain shuffles, which Spark can split.
    """
    edges = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct().checkpoint()
    names = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = edges.join(names.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        lower = near.agg(F.min("component").alias("near")).join(names, "node")
        lower = lower.select("node", F.least("near", "component").alias("next"), "component")
        above = names.select(F.col("node").alias("next"), F.col("component").alias("above"))
        found = lower.join(above, "next", "left").select(
            "node", F.least("next", "above").alias("component"), (F.least("next", "above") < F.col("component")).alias("moved")
        )
        found = stored(found, "components")
        names = found.select("node", "component")
        if not found.filter("moved").take(1):
            return names
