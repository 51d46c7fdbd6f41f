"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from courierbook.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``edges`` (a, b); root is the component's smallest node.

    Each round hangs the larger neighbours of a node below its smallest
    neighbour, then does the same with the smaller neighbours, until every
    component is a star around its smallest node. The number of rounds grows
    with the logarithm of the component size. Neighbour minima are aggregated
    before the shuffle and joined back, so a node with very many neighbours is
    never gathered in one place. Rounds are staged on shared storage.
    """
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct())
    links, before = stage(links, "components"), None
    while True:
        both = links.unionAll(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = (both.where("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(lowest, "node")
        links = stage(smaller.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("e")).select("e.node", "e.root").where("node <> root").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if now == before:
            return links
        before = now
