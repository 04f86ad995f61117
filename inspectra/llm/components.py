"""Connected components of a large link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inspectra.llm.shared import rejoin, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node of ``links(a, b)`` with the smallest node reachable from it: ``(node, component)``.

    Large-star and small-star steps alternate until the links no longer
    change; each node then points at its component's smallest node.  Both steps
    only take a minimum per node and join it back, so no neighbourhood is ever
    gathered in one place.  NULL ends are ignored; a link of a node to itself
    names that node.
    """
    edges = stored(
        links.where("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        # Large star: every larger neighbour of a node points at the node's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = rejoin(both.where("b >= a"), least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
        # Small star: every smaller neighbour, and the node itself, point at the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = rejoin(large, least, ["a"]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        before = state
