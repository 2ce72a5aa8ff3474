"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyledger.llm.batches import keeps_only_result, stored


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (long columns ``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Paths
    shrink to stars in a number of rounds that grows with the logarithm of
    their length. Each round is written to the shared folder.
    """

    def towards_least(links: DataFrame) -> DataFrame:
        """``links`` (a, b) with the smallest of each ``a`` and its neighbours."""
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        return links.join(least, "a").withColumn("least", F.least("a", "least"))

    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links"
    )
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = towards_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smaller = towards_least(larger)
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smaller.select("a", F.col("least").alias("b"))
        )
        edges = stored(smaller.filter("a <> b").distinct(), "links")
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def spanning_links(size: int, pairs) -> list[tuple[int, int]]:
    """Of ``pairs`` among ``size`` nodes, as many as connect the same nodes without a cycle."""
    parent = list(range(size))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b))
    return kept
