"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.sources.storage import stored


def _state(links: DataFrame) -> tuple:
    """Row count and two independent checksums: equal states are equal link sets."""
    return tuple(
        links.agg(
            F.count(F.lit(1)),
            F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0)),
            F.coalesce(F.sum(F.hash("b", "a").cast("long")), F.lit(0)),
        ).first()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``vertex, component`` for every vertex in ``links``; the component is its smallest vertex.

    Any orderable vertex type works (numbers, texts, structs).  Links with a
    null end and links of a vertex to itself are ignored, so a vertex without
    other links is absent from the result.

    Alternates the large-star and small-star steps: each vertex hands the
    smallest vertex in its neighbourhood first to its larger, then to its
    smaller neighbours.  The links shrink to one star per component in a
    number of rounds that grows with the logarithm of the longest path, and
    the loop ends only when a round changes nothing.  Minima are aggregated
    before the shuffle and stored before they are joined, so adaptive
    execution can split the links of a very busy vertex.
    """
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))
    )
    edges = stored(edges.distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m")), "links")
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = stored(larger.distinct(), "links")
        low = stored(larger.groupBy("a").agg(F.min("b").alias("m")), "links")
        smaller = larger.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.unionByName(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)
