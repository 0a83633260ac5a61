"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; component is its smallest node.

    Alternates the large-star and small-star steps: every node hands its
    neighbours to the smallest node it knows, until each component is a star
    around its smallest member.  The number of links never grows and the
    number of rounds is logarithmic, however long the chains are.  A node with
    many neighbours is a skewed join key, never one group in one task.  Links
    with a null end and links of a node to itself are ignored; a graph without
    links gives no rows.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = stored(both.where(F.col("v") > F.col("u")).join(low, "u")
                       .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        handed = (large.join(low, "u").where(F.col("v") != F.col("low"))
                  .select(F.col("v").alias("u"), F.col("low").alias("v")))
        edges = stored(handed.unionByName(low.withColumnRenamed("low", "v")).distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
        before = state
    roots = edges.select("v").distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
