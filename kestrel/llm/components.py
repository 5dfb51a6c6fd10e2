"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.staging import Staging


def connected_components(edges: DataFrame, staging: Staging, name: str) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``, long), where
    the component is its smallest node.

    Alternates two steps that keep the components: each node hands its larger
    neighbours to its smallest one, then each node hands its smaller neighbours
    to the smallest.  It ends with one star per component, after a number of
    rounds that grows with the logarithm of the graph.  Each round is written,
    so a lost executor costs one round.
    """
    smaller = F.least("a", "b").alias("low")
    larger = F.greatest("a", "b").alias("high")
    pairs = edges.filter("a <> b").select(smaller, larger).distinct()
    pairs = staging.save(pairs, f"{name}-0")
    before, turn = None, 0
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.col("low").cast("decimal(38,0)")),
                          F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = pairs.select(F.col("low").alias("u"), F.col("high").alias("v")).unionByName(
            pairs.select(F.col("high").alias("u"), F.col("low").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = (both.filter("v > u").join(least, "u").filter("m <> v")
                .select(F.col("m").alias("low"), F.col("v").alias("high")).distinct())
        root = wide.groupBy("high").agg(F.min("low").alias("m"))
        near = wide.join(root, "high")
        narrow = near.select(F.col("m").alias("low"), "high").unionByName(
            near.filter("low <> m").select(F.col("m").alias("low"), F.col("low").alias("high"))).distinct()
        pairs = staging.save(narrow, f"{name}-{turn}")
        staging.drop(f"{name}-{turn - 1}")
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
