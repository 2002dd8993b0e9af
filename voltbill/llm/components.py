"""Connected components of an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltbill.session import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) with the smallest node they reach.

    Returns ``node, root`` for every node that isn't a root itself.  Alternates
    two star contractions: each node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it knows.  The number of passes
    grows with the logarithm of the longest chain, and a node with very many
    neighbours only ever meets one aggregated row.  Each pass is written to the
    shared work folder, so a lost executor doesn't restart the whole chain.
    An empty table gives an empty result; loops and repeated edges are ignored.
    """
    current = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = _digest(current)
    while before[0]:
        current = stage(_small_star(_large_star(current)), "links")
        after = _digest(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    handed = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]
