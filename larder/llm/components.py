"""Connected components of very large undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the ``a``-``b`` edges; the component is its smallest node.

    Alternating large-star and small-star steps: each node hands its neighbours to the
    smallest one it knows, first the larger neighbours, then the others.  The steps keep
    components intact, never add edges beyond a node's own degree, and end in stars.
    Every step is checkpointed, so that lost executors cost one step.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct().checkpoint()
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where(F.col("u") != F.col("v")).distinct().checkpoint()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(lowest.select("u", F.col("m").alias("v")))
        edges = small.where(F.col("u") != F.col("v")).distinct().checkpoint()
        before, mark = mark, _fingerprint(edges)
        if before == mark:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).head()
    return row[0], row[1]
