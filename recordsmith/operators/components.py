"""Connected components of a graph that is stored as a table of edges."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith.session import workspace_dir


def _lead_to_roots(pairs: DataFrame) -> bool:
    """Whether every node hangs below one other, which hangs below none."""
    ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).union(pairs.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")).filter("above > 1 or above = 1 and below = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that is not a root.

    ``edges`` has ``a`` and ``b`` of one orderable type. Every round hangs the
    neighbours of a node below the smallest of them, first the larger ones, then
    the smaller ones, until all edges lead to roots. The number of rounds grows
    with the logarithm of a component's width. Smallest neighbours are
    aggregated before they move, and stored, so that Spark can split the edges
    of a hub over several tasks when it joins them.
    """
    pairs = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    spark, folder = edges.sparkSession, f"{workspace_dir(edges.sparkSession)}/components-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        """Written and read again: a checkpoint would keep what the optimizer knows of all rounds, which slows it down."""
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    pairs, nth = stored(pairs, "edges"), 0
    while not _lead_to_roots(pairs):
        nth += 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), f"least-{nth}")
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        kept = pairs.join(least, "a").select("a", F.col("low").alias("b")).filter("a <> b")
        pairs = larger.union(kept).distinct()
        lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
        smaller = pairs.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
        pairs = stored(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct(), f"pairs-{nth}")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
