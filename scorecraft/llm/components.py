"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller ones,
    are tied to the least node around it. Each round is stored, so a lost executor repeats little.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def tied(pairs: DataFrame) -> DataFrame:
        """Tie each node's neighbours ``b`` and the node itself to the least of them."""
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a").select("a", "b", "least")

    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "0")
    seen, step = None, 0
    while True:
        step += 1
        both = now.union(now.select("b", "a"))
        larger = tied(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        smaller = tied(larger.where("a != b"))
        now = stored(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .union(smaller.select("a", F.col("least").alias("b"))).where("a != b").distinct(), str(step))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        seen = state
