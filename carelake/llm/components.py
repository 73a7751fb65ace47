"""Connected components of a graph that is only ever held as a distributed table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.text import discard, saved_at
from carelake.session import work_dir


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least of them or the node itself."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = edges.join(least, "a")
    if larger_only:
        near = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        near = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return near.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node it reaches, for all nodes with links.

    ``edges`` holds pairs ``a``, ``b`` of longs in any direction. Rounds of linking larger,
    then smaller neighbours to the least one known end, after a logarithmic number, in
    stars around the least nodes.
    """
    spark, path = edges.sparkSession, work_dir(edges.sparkSession, "links")
    stars = saved_at(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), path)
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        done, path = path, work_dir(spark, "links")
        stars = saved_at(_to_least(_to_least(both, larger_only=True), larger_only=False), path)
        discard(spark, done)
