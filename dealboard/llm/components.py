"""Connected components of a link table, as joins and small aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealboard.session import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked ``node`` to its ``root``, the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``. Alternating star contractions
    (large star, small star) link each node ever closer to its root; the number of passes
    grows with the logarithm of the longest chain. Each pass is written to the session's
    shared folder, which cuts the lineage and survives lost executors.
    """
    spark = links.sparkSession
    run_dir = new_run_dir(spark, "components")
    stars = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    before = None
    for step in range(1_000):
        stars.where("high > low").distinct().write.parquet(f"{run_dir}/pass-{step}")
        stars = spark.read.parquet(f"{run_dir}/pass-{step}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                stars.select(F.col("low"), F.col("low")).distinct()
            )
        before = state
        stars = _small_star(_large_star(stars))
    raise RuntimeError("the components did not settle")


def _large_star(stars: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest neighbour."""
    both = stars.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
        stars.select(F.col("low"), F.col("high"))
    )
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (
        both.where("near > node")
        .join(least, "node")
        .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
    )


def _small_star(stars: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least)
