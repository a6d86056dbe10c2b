"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, computed once and written to the shared scratch folder.

    Later jobs read the files, so the loss of an executor does not repeat the work before them.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and self-links do not matter,
    and links with a null end are ignored. The result has a row (node, component) for each node with
    a link to another one. Every round links the neighbours of each node to its smallest one, which
    never adds links and needs a number of rounds that grows with the logarithm of the longest path.
    Minima are kept as tables of their own, so that a node with very many links is joined in parts.
    """
    star = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), purpose)
    before = None
    while True:
        state = star.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state[0] == 0 or state == before:
            return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                star.select("b", "b").distinct())
        before = state
        both = star.union(star.select("b", "a"))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), purpose)
        large = stored(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .distinct(), purpose)
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), purpose)
        moved = large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = stored(moved.union(lowest).distinct(), purpose)
