"""Named tables stored as Parquet under one folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import scratch_path


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows from a new table in the shared folder: later jobs plan a plain scan of it."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, folder: str, path: str) -> None:
    """Make ``path`` the current output of a job; readers keep the earlier one until this row is there."""
    row = spark.createDataFrame([(path,)], "path string").withColumn("published_at", F.current_timestamp())
    row.coalesce(1).write.mode("append").parquet(f"{folder}/published")


def published(spark: SparkSession, folder: str) -> str | None:
    """The path published last in a job's folder; None if there is none."""
    try:
        row = spark.read.schema("path string, published_at timestamp").parquet(f"{folder}/published").orderBy(F.desc("published_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row["path"]
