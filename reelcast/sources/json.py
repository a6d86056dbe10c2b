"""JSON-lines sinks and their read-back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_json_records(df: DataFrame, path: str, partition_by=None, compression: str = "none") -> None:
    """One JSON object per row, as JSON lines (null fields left out)."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
