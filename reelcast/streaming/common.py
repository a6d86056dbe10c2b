"""Stream sources over named tables and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources.tables import table_path


# Size of the new files that one micro-batch takes in. Each batch has fixed costs (state, commits, output files),
# so their number has to follow the size of the data and not the number of files.
BATCH_BYTES = 1 << 30
# Keys seen so far are kept on disk, within a fixed share of memory, because their number grows with the stream.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, root: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read a named table under ``root``, one file or a folder of them, as a stream (new files of about
    ``batch_bytes`` per micro-batch); the schema is the table's own."""
    schema = spark.read.parquet(table_path(root, name)).schema
    # Spark streams a single file only if its path is written as a pattern.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
            .parquet(table_path(root, f"{{{name}}}")))


def folder_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Read Parquet files landing anywhere under ``folder`` as a stream."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's output; a replay of the same batch id replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batch folders of a sink, without the batch_id column unless ``schema`` names it."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def run_until_caught_up(writer, checkpoint: str):
    """Start a query that processes everything available, then stops; return it finished."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        conf.set(name, value)
    try:  # the query keeps the settings that it starts with
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    q.awaitTermination()
    return q


def latest_batch_rows(df: DataFrame, keys) -> DataFrame:
    """For changelog sinks: each key's row from its greatest batch_id."""
    rest = [c for c in df.columns if c not in keys and c != "batch_id"]
    w = df.groupBy(*keys).agg(F.max(F.struct(F.col("batch_id").cast("long").alias("batch_id"), *rest)).alias("__w"))
    return w.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in rest])
