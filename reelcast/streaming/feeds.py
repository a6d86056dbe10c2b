"""Film feed files ingested as their lines land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.session import run_path
from reelcast.sources.csv import ingest_feed_lines
from reelcast.streaming.common import read_batches, run_until_caught_up, table_stream, write_batch


def stream_feed_lines(spark: SparkSession, lines: DataFrame, base: str, checkpoint: str):
    """Parse landing feed lines continuously.

    Each micro-batch stores its header lines first, then parses its data lines against every
    header stored so far (a header arrives with or before its file's data). Good rows and
    quarantined lines go to their own sinks; lines delivered twice are dropped by a keyed
    de-duplication held in the checkpoint.
    """
    fresh = lines.dropDuplicates(["file_id", "line_no"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.where(F.col("line_no") == 1), f"{base}/headers", batch_id)
        headers = read_batches(spark, f"{base}/headers", batch.schema).drop("batch_id")
        parsed = ingest_feed_lines(batch.where(F.col("line_no") > 1), header_lines=headers)
        write_batch(parsed.rows, f"{base}/rows", batch_id)
        write_batch(parsed.quarantine, f"{base}/quarantine", batch_id)
        batch.unpersist()

    return run_until_caught_up(fresh.writeStream.foreachBatch(emit), checkpoint)


def film_feed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """film_feed_lines read as a stream; the parsed film rows written so far."""
    base = run_path(spark, "film_feed_ingest_stream", root)
    stream_feed_lines(spark, table_stream(spark, root, "film_feed_lines"), base, f"{base}/checkpoint")
    return read_batches(spark, f"{base}/rows").drop("batch_id")
