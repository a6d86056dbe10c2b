"""Scoring features computed continuously as requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.plans.stores import request_feature_frame
from reelcast.session import run_path
from reelcast.streaming.common import read_batches, run_until_caught_up, table_stream, write_batch


def stream_request_features(spark: SparkSession, requests: DataFrame, output: str, checkpoint: str):
    """Features of each newly delivered request, written once per (request_id, line_no).

    All lines of a delivery arrive in one micro-batch. Lines already seen (a request delivered
    again) are dropped by a keyed de-duplication whose state is part of the checkpoint.
    """
    fresh = requests.dropDuplicates(["request_id", "line_no"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(request_feature_frame(batch), output, batch_id)

    return run_until_caught_up(fresh.writeStream.foreachBatch(emit), checkpoint)


def request_features_stream(spark: SparkSession, root: str) -> DataFrame:
    """forecast_requests read as a stream; the feature rows written so far."""
    base = run_path(spark, "request_features_stream", root)
    stream_request_features(spark, table_stream(spark, root, "forecast_requests"), f"{base}/out", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/out").drop("batch_id")
