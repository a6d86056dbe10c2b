"""Continuous upsert of store reports into the current store-day table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcast.operators.latest import read_current, upsert_batch
from reelcast.plans.stores import REPORT_PREFERENCE, STORE_DAY
from reelcast.session import run_path
from reelcast.streaming.common import run_until_caught_up, table_stream


def upsert_store_reports(spark: SparkSession, reports: DataFrame, table: str, checkpoint: str):
    """Merge each micro-batch of reports into the stored current table at ``table``.

    Late reports older than the stored one and re-sends change nothing, because the merge keeps
    the greatest (submitted_at, sales, customers, ...) per store-day.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, table, batch, batch_id, STORE_DAY, REPORT_PREFERENCE)

    return run_until_caught_up(reports.writeStream.foreachBatch(merge), checkpoint)


def current_table(spark: SparkSession, table: str, columns) -> DataFrame:
    return read_current(spark, table, STORE_DAY, REPORT_PREFERENCE, columns)


def store_sales_current_stream(spark: SparkSession, root: str) -> DataFrame:
    """store_sales read as a stream and upserted into a current table; the table afterwards."""
    reports = table_stream(spark, root, "store_sales")
    base = run_path(spark, "store_sales_current_stream", root)
    upsert_store_reports(spark, reports, f"{base}/table", f"{base}/checkpoint")
    return current_table(spark, f"{base}/table", reports.columns)
