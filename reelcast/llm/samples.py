"""Bounded amounts of text: samples to fit small models to, and batches for Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Documents in a batch for a Python worker; texts are long, so Spark's default of 10,000 takes much memory.
BATCH_ROWS = 1000


def use_text_batches(spark: SparkSession) -> None:
    """Lower the session's batch size for Python workers to ``BATCH_ROWS`` where it is larger."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name, "0")) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def labelled_sample(labelled: DataFrame, label: str, id_column: str, max_rows: int) -> DataFrame:
    """The documents with a 0/1 label, those of ``max_rows`` ids at most, taken by a hash of the id.

    Only ids are ranked, so no text moves for the choice. Documents without an id are left out.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    ids = usable.select(F.col(id_column).alias("__id")).where("__id IS NOT NULL").distinct()
    chosen = ids.orderBy(F.xxhash64("__id"), "__id").limit(max_rows)
    return usable.join(F.broadcast(chosen), F.col(id_column) == F.col("__id"), "left_semi")
