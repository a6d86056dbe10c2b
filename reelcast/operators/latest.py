"""Current-row merging: one row per key chosen by an ordered preference.

The choice is a ``max`` over a struct whose fields are the preference columns followed by all
remaining columns (nulls compare lowest). That makes it an associative, commutative and
idempotent reduction:

* the result does not depend on row order, and exact re-sends change nothing;
* merging a table batch by batch gives the same rows as one pass, which is what the upsert
  helpers below rely on.

Spark sorts rows by key to reduce structs. Few rows share a key, so reducing them before the shuffle as well would sort
the whole table once more, in tasks as large as the input files. Rows are therefore shuffled first and sorted once.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources.tables import publish, published


def latest_per_key(df: DataFrame, keys, prefer, shuffle_by=()) -> DataFrame:
    """One row per key: greatest ``prefer`` columns first (nulls lowest), then the rest.

    Rows are shuffled by the keys, or as ``shuffle_by`` says: by some of the keys, which later steps on them reuse,
    after a number of partitions if that is to be fixed.
    """
    keys, prefer = list(keys), list(prefer)
    rest = [c for c in df.columns if c not in keys and c not in prefer]
    winner = F.max(F.struct(*[F.col(c) for c in prefer + rest])).alias("__w")
    out = df.repartition(*(shuffle_by or keys)).groupBy(*keys).agg(winner)
    return out.select(*[F.col(c) if c in keys else F.col(f"__w.{c}").alias(c) for c in df.columns])


def upsert_batches(df: DataFrame, table_path: str, batch_column: str, keys, prefer) -> None:
    """Merge one or more batches into the stored current table at ``table_path``, in one job.

    Each batch's winners are written under ``batch_id=<id>``; writing the same batch id again replaces that folder,
    so re-applying a batch changes nothing. Readers reduce the stored batches with the same rule
    (:func:`read_current`), and :func:`compact_current` folds them into one base so reads stay cheap.
    """
    batches = df.withColumnRenamed(batch_column, "batch_id")
    (latest_per_key(batches, ["batch_id", *keys], prefer).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{table_path}/batches"))


def upsert_batch(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int, keys, prefer) -> None:
    """Merge one batch into the stored current table, as :func:`upsert_batches` does."""
    latest_per_key(batch, keys, prefer).write.mode("overwrite").parquet(f"{table_path}/batches/batch_id={int(batch_id)}")


def read_current(spark: SparkSession, table_path: str, keys, prefer, columns=None) -> DataFrame:
    """The current table: its base, if it was compacted, and all stored batches, reduced to one row per key."""
    base, batches = published(spark, f"{table_path}/bases"), f"{table_path}/batches"
    frames = [spark.read.parquet(base)] if base else []
    if not base or _has_batches(spark, batches):
        frames.append(spark.read.option("basePath", batches).parquet(f"{batches}/batch_id=*").drop("batch_id"))
    stored = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return latest_per_key(stored.select(*(columns or stored.columns)), keys, prefer)


def _has_batches(spark: SparkSession, batches: str) -> bool:
    try:
        spark.read.parquet(f"{batches}/batch_id=*")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def compact_current(spark: SparkSession, table_path: str, keys, prefer) -> list[str]:
    """Fold the base and every stored batch into a new base, and return the folders that it makes superfluous.

    The base lies apart from the batches, so later ones can take any id. Folders that still exist are read as well,
    which changes nothing, because the reduction is idempotent; the owner of the table can remove them, unless a
    batch was written to them since.
    """
    before = published(spark, f"{table_path}/bases")
    files = read_batches(spark, table_path).inputFiles() if _has_batches(spark, f"{table_path}/batches") else []
    base = f"{table_path}/bases/{uuid.uuid4().hex}"
    read_current(spark, table_path, keys, prefer).write.parquet(base)
    publish(spark, f"{table_path}/bases", base)
    return sorted({file.rpartition("/")[0] for file in files} | ({before} if before else set()))


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/batches/batch_id=*")
