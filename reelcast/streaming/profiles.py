"""Person profiles kept current as film rows arrive.

Each arriving micro-batch passes the film cleaning steps and is reduced to one row per (role, key):
the trailing and lifetime counts and the ten most recent films, which is all that the twelve measures
need. Only these rows are merged with the stored ones of the same keys. Counts are combined before
the shuffle and each task passes on ten films of a key at most, so the shared empty billing slot costs
no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.operators.profiles import history_counts, top_n_per_group
from reelcast.plans import films as steps
from reelcast.session import run_path
from reelcast.sources.tables import read_table
from reelcast.streaming.common import (latest_batch_rows, read_batches, run_until_caught_up,
                                       table_stream, write_batch)

KEYS = ["role", "key"]
TOP = max(presets.RECENT_NS)
COUNTS = [f"last_{n}year_count" for n in presets.TRAILING_YEARS] + ["lifetime_count"]


def profile_state(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """Counts and ``newest`` (the most recent films, newest first) of each key in ``rows``."""
    # Entries sort by age, then by film_id, as recency does.
    entry = F.struct(F.datediff(F.lit(as_of), "release_date").alias("age"), "film_id",
                     F.col("OpeningDay_adjusted").alias("value"))
    newest = top_n_per_group(rows, KEYS, TOP).groupBy(*KEYS).agg(F.array_sort(F.collect_list(entry)).alias("newest"))
    return newest.join(history_counts(rows, KEYS, as_of), KEYS).select(*KEYS, "newest", *COUNTS)


def merged_state(before: DataFrame, arrived: DataFrame) -> DataFrame:
    """The state of the keys in ``arrived`` after their stored state took up the new films."""
    touched = before.join(arrived.select(*KEYS), KEYS, "left_semi").select(*arrived.columns)
    newest = F.slice(F.array_sort(F.flatten(F.collect_list("newest"))), 1, TOP)
    return touched.union(arrived).groupBy(*KEYS).agg(newest.alias("newest"), *[F.sum(c).alias(c) for c in COUNTS])


def stream_profiles(spark: SparkSession, films: DataFrame, inflation: DataFrame, as_of: dt.date,
                    output: str, checkpoint: str):
    """Update the profiles of the keys each micro-batch touches.

    Their new state is written per batch, and the latest row of each key is the current one. A batch
    that is repeated after a failure starts from the batches before it, so no film counts twice.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = steps.role_rows(steps.with_cast_slots(steps.clean_films(batch, inflation))).persist()
        state = profile_state(rows, as_of)
        if batch_id:
            stored = read_batches(spark, output).where(F.col("batch_id") < batch_id)
            state = merged_state(latest_batch_rows(stored, KEYS), state)
        write_batch(state, output, batch_id)
        rows.unpersist()

    return run_until_caught_up(films.writeStream.foreachBatch(merge), checkpoint)


def current_profiles(spark: SparkSession, output: str) -> DataFrame:
    """The current profile of each (role, key), columns in the profile order."""
    state = latest_batch_rows(read_batches(spark, output), KEYS)
    values = F.col("newest.value")

    def mean(n: int):
        recent = F.slice(values, 1, n)
        return F.aggregate(recent, F.lit(0.0), lambda total, v: total + v) / F.size(recent)

    return state.select(*KEYS, values[0].alias("last_collection"),
                        *[mean(n).alias(f"last_{n}_mean") for n in presets.RECENT_NS], *COUNTS)


def entity_profile_incremental(spark: SparkSession, root: str, as_of: dt.date = presets.DEFAULT_AS_OF) -> DataFrame:
    """films read as a stream and folded into stored profiles; the current profiles. A later call goes on
    where this one stopped."""
    base = run_path(spark, "entity_profile_incremental", root, as_of)
    stream_profiles(spark, table_stream(spark, root, "films"), read_table(spark, root, "inflation_multipliers"),
                    as_of, f"{base}/out", f"{base}/checkpoint")
    return current_profiles(spark, f"{base}/out")
