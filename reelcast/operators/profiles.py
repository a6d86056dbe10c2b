"""Per-entity history profiles: most recent values, recent means, trailing and lifetime counts.

The profile of a key is built from two aggregations that both tolerate a key holding a large
share of the rows (such as the shared empty billing slot):

* counts are a plain grouped aggregation, combined map-side before the shuffle;
* recent values need only the newest ``max(ns)`` rows per key. A ``row_number() <= n`` filter
  lets Spark insert a partial group limit before the shuffle, so no more than n rows per key
  and map task are moved, and the final window sees a bounded number of rows.

The two results share their partitioning on the key and are joined without another shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcast import presets


def recency_window(keys, date_col: str = "release_date", tiebreak: str = "film_id"):
    """Newest first; on equal dates the lower ``tiebreak`` counts as more recent."""
    return Window.partitionBy(*keys).orderBy(F.col(date_col).desc(), F.col(tiebreak).asc())


def top_n_per_group(df: DataFrame, keys, n: int, date_col: str = "release_date",
                    tiebreak: str = "film_id", rank_col: str = "recency") -> DataFrame:
    """The ``n`` most recent rows of each key, with their 1-based recency rank."""
    return (df.withColumn(rank_col, F.row_number().over(recency_window(keys, date_col, tiebreak)))
            .where(F.col(rank_col) <= n))


def in_trailing_years(date_col: str, as_of: dt.date, years: int) -> Column:
    """as_of - 365 * years days < date <= as_of."""
    d = F.col(date_col)
    return (d > F.date_sub(F.lit(as_of), 365 * years)) & (d <= F.lit(as_of))


def recent_values(df: DataFrame, keys, value: str, ns=None, date_col: str = "release_date",
                  tiebreak: str = "film_id", prefix: str = "") -> DataFrame:
    """last_collection and last_{n}_mean per key (mean of all rows when fewer than n)."""
    ns = presets.RECENT_NS if ns is None else ns
    top = top_n_per_group(df, keys, max(ns), date_col, tiebreak, "__rn")
    rn, v = F.col("__rn"), F.col(value)
    aggs = [F.max(F.when(rn == 1, v)).alias(f"{prefix}last_collection")]
    aggs += [F.avg(F.when(rn <= n, v)).alias(f"{prefix}last_{n}_mean") for n in ns]
    return top.groupBy(*keys).agg(*aggs)


def history_counts(df: DataFrame, keys, as_of: dt.date, years=None, date_col: str = "release_date",
                   prefix: str = "", trailing: bool = True, lifetime: bool = True) -> DataFrame:
    """last_{n}year_count per key (0 when none) and lifetime_count (all rows, future included)."""
    years = presets.TRAILING_YEARS if years is None else years
    aggs = []
    if trailing:
        aggs += [F.count_if(in_trailing_years(date_col, as_of, n)).cast("bigint")
                 .alias(f"{prefix}last_{n}year_count") for n in years]
    if lifetime:
        aggs.append(F.count(F.lit(1)).cast("bigint").alias(f"{prefix}lifetime_count"))
    return df.groupBy(*keys).agg(*aggs)


def entity_profile(df: DataFrame, keys, as_of: dt.date, value: str = "OpeningDay_adjusted",
                   date_col: str = "release_date", tiebreak: str = "film_id", prefix: str = "",
                   ns=None, years=None) -> DataFrame:
    """The 12 profile measures per key, in the order of ``presets.PROFILE_MEASURES``."""
    keys = list(keys)
    recent = recent_values(df, keys, value, ns, date_col, tiebreak, prefix)
    counts = history_counts(df, keys, as_of, years, date_col, prefix)
    ns = presets.RECENT_NS if ns is None else ns
    years = presets.TRAILING_YEARS if years is None else years
    measures = ([f"{prefix}last_collection"] + [f"{prefix}last_{n}_mean" for n in ns]
                + [f"{prefix}last_{n}year_count" for n in years] + [f"{prefix}lifetime_count"])
    return recent.join(counts, keys, "inner").select(*keys, *measures)
