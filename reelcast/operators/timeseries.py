"""Keyed time-series features: ordering, lags, trailing moving averages and forward fill.

Windows are partitioned by the series key. After merging reports to one row per key and day, a
series holds at most one row per calendar day, so even the largest series stays bounded by the
length of the history, not by the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.sources.tables import written

# Rows of a range that one task fills.
PART_ROWS = 100_000


def series_window(key: str, order: str, tiebreak=None):
    order_cols = [F.col(order).asc_nulls_last()] + ([F.col(tiebreak).asc_nulls_last()] if tiebreak else [])
    return Window.partitionBy(key).orderBy(*order_cols)


def lag_value(value: str, w, n: int = 1):
    """Value of the row ``n`` rows earlier in the series, whatever the date gap."""
    return F.lag(value, n).over(w)


def trailing_mean(value: str, w, n: int):
    """Mean of the ``n`` previous rows (current excluded); null unless all ``n`` exist and are
    non-null."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def with_window_features(df: DataFrame, key: str = "store_id", order: str = "sale_date",
                         value: str = "sales", tiebreak=None, lag_name="Sales_Lag1",
                         ma=((7, "Sales_MA7"), (30, "Sales_MA30"))) -> DataFrame:
    """Add the lag and moving averages of ``value`` within each series (one shuffle)."""
    w = series_window(key, order, tiebreak)
    cols = {lag_name: lag_value(value, w).cast("double")}
    cols.update({name: trailing_mean(value, w, n).cast("double") for n, name in ma})
    return df.withColumns(cols)


def in_sorted_parts(df: DataFrame, sort_cols, parts: int) -> DataFrame:
    """The rows sorted over ``parts`` ranges of ``sort_cols`` (nulls last), with __part and, ascending in it, __place.

    They are written once and read from there, because a second sort could cut the ranges at other places.
    """
    order = [F.col(c).asc_nulls_last() for c in sort_cols]
    return written(df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumns(
        {"__part": F.spark_partition_id(), "__place": F.monotonically_increasing_id()}), "sorted_rows")


def ranked_order(df: DataFrame, sort_cols, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """All rows with their 1-based position in ascending order of ``sort_cols`` (nulls last).

    A range-partitioned sort spreads the rows over tasks; each row's position is its offset
    within its sorted partition plus the sizes of the partitions before it, whose (one per
    partition) counts are the only thing gathered. Rows equal in every sort column may take their
    positions in any order.
    """
    sorted_df = in_sorted_parts(df, sort_cols, partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    offsets = sizes.select("__part", "__first", (F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"))
    out = sorted_df.join(F.broadcast(offsets), "__part")
    rank = F.coalesce(F.col("__off"), F.lit(0)) + (F.col("__place") - F.col("__first")) + F.lit(1)
    return out.select(rank.cast("bigint").alias(rank_col), *df.columns)


def forward_fill_global(df: DataFrame, key: str, order: str, value: str, out: str, part_rows: int = PART_ROWS) -> DataFrame:
    """Carry the last non-null ``value`` down the table ordered by (key, order), across keys.

    A parallel prefix scan: the table is cut into ranges of (key, order) of about ``part_rows`` rows, so one key can
    span several tasks and none grows with the table. Each range is filled by itself, and its last
    non-null value is carried into the ranges after it through a table with one row per range.
    """
    parts = in_sorted_parts(df, [key, order], max(1, -(-df.count() // part_rows)))
    filled = F.last(value, ignorenulls=True).over(
        Window.partitionBy("__part").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0))
    tails = parts.groupBy("__part").agg(F.max(F.when(F.col(value).isNotNull(), F.struct("__place", F.col(value).alias("value")))).alias("tail"))
    carry = tails.select("__part", F.last("tail.value", ignorenulls=True).over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    return parts.withColumn("__fill", filled).join(carry, "__part").select(
        *df.columns, F.coalesce("__fill", "__carry").cast("double").alias(out))
