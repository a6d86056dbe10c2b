"""Store sales jobs: current store-day rows, window features, imputation and the nine scoring
features, over the named tables ``store_sales`` and ``forecast_requests`` under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.operators import imputation
from reelcast.operators.latest import latest_per_key, read_current, upsert_batches
from reelcast.operators.timeseries import (forward_fill_global, ranked_order,
                                           with_window_features)
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table

STORE_DAY = ["store_id", "sale_date"]
# Preference among reports of one store-day: latest arrival, then greatest sales, then customers.
REPORT_PREFERENCE = ["submitted_at", "sales", "customers"]
WINDOW_COLUMNS = ["Sales_Lag1", "Sales_MA7", "Sales_MA30"]
CALENDAR_COLUMNS = ["day_of_week", "month", "year"]
CATEGORY_COLUMNS = ["store_type", "assortment"]
# Reports that one task sorts, on average.
SORTED_ROWS = 250_000


def current_store_days(sales: DataFrame, shuffle_by=()) -> DataFrame:
    """One current row per (store_id, sale_date) from reports, re-sends and corrections."""
    return latest_per_key(sales, STORE_DAY, REPORT_PREFERENCE, shuffle_by)


def windowed_store_days(sales: DataFrame) -> DataFrame:
    """Current rows with their window features. Both steps share one shuffle by store and sort the rows there, in
    tasks small enough to do so in memory."""
    parts = max(sales.sparkSession.sparkContext.defaultParallelism, -(-sales.count() // SORTED_ROWS))
    return store_window_frame(current_store_days(sales, [parts, "store_id"]))


def store_window_frame(current: DataFrame) -> DataFrame:
    """Current rows with Sales_Lag1, Sales_MA7 and Sales_MA30 per store (no imputation)."""
    return with_window_features(current, "store_id", "sale_date", "sales")


def fit_store_fills(windowed: DataFrame, exact: bool = True) -> dict:
    """What replaces a missing value in each feature column, over all stores at once: the median of
    numbers, the mode of categories, 0 where a column has no values."""
    numeric = CALENDAR_COLUMNS + WINDOW_COLUMNS
    medians = (imputation.exact_medians if exact else imputation.approx_medians)(windowed, numeric)
    modes = imputation.modes(windowed, CATEGORY_COLUMNS)
    return {c: 0.0 if v is None else float(v) for c, v in medians.items()} | {
        c: "0" if v is None else v for c, v in modes.items()}


def fill_store_features(windowed: DataFrame, fills: dict, keep=()) -> DataFrame:
    """The nine features with missing values replaced; numeric columns become double."""
    df = windowed.withColumns({c: F.col(c).cast("double") for c in CALENDAR_COLUMNS + WINDOW_COLUMNS})
    df = imputation.fill_values(df, fills)
    return df.select(F.col("store_id").alias("Store"), F.col("sale_date").alias("Date"),
                     F.col("day_of_week").alias("DayOfWeek"), F.col("month").alias("Month"),
                     F.col("year").alias("Year"), F.col("store_type").alias("StoreType"),
                     F.col("assortment").alias("Assortment"), *WINDOW_COLUMNS, *keep)


def impute_store_features(windowed: DataFrame, exact: bool = True, keep=()) -> DataFrame:
    """The nine features, filled with medians and modes of the same rows."""
    return fill_store_features(windowed, fit_store_fills(windowed, exact), keep)


def _sales(spark, root):
    return read_table(spark, root, "store_sales")


def store_sales_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per store and day, from a stored table that takes in the reports of each year as a batch."""
    table = scratch_path(spark, "store_sales_current")
    reports = _sales(spark, root)
    upsert_batches(reports.withColumn("batch", F.year("submitted_at")), table, "batch", STORE_DAY, REPORT_PREFERENCE)
    return read_current(spark, table, STORE_DAY, REPORT_PREFERENCE, reports.columns)


def _windowed(spark, root):
    return windowed_store_days(_sales(spark, root))


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """All store_sales rows with their position by store, date and arrival (nulls last)."""
    return ranked_order(_sales(spark, root), ["store_id", "sale_date", "submitted_at"])


def lag_feature(spark: SparkSession, root: str) -> DataFrame:
    """Previous day-row's sales of the same store."""
    return _windowed(spark, root).select(*STORE_DAY, "sales", "Sales_Lag1")


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean sales of the previous 7 and 30 day-rows of the same store."""
    return _windowed(spark, root).select(*STORE_DAY, "sales", "Sales_MA7", "Sales_MA30")


def store_window_features(spark: SparkSession, root: str) -> DataFrame:
    """Lag and moving averages before any imputation."""
    return _windowed(spark, root).select(*STORE_DAY, "sales", *WINDOW_COLUMNS)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Last present sales value carried down the (store, date) order, across stores."""
    cur = current_store_days(_sales(spark, root)).select(*STORE_DAY, "sales")
    return forward_fill_global(cur, "store_id", "sale_date", "sales", "sales_filled")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Window features with nulls filled by each column's exact median over all stores."""
    df = store_window_features(spark, root).select(*STORE_DAY, *WINDOW_COLUMNS).persist()
    return imputation.fill_values(df, imputation.exact_medians(df, WINDOW_COLUMNS))


def impute_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Window features with nulls filled by an approximate median (one bounded-memory pass)."""
    df = store_window_features(spark, root).select(*STORE_DAY, *WINDOW_COLUMNS).persist()
    return imputation.fill_values(df, imputation.approx_medians(df, WINDOW_COLUMNS))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Store type and assortment with nulls filled by the most frequent value."""
    df = current_store_days(_sales(spark, root)).select(*STORE_DAY, *CATEGORY_COLUMNS).persist()
    return imputation.fill_values(df, imputation.modes(df, CATEGORY_COLUMNS))


def fill_constant(spark: SparkSession, root: str) -> DataFrame:
    """Window features and sales with every remaining null set to 0."""
    df = store_window_features(spark, root)
    return imputation.fill_constant(df, ["sales", *WINDOW_COLUMNS])


def store_features(spark: SparkSession, root: str) -> DataFrame:
    """The nine scoring features for every store-day of the sales history, imputed."""
    return impute_store_features(_windowed(spark, root).persist())


# ---- scoring requests -------------------------------------------------------------------------

REQUEST_NUMERIC = ["store_id", "day_of_week", "month", "year"] + WINDOW_COLUMNS


def request_feature_frame(requests: DataFrame) -> DataFrame:
    """The nine features per (request_id, line_no), each request standing alone.

    Rows are distributed once by request_id; de-duplication, the per-store windows inside a
    request and the per-request medians and modes all reuse that distribution. A request holds
    at most a few hundred lines, so every window is small whatever the table size.
    """
    df = requests.repartition("request_id").dropDuplicates(["request_id", "line_no"])
    w = (Window.partitionBy("request_id", "store_id")
         .orderBy(F.col("sale_date").asc_nulls_last(), F.col("line_no").asc()))
    feats = {"Sales_Lag1": F.lag("sales", 1).over(w),
             "Sales_MA7": F.when(F.count("sales").over(w.rowsBetween(-7, -1)) == 7,
                                 F.avg("sales").over(w.rowsBetween(-7, -1))),
             "Sales_MA30": F.when(F.count("sales").over(w.rowsBetween(-30, -1)) == 30,
                                  F.avg("sales").over(w.rowsBetween(-30, -1)))}
    df = df.withColumns({k: F.when(F.col("store_id").isNotNull(), v).cast("double") for k, v in feats.items()})
    req = Window.partitionBy("request_id")
    fills = {c: F.coalesce(F.col(c).cast("double"), F.median(F.col(c).cast("double")).over(req), F.lit(0.0))
             for c in REQUEST_NUMERIC}
    fills.update({c: F.coalesce(F.col(c), F.mode(F.col(c), True).over(req), F.lit("0"))
                  for c in CATEGORY_COLUMNS})
    df = df.withColumns(fills)
    return df.select("request_id", "line_no", F.col("store_id").alias("Store"),
                     F.col("day_of_week").alias("DayOfWeek"), F.col("month").alias("Month"),
                     F.col("year").alias("Year"), F.col("store_type").alias("StoreType"),
                     F.col("assortment").alias("Assortment"), *WINDOW_COLUMNS)


def request_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring features for each line of each request."""
    return request_feature_frame(read_table(spark, root, "forecast_requests"))
