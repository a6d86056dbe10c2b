"""Store sales forecasts: a forest regressor learned from the store history is saved with all that
scoring needs, judged on held-out days, and used for forecast requests and for the week ahead."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.operators.modeling import training_layout
from reelcast.operators.profiles import top_n_per_group
from reelcast.operators.ranking import holdout_size
from reelcast.plans.stores import (CATEGORY_COLUMNS, current_store_days, fill_store_features, fit_store_fills,
                                   request_feature_frame, windowed_store_days)
from reelcast.session import run_path, scratch_path
from reelcast.sources.json import read_json_records, write_json_records
from reelcast.sources.tables import read_table, written

CATEGORICAL = ["StoreType", "Assortment"]
# Days of history that the longest moving average reads.
HISTORY_DAYS = 30
SAVED = "saved_at timestamp, model string, medians map<string, double>, modes map<string, string>"


def fit_sales_model(history: DataFrame, num_trees: int = 20, max_depth: int = 8, seed: int = presets.SPLIT_SEED) -> PipelineModel:
    """Forest regressor of sales on the nine store features; category codes are part of the
    saved pipeline, and unseen categories get a code of their own."""
    numeric = [c for c in presets.STORE_FEATURES if c not in CATEGORICAL]
    rows = history.where(F.col("sales").isNotNull()).select(*presets.STORE_FEATURES, "sales")
    # The codes do not depend on the layout, so they are fitted before the rows are shuffled into it.
    codes = StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_idx" for c in CATEGORICAL],
                          handleInvalid="keep", stringOrderType="alphabetAsc").fit(rows)
    stages = [codes, VectorAssembler(inputCols=numeric + [c + "_idx" for c in CATEGORICAL], outputCol="__features"),
              RandomForestRegressor(featuresCol="__features", labelCol="sales", predictionCol="prediction",
                                    numTrees=num_trees, maxDepth=max_depth, seed=seed)]
    return Pipeline(stages=stages).fit(training_layout(rows, rows.columns))


def save_sales_model(spark: SparkSession, folder: str, model: PipelineModel, fills: dict) -> str:
    """Save a model and its fill values beside earlier ones, and return the model's path.

    The row that names a model is written last, so readers keep the earlier one until all is there.
    """
    path = f"{folder}/models/{uuid.uuid4().hex}"
    model.save(path)
    medians = {c: v for c, v in fills.items() if c not in CATEGORY_COLUMNS}
    row = spark.createDataFrame([(None, path, medians, {c: fills[c] for c in CATEGORY_COLUMNS})], SAVED)
    row.withColumn("saved_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/saved")
    return path


def load_sales_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, dict] | None:
    """The model saved last and its fill values; None if none was saved."""
    try:
        saved = spark.read.schema(SAVED).parquet(f"{folder}/saved").orderBy(F.desc("saved_at")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return saved and (PipelineModel.load(saved["model"]), saved["medians"] | saved["modes"])


def sales_model_dir(spark: SparkSession, root: str) -> str:
    """Folder of the models learned from these tables."""
    return run_path(spark, "store_sales_model", root)


def _windowed(spark: SparkSession, root: str) -> DataFrame:
    return written(windowed_store_days(read_table(spark, root, "store_sales")), "store_windows")


def store_model_training(spark: SparkSession, root: str) -> DataFrame:
    """Learn sales from the whole history, save the model, and compare it with the reloaded one."""
    windowed = _windowed(spark, root)
    fills = fit_store_fills(windowed)
    rows = written(fill_store_features(windowed, fills, ["sales"]), "store_training")
    train = rows.where("sales IS NOT NULL")
    if train.isEmpty():
        raise ValueError("store_sales has no row with sales to learn from")
    model = fit_sales_model(train)
    reloaded = PipelineModel.load(save_sales_model(spark, sales_model_dir(spark, root), model, fills))
    before = model.transform(train).select(*presets.STORE_FEATURES, "Date", "sales", F.col("prediction").alias("before"))
    result = reloaded.transform(before).agg(
        F.count(F.lit(1)).alias("n_train"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.avg(F.abs(F.col("before") - F.col("sales"))).alias("train_mae"),
        F.max(F.abs(F.col("before") - F.col("prediction"))).alias("reload_difference"))
    dropped = rows.agg(F.count_if(F.col("sales").isNull()).alias("n_dropped"))
    return result.join(F.broadcast(dropped)).select(  # one row on either side
        "n_train", "n_dropped", "first_date", "last_date", "train_mae", "reload_difference")


def saved_sales_model(spark: SparkSession, root: str) -> tuple[PipelineModel, dict]:
    """The saved model of these tables, trained first where there is none."""
    folder = sales_model_dir(spark, root)
    saved = load_sales_model(spark, folder)
    if saved is None:
        store_model_training(spark, root)
        saved = load_sales_model(spark, folder)
    return saved


def score_requests(spark: SparkSession, root: str) -> DataFrame:
    """Predicted sales of every request line by the saved model, written as keyed JSON records and read back."""
    model, _ = saved_sales_model(spark, root)
    feats = request_feature_frame(read_table(spark, root, "forecast_requests"))
    scored = model.transform(feats).select("request_id", "line_no", F.col("prediction").cast("double"))
    path = scratch_path(spark, "score_requests")
    write_json_records(scored, path, compression="gzip")
    back = read_json_records(spark, path, "request_id bigint, line_no int, prediction double")
    return back.select("request_id", "line_no", "prediction",
                       F.to_json(F.struct("request_id", "line_no", "prediction")).alias("record"))


def first_test_day(days: DataFrame, share: float):
    """The latest sale_date from which on at least ``share`` of the rows lie; None without rows."""
    # One row per calendar day, so a single window holds few rows whatever the size of the table.
    later = F.sum("count").over(Window.orderBy(F.desc("sale_date")))
    counts = days.groupBy("sale_date").count().select("sale_date", later.alias("later"))
    return counts.where(F.col("later") >= holdout_size(days.count(), share)).agg(F.max("sale_date")).first()[0]


def store_sales_forecast_accuracy(spark: SparkSession, root: str, share: float = presets.HOLDOUT_SHARE) -> DataFrame:
    """Errors of the sales model on the newest store-days, learned from the days before them alone.

    Predicted and actual sales of every held-out store-day are kept as a table in the shared folder.
    """
    days = _windowed(spark, root).where("sales IS NOT NULL")
    start = first_test_day(days, share)
    earlier = days.where(F.col("sale_date") < F.lit(start))
    if earlier.isEmpty():
        raise ValueError("store_sales needs sales on two days at least, to learn from one and test on the other")
    fills = fit_store_fills(earlier)
    model = fit_sales_model(fill_store_features(earlier, fills, ["sales"]))
    test = fill_store_features(days.where(F.col("sale_date") >= F.lit(start)), fills, ["sales"])
    scored = written(model.transform(test).select("Store", "Date", "sales", "prediction", "Sales_Lag1"), "held_out_sales")
    error = F.col("prediction") - F.col("sales")
    return scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(error)).alias("mae"),
                      F.sqrt(F.avg(error * error)).alias("rmse"),
                      F.avg(F.abs(F.col("Sales_Lag1") - F.col("sales"))).alias("lag_mae")).select(
        F.lit(start).alias("first_test_date"), F.lit(earlier.count()).cast("bigint").alias("n_train"),
        "n_test", "mae", "rmse", "lag_mae")


def forecast_days(stores: DataFrame, model: PipelineModel, fills: dict, last_day, days: int) -> DataFrame:
    """Forecasts for each of ``days`` days after ``last_day``; each day's stand in for sales on the next.

    ``stores`` has a row per store: store_id and ``past``, a struct of store_type, assortment and ``recent``, its last
    sales, newest first.
    """
    def mean(n: int):
        part = F.slice("recent", 1, n)
        return F.when(F.size(part) == n, F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / n)

    state, found = stores, []
    for ahead in range(1, days + 1):
        day = F.date_add(F.lit(last_day), ahead)
        rows = state.select("store_id", "past", "past.*", day.alias("sale_date")).withColumns({
            "day_of_week": F.weekday("sale_date") + 1, "month": F.month("sale_date"), "year": F.year("sale_date"),
            "Sales_Lag1": F.get("recent", F.lit(0)), "Sales_MA7": mean(7), "Sales_MA30": mean(30)})
        scored = model.transform(fill_store_features(rows, fills, ["past"]))
        recent = F.slice(F.concat(F.array("prediction"), "past.recent"), 1, HISTORY_DAYS)
        state = written(scored.select(
            F.col("Store").alias("store_id"), F.col("Date").alias("sale_date"), F.col("prediction").alias("forecast"),
            F.col("past").withField("recent", recent).alias("past")), "outlook")
        found.append(state.select("store_id", "sale_date", "forecast"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def store_sales_outlook(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Sales of every store on each of the ``days`` days after the newest report, by the saved model."""
    model, fills = saved_sales_model(spark, root)
    current = written(current_store_days(read_table(spark, root, "store_sales")), "store_days")
    newest = top_n_per_group(current, ["store_id"], HISTORY_DAYS, "sale_date", "store_id").groupBy("store_id").agg(
        F.sort_array(F.collect_list(F.struct("recency", "sales"))).alias("ranked"))
    kinds = current.groupBy("store_id").agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col("sale_date"))).alias(c) for c in CATEGORY_COLUMNS])
    stores = kinds.join(newest, "store_id").select(
        "store_id", F.struct(*CATEGORY_COLUMNS, F.col("ranked.sales").alias("recent")).alias("past"))
    return forecast_days(stores, model, fills, current.agg(F.max("sale_date")).first()[0], days)
