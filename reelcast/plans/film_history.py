"""Film forecasts from what was known before: each film's cast and director as they stood on the day
before its release, a replay of past years, and the bands of films still to come.

The profiles of ``films.attach_profiles`` hold a film's own and later revenue. Those here do not, so
the accuracy of a model on them is what it would have been at the time.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import band_index, band_label, parse_ymd
from reelcast.operators.drift import measure_drift
from reelcast.operators.modeling import ForestSetting, fit_forest
from reelcast.operators.profiles import top_n_per_group
from reelcast.plans import films as steps
from reelcast.session import scratch_path
from reelcast.sources.tables import read_table, written

PERSON = ["role", "key"]
PROFILE_COLUMNS = [f"{role}_{m}" for role in presets.ROLES for m in presets.PROFILE_MEASURES]
GENRE_COLUMNS = [f"genre_{g}{slot}" for slot in ("", "_1") for g in presets.GENRE_VOCABULARY]
FORECAST_FEATURES = ["month_of_year", "day_of_month", *GENRE_COLUMNS, *PROFILE_COLUMNS]
# Stands for a missing measure; real ones are seldom negative, so trees can tell them apart.
MISSING = -1.0
TEST_YEARS = range(2019, 2024)


def days_of_persons(rows: DataFrame, newest: int) -> DataFrame:
    """One row per role, key and release day: the number of films and the values of the ``newest``
    ones (on one day, lower film ids count as newer). Both are reduced before the shuffle, and a
    person has at most one row per calendar day, however many films share the key."""
    day = [*PERSON, "release_date"]
    values = top_n_per_group(rows, day, newest).groupBy(*day).agg(
        F.sort_array(F.collect_list(F.struct("recency", "OpeningDay_adjusted"))).alias("ranked"))
    return rows.groupBy(*day).agg(F.count(F.lit(1)).alias("films")).join(values, day).select(
        *PERSON, F.unix_date("release_date").alias("day"), "films",
        F.col("ranked.OpeningDay_adjusted").alias("values"))


def profiles_before_days(asked: DataFrame, history: DataFrame) -> DataFrame:
    """The 12 profile measures of each asked role, key and day over the films released before that day.

    Without such films, counts are 0 and money measures null.
    """
    newest = max(presets.RECENT_NS)
    series = Window.partitionBy(*PERSON).orderBy("day")
    upto = F.slice(F.flatten(F.reverse(F.collect_list("values").over(series.rowsBetween(1 - newest, 0)))), 1, newest)
    known = days_of_persons(history, newest).select(*PERSON, "day", "films", upto.alias("recent"))
    days = asked.select(*PERSON, F.unix_date("release_date").alias("day")).distinct().select(
        "*", F.lit(None).cast("bigint").alias("films"), F.lit(None).cast("array<double>").alias("recent"))

    def films_until(end: int):
        # A sum from the first day on is carried forward; one over a moving span of days would start anew for each day.
        return F.coalesce(F.sum("films").over(series.rangeBetween(Window.unboundedPreceding, end)), F.lit(0)).cast("bigint")

    def mean(n: int):
        part = F.slice("recent", 1, n)
        return F.aggregate(part, F.lit(0.0), lambda total, x: total + x) / F.size(part)

    before = known.union(days).select(
        *PERSON, "day", F.col("films").isNull().alias("asked"),
        F.last("recent", ignorenulls=True).over(series.rangeBetween(Window.unboundedPreceding, -1)).alias("recent"),
        *[(films_until(-1) - films_until(-365 * n)).alias(f"last_{n}year_count") for n in presets.TRAILING_YEARS],
        films_until(-1).alias("lifetime_count")).where("asked")
    return before.withColumns({"last_collection": F.get("recent", F.lit(0))}
                              | {f"last_{n}_mean": mean(n) for n in presets.RECENT_NS}).select(
        *PERSON, F.date_from_unix_date("day").alias("release_date"), *presets.PROFILE_MEASURES)


def profiles_at_release(films: DataFrame, history: DataFrame, keys=("film_id",)) -> DataFrame:
    """film_id (or the ``keys``, of it and release_date) and the profiles of its four roles before its release.

    ``films`` has film_id, a parsed release_date, cast and director; ``history`` is clean films.
    """
    asked = steps.role_rows(steps.with_cast_slots(films), ["film_id", "release_date"])
    found = profiles_before_days(asked, steps.role_rows(steps.with_cast_slots(history)))
    return asked.join(found, [*PERSON, "release_date"]).groupBy(*keys).agg(
        *[F.max(F.when(F.col("role") == role, F.col(m))).alias(f"{role}_{m}")
          for role in presets.ROLES for m in presets.PROFILE_MEASURES])


def _films(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Films with a release date, cast and director, and the clean films among all."""
    films = read_table(spark, root, "films")
    dated = films.withColumn("release_date", parse_ymd("release_date")).dropna(subset=["release_date", "cast", "director"])
    return dated, steps.clean_films(films, read_table(spark, root, "inflation_multipliers"))


def profiles_before_release(spark: SparkSession, root: str) -> DataFrame:
    """Every dated film's cast and director as they stood before its release."""
    return profiles_at_release(*_films(spark, root))


def film_feature_drift(spark: SparkSession, root: str, as_of: dt.date = presets.DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """How far the cast and director records of the last ``days`` days' films differ from those of earlier films.

    Money measures are compared in whole units. A large distance tells that the band model needs retraining.
    """
    films, clean = _films(spark, root)
    records = profiles_at_release(films.where(F.col("release_date") <= F.lit(as_of)), clean, ["film_id", "release_date"])
    money = set(presets.scaled_columns())
    measures = {c: F.round(c) if c in money else F.col(c) for c in PROFILE_COLUMNS}
    return measure_drift(records, measures, F.col("release_date") > F.lit(as_of - dt.timedelta(days)))


def forecast_rows(films: DataFrame, history: DataFrame, keep=()) -> DataFrame:
    """film_id, the features of a forecast and the ``keep`` columns; films with missing measures stay in."""
    dated = films.withColumns({"month_of_year": F.month("release_date"), "day_of_month": F.dayofmonth("release_date")})
    rows = steps.with_genre_indicators(steps.with_genre_slots(dated)).join(profiles_at_release(films, history), "film_id")
    return rows.select("film_id", *keep, *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c)
                                           for c in FORECAST_FEATURES])


def banded(clean: DataFrame) -> DataFrame:
    """Clean films whose revenue lies in a band, with its number and label."""
    numbered = clean.withColumn("band_index", band_index("OpeningDay_adjusted"))
    return numbered.withColumn(presets.LABEL, band_label("band_index")).where(F.col(presets.LABEL).isNotNull())


def film_band_backtest(spark: SparkSession, root: str, test_years=TEST_YEARS, seed: int = presets.SPLIT_SEED,
                       setting: ForestSetting = ForestSetting(**presets.BASELINE_FOREST)) -> DataFrame:
    """Accuracy per past year of a forest that learned from the films of earlier years alone.

    Each test film's predicted and actual band are kept as a table in the shared folder. A year without
    test films or without earlier films has no row. The yearly fits run side by side.
    """
    _, clean = _films(spark, root)
    rows = written(forecast_rows(banded(clean), clean, ["release_year", "band_index", presets.LABEL]), "backtest_features")
    folder = scratch_path(spark, "backtest_predictions")
    schema = "film_id bigint, label string, prediction string, n_train bigint, majority string, test_year int"

    def replay(year: int) -> None:
        train, test = rows.where(F.col("release_year") < year), rows.where(F.col("release_year") == year)
        bands = train.groupBy("band_index", presets.LABEL).count().orderBy(F.desc("count"), "band_index").collect()
        if not bands or test.isEmpty():
            return
        scored = fit_forest(train, FORECAST_FEATURES, presets.LABEL, setting, seed).transform(test)
        scored.select("film_id", F.col(presets.LABEL).alias("label"), "prediction",
                      F.lit(sum(b["count"] for b in bands)).cast("bigint").alias("n_train"),
                      F.lit(bands[0][presets.LABEL]).alias("majority"),
                      F.lit(year).alias("test_year")).write.mode("append").parquet(f"{folder}/year={year}")

    spark.createDataFrame([], schema).write.parquet(f"{folder}/year=0")
    with ThreadPoolExecutor(len(test_years) or 1) as pool:
        list(pool.map(replay, test_years))
    return spark.read.schema(schema).parquet(folder).groupBy("test_year").agg(
        F.max("n_train").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg((F.col("majority") == F.col("label")).cast("double")).alias("majority_accuracy"))


def upcoming_film_forecast(spark: SparkSession, root: str, as_of: dt.date = presets.DEFAULT_AS_OF,
                           seed: int = presets.SPLIT_SEED,
                           setting: ForestSetting = ForestSetting(**presets.BASELINE_FOREST)) -> DataFrame:
    """The likeliest revenue band of every film released after ``as_of``, from films up to that day."""
    dated, clean = _films(spark, root)
    past = clean.where(F.col("release_date") <= F.lit(as_of))
    train = written(forecast_rows(banded(past), past, [presets.LABEL]), "forecast_training")
    model = fit_forest(train, FORECAST_FEATURES, presets.LABEL, setting, seed)
    coming = dated.where((F.col("release_date") > F.lit(as_of)) & F.col("genre").isNotNull())
    return model.transform(forecast_rows(coming, past, ["title", "release_date"])).select(
        "film_id", "title", "release_date", "prediction", "probability")
