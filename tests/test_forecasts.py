import datetime as dt

import pytest
from pyspark.sql import functions as F
from reelcast.plans import film_history, scoring
from tests.fixtures import M, film, film_tables


def test_profiles_hold_only_films_released_before(spark):
    rows = [film(1, "2020-01-01", 10 * M, "Ann", "Dee", "Drama"), film(2, "2020-01-01", 30 * M, "Ann", "Dee", "Drama"),
            film(3, "2021-01-01", 50 * M, "Ann", "Dee, Eli", "Drama"), film(4, "2020-12-31", None, "Ann", "Dee", "Drama")]
    films, inflation = film_tables(spark, rows)
    history = film_history.steps.clean_films(films, inflation)
    asked = films.withColumn("release_date", F.to_date("release_date"))
    got = {r["film_id"]: r for r in film_history.profiles_at_release(asked, history).collect()}
    assert got[1]["dir_lifetime_count"] == 0 and got[1]["cast_1_last_collection"] is None
    # 2020-01-01 is 366 days before 2021-01-01 and 365 days before 2020-12-31: outside one year for both.
    assert [got[i]["cast_1_last_1year_count"] for i in (3, 4)] == [0, 0] and got[3]["dir_last_2year_count"] == 2
    assert got[3]["dir_last_collection"] == pytest.approx(10 * M * 1.12)
    assert got[3]["cast_1_last_10_mean"] == pytest.approx(20 * M * 1.12)


def test_saved_sales_model_serves_requests_and_outlook(spark, small, monkeypatch):
    trained = scoring.store_model_training(spark, small).first()
    assert trained["reload_difference"] == 0 and trained["n_train"] > trained["n_dropped"]

    def fail(*args):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(scoring, "fit_sales_model", fail)
    with pytest.raises(RuntimeError):
        scoring.store_model_training(spark, small)
    assert scoring.score_requests(spark, small).where("prediction IS NULL").isEmpty()
    two = {(r["store_id"], r["sale_date"]): r["forecast"] for r in scoring.store_sales_outlook(spark, small, 2).collect()}
    one = {(r["store_id"], r["sale_date"]): r["forecast"] for r in scoring.store_sales_outlook(spark, small, 1).collect()}
    assert len(two) == 2 * len(one) > 0 and one.items() <= two.items() and None not in two.values()


def test_held_out_days_are_the_newest(spark, small):
    days = spark.createDataFrame([(dt.date(2024, 1, d), 1) for d in [1, 1, 2, 3, 3, 3, 4]], "sale_date date, sales int")
    assert scoring.first_test_day(days, 0.15) == dt.date(2024, 1, 3)
    assert scoring.first_test_day(days, 0.10) == dt.date(2024, 1, 4)
    row = scoring.store_sales_forecast_accuracy(spark, small).first()
    assert 0 < row["mae"] <= row["rmse"] and row["n_test"] >= 0.15 * (row["n_test"] + row["n_train"])


def test_request_records_are_written_compressed(spark, small, monkeypatch):
    history = scoring.fill_store_features(scoring._windowed(spark, small), {}, ["sales"]).dropna()
    monkeypatch.setattr(scoring, "saved_sales_model", lambda *_: (scoring.fit_sales_model(history, num_trees=1, max_depth=1), {}))
    files = scoring.score_requests(spark, small).inputFiles()
    assert files and all(f.endswith(".json.gz") for f in files)


def test_category_codes_are_fitted_before_the_rows_are_laid_out(spark, monkeypatch):
    # Sales made up for the test.
    rows = [(i % 5, 1.0, 1.0, 2024.0, "ab"[i % 2], "x", 1.0, 1.0, 1.0, float(i)) for i in range(40)]
    history = spark.createDataFrame(rows, scoring.presets.STORE_FEATURES + ["sales"])
    laid_out = scoring.training_layout
    monkeypatch.setattr(scoring, "training_layout", lambda df, columns: laid_out(df.where("StoreType = 'a'"), columns))
    model = scoring.fit_sales_model(history, num_trees=1, max_depth=1)
    assert [list(labels) for labels in model.stages[0].labelsArray] == [["a", "b"], ["x"]]
