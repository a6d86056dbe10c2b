import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import band_index, band_label, list_slot, parse_ymd, tier
from reelcast.operators.cleaning import drop_columns, duplicate_count
from reelcast.plans import films as steps
from tests.fixtures import M, film, film_tables

AS_OF = dt.date(2024, 6, 30)


def test_clean_films_keeps_rows_of_the_lookup_years(spark):
    films, infl = film_tables(spark)
    clean = steps.clean_films(films, infl)
    got = {r["film_id"]: r["OpeningDay_adjusted"] for r in clean.collect()}
    # 5 is before the lookup, 7 lacks revenue, 8 lacks a director.
    assert set(got) == {1, 2, 3, 4, 6}
    assert got[2] == pytest.approx(103 * M)
    assert got[6] == pytest.approx(724 * M)


def test_profiles_of_hand_sized_films(spark):
    films, infl = film_tables(spark)
    slots = steps.with_cast_slots(steps.clean_films(films, infl))
    prof = {(r["role"], r["key"]): r for r in steps.all_role_profiles(slots, AS_OF).collect()}
    ann = prof[("cast_1", "Ann")]
    assert ann["last_collection"] == 0.0
    assert ann["last_2_mean"] == pytest.approx(2.5 * M)
    assert ann["last_3_mean"] == pytest.approx(36 * M)
    assert ann["last_5_mean"] == pytest.approx(39.875 * M)
    # 2023-07-01 is exactly 365 days before the as-of date, so it is outside the 1-year count.
    assert [ann[f"last_{n}year_count"] for n in (1, 2, 3, 5, 10, 20)] == [1, 3, 3, 3, 3, 3]
    assert ann["lifetime_count"] == 4
    empty = prof[("cast_3", "")]
    assert empty["last_collection"] == pytest.approx(103 * M)
    assert empty["last_2_mean"] == pytest.approx(77.25 * M)
    assert empty["last_3_mean"] == pytest.approx(878.5 * M / 3)
    assert [empty[f"last_{n}year_count"] for n in (1, 2, 3, 5, 10, 20)] == [0, 2, 2, 2, 2, 3]
    dee = prof[("dir", "Dee")]
    assert dee["last_3_mean"] == pytest.approx(159.5 * M / 3)
    assert dee["lifetime_count"] == 3
    eli = prof[("dir", "Eli")]
    assert eli["last_2_mean"] == pytest.approx(362 * M)
    assert eli["lifetime_count"] == 2


def test_feature_table_drops_co_directed_films_and_bands(spark):
    films, infl = film_tables(spark)
    feats, state = steps.build_film_features(films, infl, AS_OF)
    rows = {r["film_id"]: r for r in feats.collect()}
    assert set(rows) == {1, 2, 4, 6}
    assert rows[1]["band_index"] == 0 and rows[4]["band_index"] == 0
    assert rows[2]["band_index"] == 6
    assert rows[6]["band_index"] is None and rows[6][presets.LABEL] is None
    assert all(rows[i]["cast_1_class"] == "Low-Tier" for i in rows)
    assert (rows[1]["genre_final"], rows[1]["genre_final_2"]) == ("Action", "Action")
    assert (rows[2]["genre_final"], rows[2]["genre_final_2"]) == ("Others", "Drama")
    assert (rows[4]["genre_final"], rows[4]["genre_final_2"]) == ("Crime", "Others")
    for c in presets.scaled_columns():
        vals = [rows[i][c] for i in rows]
        assert sum(vals) == pytest.approx(0.0, abs=1e-9)
    assert len(steps.model_input(feats).columns) == 53


def test_model_input_is_joined_without_names_and_titles(spark, monkeypatch):
    monkeypatch.setattr(steps, "MAX_BROADCAST_PROFILES", 0)
    films, infl = film_tables(spark)
    whole, narrow = [steps.build_film_features(films, infl, AS_OF, model_only=m)[0] for m in (False, True)]
    assert not {"title", "cast", "cast_1", "cast_2", "cast_3", "director", "language"} & set(narrow.columns)
    for columns in (steps.model_input(whole).columns, ["film_id", "band_index", *steps.TIER_COLUMNS]):
        assert sorted(narrow.select(columns).collect()) == sorted(whole.select(columns).collect())


def test_slots_and_dates(spark):
    df = spark.createDataFrame([("A,B",), ("A, B,C, D",), ("",), ("Solo ",)], "c string")
    got = [tuple(r) for r in df.select(*[list_slot("c", i) for i in (1, 2, 3)]).collect()]
    assert got == [("A", "", ""), ("A", "B,C", "D"), ("", "", ""), ("Solo ", "", "")]
    d = spark.createDataFrame([("2014-3-7",), ("2014-03-07",), ("2019-02-30",), (" 2014-03-07",), ("TBA",), (None,)], "t string")
    got = [r[0] for r in d.select(parse_ymd("t")).collect()]
    assert got == [dt.date(2014, 3, 7), dt.date(2014, 3, 7), None, None, None, None]


@pytest.mark.parametrize("mean,count,cast_tier,dir_tier", [
    (121, 13, "Top-Tier", "Top-Tier"), (121, 12, "Mid-Tier", "Top-Tier"), (121, 9, "Mid-Tier", "Top-Tier"),
    (121, 8, "Mid-Tier", "Mid-Tier"), (120, 13, "Top-Tier", "Mid-Tier"), (100, 13, "Mid-Tier", "Mid-Tier"),
    (76, 7, "Low-Tier", "Mid-Tier"), (76, 5, "Low-Tier", "Mid-Tier"), (76, 4, "Low-Tier", "Low-Tier"),
    (75, 8, "Mid-Tier", "Low-Tier"), (60, 8, "Low-Tier", "Low-Tier")])
def test_tier_boundaries(spark, mean, count, cast_tier, dir_tier):
    df = spark.createDataFrame([(mean * M, count)], "m double, c bigint")
    r = df.select(tier("m", "c", presets.CAST_TIER_RULES).alias("a"),
                  tier("m", "c", presets.DIRECTOR_TIER_RULES).alias("b")).collect()[0]
    assert (r["a"], r["b"]) == (cast_tier, dir_tier)


def test_bands_are_right_closed(spark):
    vals = [0.0, 5 * M, 5 * M + 1, 700 * M, 700 * M + 1, -1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [(r[0], r[1]) for r in df.select(band_index("v").alias("i"), band_label(band_index("v"))).collect()]
    assert got[0] == (0, "(-0.001, 5000000.0]") and got[1][0] == 0 and got[2] == (1, "(5000000.0, 10000000.0]")
    assert got[3] == (13, "(500000000.0, 700000000.0]")
    assert all(g == (None, None) for g in got[4:])


def test_drop_columns_fails_on_absent_name(spark):
    films, _ = film_tables(spark)
    with pytest.raises(ValueError, match="Catalog_ref"):
        drop_columns(films, ["Catalog_ref"])


def test_duplicate_count_ignores_the_id(spark):
    rows = [film(1, "2020-01-01", 1.0, "A", "D", "Drama"), film(2, "2020-01-01", 1.0, "A", "D", "Drama"),
            film(3, "2020-01-01", 1.0, "A", "D", "Drama"), film(4, None, None, None, None, None)]
    rows = [(r[0], "c", "s", "Same title") + r[4:] for r in rows]
    films, _ = film_tables(spark, rows)
    r = duplicate_count(films, exclude=["film_id"]).collect()[0]
    assert (r["rows"], r["duplicate_rows"], r["duplicate_groups"]) == (4, 2, 1)


def test_duplicates_are_counted_without_shuffling_whole_rows(spark):
    rows = [("a", "bc", 0.0, [1]), ("a", "bc", -0.0, [1]), ("ab", "c", 0.0, [1]), ("a", "bc", 0.0, [2]), (None, "a", None, None),
            ("a", None, None, None), (None, "a", None, None), ("", "a", None, None), ("-", "a", float("nan"), None), ("-", "a", float("nan"), None)]
    df = spark.createDataFrame(rows, "x string, `y.z` string, v double, w array<int>")
    found = duplicate_count(df)
    assert tuple(found.first()) == (10, 3, 3)
    shuffled = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("y.z" in line for line in shuffled)
