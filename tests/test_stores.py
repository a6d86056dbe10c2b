import datetime as dt
import random
import shutil

import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from reelcast.operators import imputation
from reelcast.operators.latest import compact_current, latest_per_key, read_current, upsert_batch
from reelcast.operators.timeseries import forward_fill_global, ranked_order, with_window_features
from reelcast.plans.stores import REPORT_PREFERENCE, STORE_DAY, impute_store_features

D0 = dt.date(2024, 1, 1)


def _sales(spark):
    # Store 1 sells 10, 20, ... 90 on nine days; store 2 sells 5, then nothing.
    rows = [(1, D0 + dt.timedelta(days=i), 10.0 * (i + 1)) for i in range(9)]
    rows += [(2, D0, 5.0), (2, D0 + dt.timedelta(days=3), None)]
    return spark.createDataFrame(rows, "store_id bigint, sale_date date, sales double")


def test_store_windows_and_imputation(spark):
    w = with_window_features(_sales(spark)).persist()
    got = {(r["store_id"], r["sale_date"]): r for r in w.collect()}
    assert got[(1, D0)]["Sales_Lag1"] is None and got[(1, D0 + dt.timedelta(days=1))]["Sales_Lag1"] == 10.0
    assert got[(2, D0 + dt.timedelta(days=3))]["Sales_Lag1"] == 5.0
    assert got[(1, D0 + dt.timedelta(days=7))]["Sales_MA7"] == pytest.approx(40.0)
    assert got[(1, D0 + dt.timedelta(days=8))]["Sales_MA7"] == pytest.approx(50.0)
    assert sum(r["Sales_MA7"] is not None for r in got.values()) == 2
    assert all(r["Sales_MA30"] is None for r in got.values())
    meds = imputation.exact_medians(w, ["Sales_Lag1", "Sales_MA7", "Sales_MA30"])
    assert meds == {"Sales_Lag1": 40.0, "Sales_MA7": 45.0, "Sales_MA30": None}


def test_store_features_fill_everything(spark):
    w = with_window_features(_sales(spark)).select(
        "*", F.lit(None).cast("int").alias("day_of_week"), F.lit(1).alias("month"), F.lit(2024).alias("year"),
        F.when(F.col("store_id") == 1, "a").alias("store_type"), F.lit(None).cast("string").alias("assortment"))
    out = impute_store_features(w).collect()
    assert all(v is not None for r in out for v in r)
    assert {r["StoreType"] for r in out} == {"a"} and {r["Assortment"] for r in out} == {"0"}
    assert {r["Sales_MA30"] for r in out} == {0.0} and {r["DayOfWeek"] for r in out} == {0.0}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=0, max_size=60))
def test_exact_median_matches_pandas(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    expect = pd.Series(values, dtype="float64").median()
    got = imputation.exact_medians(df, ["x"], max_candidates=4)["x"]
    assert (got is None and pd.isna(expect)) or got == pytest.approx(expect)


def test_exact_median_narrows_large_columns(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.0, 2.0, 3.0]) if i % 3 else rng.uniform(-1e6, 1e6) for i in range(20001)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    assert imputation.exact_medians(df, ["x"], max_candidates=500)["x"] == pd.Series(values).median()


def test_approximate_median_is_a_value_near_the_middle(spark):
    values = [float(i) for i in range(10001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    f = imputation.approx_medians(df, ["x"])["x"]
    assert f in values and abs(sum(v < f for v in values) - len(values) / 2) <= 0.01 * len(values)


def test_mode_takes_the_smallest_of_equally_frequent(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "s string")
    assert imputation.modes(df, ["s"]) == {"s": "a"}


def test_forward_fill_matches_a_sequential_fill(spark):
    rng = random.Random(3)
    rows = [(s, D0 + dt.timedelta(days=d), None if rng.random() < 0.4 else float(rng.randint(0, 9)))
            for s in range(1, 40) for d in range(rng.randint(1, 6))]
    rows = [(1, D0, None)] + [r for r in rows if not (r[0] == 1 and r[1] == D0)]
    df = spark.createDataFrame(rows, "store_id bigint, sale_date date, sales double")
    got = {(r[0], r[1]): r[3] for r in forward_fill_global(df, "store_id", "sale_date", "sales", "f", part_rows=9).collect()}
    last, expect = None, {}
    for s, d, v in sorted(rows, key=lambda r: (r[0], r[1])):
        last = v if v is not None else last
        expect[(s, d)] = last
    assert got == expect


def test_ranked_order_is_a_dense_sequence(spark):
    rows = [(s, D0 + dt.timedelta(days=d)) for s in (3, 1, None, 2) for d in (2, 0, 1)]
    df = spark.createDataFrame(rows, "store_id bigint, sale_date date").repartition(3)
    out = sorted((r["rank"], r["store_id"], r["sale_date"]) for r in ranked_order(df, ["store_id", "sale_date"]).collect())
    assert [r[0] for r in out] == list(range(1, 13))
    assert [r[1] for r in out] == [1, 1, 1, 2, 2, 2, 3, 3, 3, None, None, None]
    assert [r[2] for r in out[:3]] == [D0, D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=2)]


REPORTS = "store_id bigint, sale_date date, sales double, customers bigint, submitted_at timestamp"


def test_latest_report_wins_and_batches_merge_like_one_pass(spark, tmp_path):
    t = dt.datetime(2024, 1, 2, 8)
    rows = [(1, D0, 10.0, 5, t), (1, D0, 12.0, 6, t + dt.timedelta(hours=1)),     # correction
            (1, D0, 12.0, 6, t + dt.timedelta(hours=1)),                          # re-send
            (1, D0, 99.0, 1, t - dt.timedelta(days=1)),                           # late, older
            (2, D0, None, 3, t), (2, D0, 4.0, None, t),                           # tie: sales decides
            (3, D0, 7.0, None, t), (3, D0, 7.0, 2, t)]                            # tie: customers decides
    df = spark.createDataFrame(rows, REPORTS)
    one = {(r[0], r[1]): tuple(r) for r in latest_per_key(df, STORE_DAY, REPORT_PREFERENCE).collect()}
    assert one[(1, D0)][2] == 12.0 and one[(2, D0)][2] == 4.0 and one[(3, D0)][3] == 2
    path = str(tmp_path / "current")
    for i, part in enumerate([rows[:3], rows[3:6], rows[6:], rows[:3]]):   # the last batch is re-applied
        upsert_batch(spark, path, spark.createDataFrame(part, REPORTS), i, STORE_DAY, REPORT_PREFERENCE)
    merged = {(r[0], r[1]): tuple(r) for r in read_current(spark, path, STORE_DAY, REPORT_PREFERENCE, df.columns).collect()}
    assert merged == one


def test_compaction_loses_nothing_when_old_batches_go_and_new_ones_come(spark, tmp_path):
    t = dt.datetime(2024, 1, 2, 8)
    later, path = t + dt.timedelta(hours=1), str(tmp_path / "current")
    cols = ["store_id", "sale_date", "sales", "customers", "submitted_at"]

    def add(batch, rows):
        upsert_batch(spark, path, spark.createDataFrame(rows, REPORTS), batch, STORE_DAY, REPORT_PREFERENCE)

    def current():
        return sorted((r[0], r[2]) for r in read_current(spark, path, STORE_DAY, REPORT_PREFERENCE, cols).collect())

    add(0, [(1, D0, 1.0, 1, t)])
    add(1, [(1, D0, 2.0, 1, later), (2, D0, 3.0, None, t)])
    for sales in (5.0, 6.0):
        before = current()
        old = compact_current(spark, path, STORE_DAY, REPORT_PREFERENCE)
        assert current() == before and old
        for folder in old:
            shutil.rmtree(folder.removeprefix("file:"))
        assert current() == before
        add(1, [(2, D0, sales, None, later + dt.timedelta(hours=sales)), (int(sales), D0, 9.0, None, t)])
        assert current() == sorted({**dict(before), 2: sales, int(sales): 9.0}.items())


def test_batches_merged_in_one_job_equal_one_pass(spark, small):
    from reelcast.plans import stores
    got, whole = stores.store_sales_current(spark, small), stores.current_store_days(spark.read.parquet(f"{small}/store_sales.parquet"))
    assert got.columns == whole.columns and got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_ranks_are_dense_and_in_order_with_all_columns(spark):
    """Enough rows for range bounds to be sampled, and other columns beside the sort columns."""
    rows = spark.range(120_000).selectExpr("id", "cast(pmod(xxhash64(id), 700) as int) store", "repeat(cast(id as string), 5) note")
    ranked = ranked_order(rows, ["store", "id"], partitions=16).toPandas().sort_values("rank")
    assert ranked["rank"].tolist() == list(range(1, 120_001))
    assert ranked[["store", "id"]].equals(ranked.sort_values(["store", "id"])[["store", "id"]])


def test_median_of_a_column_with_two_values_gathers_no_more_than_the_limit(spark):
    from reelcast.operators.imputation import exact_medians
    rows = spark.range(40_000).selectExpr("id % 2 a", "if(id < 20001, 3, 7) b", "id c")
    assert exact_medians(rows, ["a", "b", "c"], max_candidates=50) == {"a": 0.5, "b": 3.0, "c": 19999.5}


def test_long_quoted_fields_and_quotes_inside_fields(spark):
    from reelcast.sources.csv import split_fields, unquote
    long = "y, " * 40_000
    rows = spark.createDataFrame([(f'x,"{long}",z',), ('x,foo "a,b" bar',), ('5" disk,b',)], "line string")
    fields = [r[0] for r in rows.select(split_fields("line")).collect()]
    assert fields == [["x", f'"{long}"', "z"], ["x", 'foo "a,b" bar'], ['5" disk', "b"]]
    assert rows.select(unquote(split_fields("line")[1])).first()[0] == long


def test_the_number_of_columns_does_not_change_that_of_the_jobs(spark):
    rows = spark.range(20_000).selectExpr("double(id) a", "double(id % 7) b", "double(pmod(xxhash64(id), 999)) c", "double(-id) d")
    rows = rows.persist()
    context, jobs = spark.sparkContext, {}
    for columns in (["a"], ["a", "b", "c", "d"]):
        context.setJobGroup(group := f"medians of {len(columns)}", group)
        found = imputation.exact_medians(rows, columns, max_candidates=500)
        jobs[len(columns)] = len(context.statusTracker().getJobIdsForGroup(group))
    context.setJobGroup("", "")
    assert found == {c: float(m) for c, m in rows.toPandas().median().items()} and jobs[4] <= jobs[1] + 2
