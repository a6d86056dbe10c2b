"""Spark operators against plain pandas statements of the same rules, on generated inputs."""

import datetime as dt

import pandas as pd
from hypothesis import given, settings, strategies as st

from reelcast.operators.profiles import top_n_per_group
from reelcast.operators.timeseries import with_window_features

D0 = dt.date(2023, 1, 1)

series = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 60),
                            st.one_of(st.none(), st.integers(0, 100).map(float))),
                  min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=12, deadline=None)
@given(series)
def test_lag_and_moving_means_match_pandas(spark, rows):
    data = [(s, D0 + dt.timedelta(days=d), v) for s, d, v in rows]
    got = {(r[0], r[1]): (r[3], r[4], r[5]) for r in
           with_window_features(spark.createDataFrame(data, "store_id bigint, sale_date date, sales double"),
                                ma=((3, "Sales_MA7"), (5, "Sales_MA30"))).collect()}
    pdf = pd.DataFrame(data, columns=["store_id", "sale_date", "sales"]).sort_values(["store_id", "sale_date"])
    g = pdf.groupby("store_id")["sales"]
    pdf["lag"] = g.shift(1)
    pdf["ma3"] = g.transform(lambda s: s.shift(1).rolling(3).mean())
    pdf["ma5"] = g.transform(lambda s: s.shift(1).rolling(5).mean())
    for r in pdf.itertuples(index=False):
        exp = tuple(None if pd.isna(x) else x for x in (r.lag, r.ma3, r.ma5))
        act = got[(r.store_id, r.sale_date)]
        assert all((a is None and e is None) or (a is not None and e is not None and abs(a - e) < 1e-9)
                   for a, e in zip(act, exp)), (r, act, exp)


films = st.lists(st.tuples(st.sampled_from(["A", "B", "", "a "]), st.integers(0, 30), st.floats(0, 1e6)),
                 min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(films, st.integers(1, 5))
def test_top_n_matches_pandas(spark, rows, n):
    data = [(i, k, D0 + dt.timedelta(days=d), v) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "film_id bigint, cast_1 string, release_date date, v double")
    got = sorted((r["cast_1"], r["recency"], r["film_id"]) for r in top_n_per_group(df, ["cast_1"], n).collect())
    pdf = pd.DataFrame(data, columns=["film_id", "cast_1", "release_date", "v"])
    pdf = pdf.sort_values(["cast_1", "release_date", "film_id"], ascending=[True, False, True])
    pdf["recency"] = pdf.groupby("cast_1").cumcount() + 1
    exp = sorted((r.cast_1, r.recency, r.film_id) for r in pdf[pdf["recency"] <= n].itertuples(index=False))
    assert got == exp
