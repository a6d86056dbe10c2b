"""Streams fed in several files, stopped and restarted, end equal to the batch jobs."""

import datetime as dt
import shutil

from reelcast.plans.stores import current_store_days, request_feature_frame
from reelcast.session import run_path
from reelcast.streaming.common import folder_stream, read_batches
from reelcast.streaming.requests import stream_request_features
from reelcast.streaming.store_days import current_table, upsert_store_reports

REPORTS = "store_id bigint, sale_date date, sales double, customers bigint, submitted_at timestamp"
REQ = ("request_id bigint, line_no int, store_id bigint, sale_date date, day_of_week int, month int, year int, "
       "store_type string, assortment string, promo int, sales double, sent_at timestamp")


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_store_reports_stream_with_restart(spark, tmp_path):
    t, d = dt.datetime(2024, 1, 2), dt.date(2024, 1, 1)
    batches = [[(1, d, 10.0, 1, t), (2, d, 5.0, 1, t)], [(1, d, 12.0, 2, t + dt.timedelta(hours=2))],
               [(1, d, 99.0, 9, t - dt.timedelta(days=2)), (2, d, 5.0, 1, t)], [(3, d, None, None, t)]]
    landing, table, ck = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], REPORTS).schema
    for i, b in enumerate(batches[:2]):
        _land(spark, b, REPORTS, landing, f"f{i}")
    upsert_store_reports(spark, folder_stream(spark, landing, schema), table, ck)
    for i, b in enumerate(batches[2:], start=2):
        _land(spark, b, REPORTS, landing, f"f{i}")
    upsert_store_reports(spark, folder_stream(spark, landing, schema), table, ck)   # restart from progress
    got = sorted(tuple(r) for r in current_table(spark, table, schema.names).collect())
    allrows = [r for b in batches for r in b]
    expect = sorted(tuple(r) for r in current_store_days(spark.createDataFrame(allrows, REPORTS)).collect())
    assert got == expect


def test_request_stream_writes_each_line_once(spark, tmp_path):
    s = dt.datetime(2024, 5, 1)

    def request(rid, store, n, null_last=2):
        return [(rid, i + 1, store, dt.date(2024, 4, 1) + dt.timedelta(days=i), 1, 4, 2024, "a", None, 0,
                 None if i >= n - null_last else float(100 + i), s) for i in range(n)]
    deliveries = [request(1, 5, 12), request(2, 6, 40), request(1, 5, 12), request(3, None, 9)]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], REQ).schema
    _land(spark, deliveries[0], REQ, landing, "d0")
    _land(spark, deliveries[1], REQ, landing, "d1")
    stream_request_features(spark, folder_stream(spark, landing, schema), out, ck)
    _land(spark, deliveries[2], REQ, landing, "d2")      # request 1 delivered again
    _land(spark, deliveries[3], REQ, landing, "d3")
    stream_request_features(spark, folder_stream(spark, landing, schema), out, ck)
    got = sorted(tuple(r) for r in read_batches(spark, out).drop("batch_id").collect())
    allrows = [r for d in deliveries for r in d]
    expect = sorted(tuple(r) for r in request_feature_frame(spark.createDataFrame(allrows, REQ)).collect())
    assert got == expect and len(got) == 12 + 40 + 9


def test_profile_stream_with_restart_equals_one_pass(spark, tmp_path):
    from reelcast.plans import films as steps
    from reelcast.streaming.profiles import current_profiles, stream_profiles
    from tests.fixtures import FILM_SCHEMA, M, film, film_tables

    rows = [film(i, f"20{10 + i % 14:02d}-0{1 + i % 9}-1{i % 9}", float(i) * M,
                 ["Ann, Bo", "Ann", "Cy, , Bo", "Bo, Ann, Dee"][i % 4], ["Dee", "Eli, Fay"][i % 2], "Drama")
            for i in range(1, 41)]
    _, infl = film_tables(spark)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], FILM_SCHEMA).schema
    for k in range(2):
        _land(spark, rows[k * 10:(k + 1) * 10], FILM_SCHEMA, landing, f"f{k}")
    stream_profiles(spark, folder_stream(spark, landing, schema), infl, dt.date(2024, 6, 30), out, ck)
    for k in range(2, 4):
        _land(spark, rows[k * 10:(k + 1) * 10], FILM_SCHEMA, landing, f"f{k}")
    stream_profiles(spark, folder_stream(spark, landing, schema), infl, dt.date(2024, 6, 30), out, ck)
    got = {(r["role"], r["key"]): tuple(r) for r in current_profiles(spark, out).collect()}
    films = spark.createDataFrame(rows, FILM_SCHEMA)
    slots = steps.with_cast_slots(steps.clean_films(films, infl))
    expect = {(r["role"], r["key"]): tuple(r) for r in steps.all_role_profiles(slots, dt.date(2024, 6, 30)).collect()}
    assert set(got) == set(expect)
    for k in expect:
        for a, b in zip(got[k], expect[k]):
            assert a == b or abs(a - b) <= 1e-6 * max(1.0, abs(b))


def test_repeated_profile_batch_counts_films_once(spark, tmp_path):
    from reelcast.streaming.profiles import current_profiles, stream_profiles
    from tests.fixtures import FILMS, FILM_SCHEMA, film_tables

    _, infl = film_tables(spark)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "ck"
    schema = spark.createDataFrame([], FILM_SCHEMA).schema

    def profiles():
        stream_profiles(spark, folder_stream(spark, landing, schema), infl, dt.date(2024, 6, 30), out, str(ck))
        return sorted(tuple(r) for r in current_profiles(spark, out).collect())

    _land(spark, FILMS[:4], FILM_SCHEMA, landing, "f0")
    profiles()
    _land(spark, FILMS[4:], FILM_SCHEMA, landing, "f1")
    expect = profiles()
    for name in ("1", ".1.crc"):            # as if the job had stopped before it noted the end of the batch
        (ck / "commits" / name).unlink()
    assert profiles() == expect


def test_stream_of_a_table_goes_on_where_it_stopped(spark, tmp_path):
    from reelcast.streaming.store_days import store_sales_current_stream

    t = dt.datetime(2024, 1, 2)
    one_file, folder = tmp_path / "one", tmp_path / "many"
    rows = [(i, dt.date(2024, 1, 1), float(i), i, t) for i in range(4)]
    _land(spark, rows[:2], REPORTS, str(folder), "store_sales.parquet")
    one_file.mkdir()
    shutil.copy(next((folder / "store_sales.parquet").glob("part-*")), one_file / "store_sales.parquet")
    assert {r["store_id"] for r in store_sales_current_stream(spark, str(one_file)).collect()} == {0, 1}
    assert {r["store_id"] for r in store_sales_current_stream(spark, str(folder)).collect()} == {0, 1}
    spark.createDataFrame(rows[2:], REPORTS).write.mode("append").parquet(str(folder / "store_sales.parquet"))
    assert {r["store_id"] for r in store_sales_current_stream(spark, str(folder)).collect()} == {0, 1, 2, 3}


def test_feed_stream_header_before_data(spark, tmp_path):
    from reelcast.sources.csv import ingest_feed_lines
    from reelcast.streaming.feeds import stream_feed_lines

    # Feed lines made up for the test; file 2's header arrives one batch before its data.
    lines = [[(1, 1, "catalog_ref,title"), (1, 2, "a,Alpha"), (2, 1, "title,catalog_ref")],
             [(2, 2, "Beta,b"), (1, 2, "a,Alpha"), (1, 3, "bad")], [(2, 3, "Gamma,c")]]
    schema = spark.createDataFrame([], LINES).schema
    landing, base = str(tmp_path / "in"), str(tmp_path / "feed")
    for k, part in enumerate(lines):
        _land(spark, part, LINES, landing, f"f{k}")
        stream_feed_lines(spark, folder_stream(spark, landing, schema), base, f"{base}/ck")
    got = sorted((r["file_id"], r["line_no"], r["catalog_ref"], r["title"])
                 for r in read_batches(spark, f"{base}/rows").collect())
    allrows = spark.createDataFrame([r for p in lines for r in p], LINES)
    expect = sorted((r["file_id"], r["line_no"], r["catalog_ref"], r["title"])
                    for r in ingest_feed_lines(allrows).rows.collect())
    assert got == expect == [(1, 2, "a", "Alpha"), (2, 2, "b", "Beta"), (2, 3, "c", "Gamma")]
    assert [(r["file_id"], r["line_no"]) for r in read_batches(spark, f"{base}/quarantine").collect()] == [(1, 3)]


def _batches(spark, job, root, *rest):
    """How many micro-batches a job has taken for a table."""
    return spark.read.text(f"{run_path(spark, job, root, *rest)}/checkpoint/commits/[0-9]*", wholetext=True).count()


def test_profile_stream_takes_small_files_together(spark, tmp_path):
    from reelcast import presets
    from reelcast.streaming.profiles import entity_profile_incremental
    from tests.fixtures import FILMS, FILM_SCHEMA, film_tables

    root = str(tmp_path)
    spark.createDataFrame(FILMS, FILM_SCHEMA).repartition(4).write.parquet(f"{root}/films.parquet")
    film_tables(spark)[1].write.parquet(f"{root}/inflation_multipliers.parquet")
    assert entity_profile_incremental(spark, root).where("role = 'cast_1' AND key = 'Ann'").first()["lifetime_count"] == 4
    assert _batches(spark, "entity_profile_incremental", root, presets.DEFAULT_AS_OF) == 1


def test_feed_stream_takes_small_files_together(spark, tmp_path):
    from reelcast.streaming.feeds import film_feed_ingest_stream

    # Feed lines made up for the test; data lines lie in other files than their header.
    lines = [(1, 3, "b,Beta"), (1, 2, "a,Alpha"), (1, 1, "catalog_ref,title")]
    for line in lines:
        spark.createDataFrame([line], LINES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/film_feed_lines.parquet")
    assert {r["title"] for r in film_feed_ingest_stream(spark, str(tmp_path)).collect()} == {"Alpha", "Beta"}
    assert _batches(spark, "film_feed_ingest_stream", str(tmp_path)) == 1


def test_request_cut_by_the_end_of_a_file_is_whole(spark, tmp_path):
    from reelcast.streaming.requests import request_features_stream

    sent = dt.datetime(2024, 5, 1)
    lines = [(1, i + 1, 5, dt.date(2024, 4, 1) + dt.timedelta(days=i), 1, 4, 2024, "a", "b", 0, float(i), sent) for i in range(12)]
    for part in (lines[:5], lines[5:]):
        spark.createDataFrame(part, REQ).coalesce(1).write.mode("append").parquet(f"{tmp_path}/forecast_requests.parquet")
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    got = sorted(tuple(r) for r in request_features_stream(spark, str(tmp_path)).collect())
    assert got == sorted(tuple(r) for r in request_feature_frame(spark.createDataFrame(lines, REQ)).collect())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_store_stream_takes_small_files_together(spark, tmp_path):
    from reelcast.streaming.store_days import store_sales_current_stream

    rows = [(i, dt.date(2024, 1, 1), float(i), i, dt.datetime(2024, 1, 2)) for i in range(8)]
    spark.createDataFrame(rows, REPORTS).repartition(4).write.parquet(f"{tmp_path}/store_sales.parquet")
    assert store_sales_current_stream(spark, str(tmp_path)).count() == 8
    assert _batches(spark, "store_sales_current_stream", str(tmp_path)) == 1


LINES = "file_id bigint, line_no int, line string"
