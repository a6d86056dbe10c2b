"""Physical-plan checks: built-in expressions only, bounded shuffles, filters reaching the scan."""

import re

import pytest

from reelcast.plans import feeds, film_history, film_queries, request_audit, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profiles_limit_rows_before_their_shuffles(spark, small):
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(film_queries.entity_profile(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "WindowGroupLimit" in plan


def test_films_are_not_shuffled_to_their_profiles(spark, small):
    spark.catalog.clearCache()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(film_queries.attach_profiles(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan.split("InMemoryRelation")[0]


def test_request_features_shuffle_once(spark, small):
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(stores.request_features(spark, small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1


def test_store_reports_are_shuffled_and_sorted_once(spark, small):
    spark.catalog.clearCache()
    reports = spark.read.parquet(f"{small}/store_sales.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plans = [_plan(stores.current_store_days(reports)), _plan(stores.windowed_store_days(reports))]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    for plan in plans:
        above, below = plan.split("Exchange hashpartitioning")
        assert "SortAggregate" in above and "Sort" not in below


def test_required_values_reach_the_scan(spark, small):
    plan = _plan(film_queries.film_clean(spark, small))
    assert "IsNotNull(box_office_opening_day)" in plan and "IsNotNull(cast)" in plan


def test_feed_fields_are_unquoted_once_for_all_columns(spark, small):
    columns = feeds.film_feed_ingest(spark, small)._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "catalog_ref" in columns and "replace(" not in columns


def test_counts_of_earlier_films_are_running_sums(spark, small):
    starts = re.findall(r"specifiedwindowframe\(RangeFrame, ([^,]+),", _plan(film_history.profiles_before_release(spark, small)))
    assert starts and set(starts) == {"unboundedpreceding$()"}


def test_request_lines_are_united_where_their_request_lies(spark, small):
    keys = re.findall(r"Exchange hashpartitioning\((request_id[^)]*)\)", _plan(request_audit.request_history_audit(spark, small)))
    assert keys and all(len(re.findall(r"#", k)) == 1 for k in keys)
