"""Check the sales history that clients send with forecast requests against the store reports of the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.sources.tables import read_table

# Request lines that one task unites.
TASK_LINES = 250_000

REQUEST_HISTORY_AUDIT_SQL = """
WITH lines AS (SELECT row_number() OVER () AS line, * FROM (SELECT DISTINCT * FROM forecast_requests)),
history AS (SELECT * FROM lines WHERE store_id IS NOT NULL AND sale_date IS NOT NULL AND sales IS NOT NULL),
known AS (
  SELECT h.line, h.sales AS sent, r.sales,
    row_number() OVER (PARTITION BY h.line ORDER BY r.submitted_at DESC, r.sales DESC NULLS LAST, r.customers DESC NULLS LAST) AS age
  FROM history h JOIN store_sales r ON r.store_id = h.store_id AND r.sale_date = h.sale_date AND r.submitted_at <= h.sent_at),
judged AS (
  SELECT line, max(CASE WHEN age = 1 THEN sales END) AS now, coalesce(bool_or(sales = sent), false) AS ever,
    coalesce(bool_or(age = 1 AND sales = sent), false) AS matching
  FROM known GROUP BY line)
SELECT l.request_id, count(*) AS lines, count(h.line) AS history, count(h.line) - count(j.line) AS unreported,
  count(*) FILTER (j.matching) AS matching, count(*) FILTER (j.ever AND NOT j.matching) AS outdated,
  count(*) FILTER (NOT j.ever) AS wrong, avg(abs(h.sales - j.now)) AS mean_difference
FROM lines l LEFT JOIN history h ON h.line = l.line LEFT JOIN judged j ON j.line = l.line GROUP BY l.request_id
"""


def audit_history(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per request: how its history lines compare with the reports that had arrived when it was sent.

    A history line is ``unreported`` without such reports, ``matching`` if the current one has its sales,
    ``outdated`` if only an earlier one has them, and else ``wrong``. mean_difference is the mean absolute difference
    to the current sales. Identical lines count once.
    """
    # A store-day has a report and few corrections, so all of them fit one row.
    by_day = reports.groupBy("store_id", "sale_date").agg(F.collect_set(F.struct("submitted_at", "sales", "customers")).alias("reports"))
    known = F.filter("reports", lambda r: r["submitted_at"] <= F.col("sent_at"))
    is_history = F.col("store_id").isNotNull() & F.col("sale_date").isNotNull() & F.col("sales").isNotNull()
    # Lines lie by request before equal ones are united, in one task a core at least and as many as keep what one holds bounded.
    tasks = max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // TASK_LINES))
    lines = requests.repartition(tasks, "request_id").distinct().join(by_day, ["store_id", "sale_date"], "left").withColumns(
        {"history": is_history, "known": F.when(is_history, F.coalesce(known, F.array()))})
    now = F.array_max("known")["sales"]
    same = F.coalesce(now == F.col("sales"), F.lit(False))
    ever = F.exists("known", lambda r: F.coalesce(r["sales"] == F.col("sales"), F.lit(False)))
    kind = F.when(F.size("known") == 0, "unreported").when(same, "matching").when(ever, "outdated").otherwise("wrong")
    lines = lines.select("request_id", "history", F.when(F.col("history"), kind).alias("kind"), F.abs(F.col("sales") - now).alias("difference"))
    return lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("history").alias("history"),
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("unreported", "matching", "outdated", "wrong")],
        F.avg("difference").alias("mean_difference"))


def request_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast request's history against the store reports known when it was sent."""
    return audit_history(read_table(spark, root, "forecast_requests"), read_table(spark, root, "store_sales"))
