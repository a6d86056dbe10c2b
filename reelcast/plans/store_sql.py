"""Reference SQL (DuckDB dialect) stating what the store and request jobs return."""

# One current row per store-day: latest arrival, then greatest sales, then greatest customers
# (nulls lowest), then the remaining columns, so equal choices are settled the same way.
STORE_SALES_CURRENT_SQL = """
SELECT store_id, sale_date, day_of_week, month, year, sales, customers, is_open, promo, state_holiday,
       school_holiday, store_type, assortment, submitted_at
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, sale_date ORDER BY submitted_at DESC NULLS LAST,
        sales DESC NULLS LAST, customers DESC NULLS LAST, day_of_week DESC NULLS LAST, month DESC NULLS LAST,
        year DESC NULLS LAST, is_open DESC NULLS LAST, promo DESC NULLS LAST, state_holiday DESC NULLS LAST,
        school_holiday DESC NULLS LAST, store_type DESC NULLS LAST, assortment DESC NULLS LAST) AS rn
      FROM store_sales) s
WHERE rn = 1
"""

STORE_WINDOW_FEATURES_SQL = f"""
SELECT store_id, sale_date, sales,
  lag(sales) OVER w AS Sales_Lag1,
  CASE WHEN count(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
       THEN avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS Sales_MA7,
  CASE WHEN count(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
       THEN avg(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS Sales_MA30
FROM ({STORE_SALES_CURRENT_SQL}) c
WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)
"""

LAG_FEATURE_SQL = f"SELECT store_id, sale_date, sales, Sales_Lag1 FROM ({STORE_WINDOW_FEATURES_SQL}) w"

ROLLING_MEAN_SQL = f"SELECT store_id, sale_date, sales, Sales_MA7, Sales_MA30 FROM ({STORE_WINDOW_FEATURES_SQL}) w"

FORWARD_FILL_SQL = f"""
SELECT store_id, sale_date, sales,
  last_value(sales IGNORE NULLS) OVER (ORDER BY store_id, sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sales_filled
FROM ({STORE_SALES_CURRENT_SQL}) c
"""

IMPUTE_MEDIAN_SQL = f"""
WITH w AS ({STORE_WINDOW_FEATURES_SQL})
SELECT store_id, sale_date,
  coalesce(Sales_Lag1, (SELECT median(Sales_Lag1) FROM w)) AS Sales_Lag1,
  coalesce(Sales_MA7, (SELECT median(Sales_MA7) FROM w)) AS Sales_MA7,
  coalesce(Sales_MA30, (SELECT median(Sales_MA30) FROM w)) AS Sales_MA30
FROM w
"""

IMPUTE_MODE_SQL = f"""
WITH c AS ({STORE_SALES_CURRENT_SQL})
SELECT store_id, sale_date,
  coalesce(store_type, (SELECT v FROM (SELECT store_type AS v, count(*) AS n FROM c WHERE store_type IS NOT NULL
                        GROUP BY 1) t ORDER BY n DESC, v LIMIT 1)) AS store_type,
  coalesce(assortment, (SELECT v FROM (SELECT assortment AS v, count(*) AS n FROM c WHERE assortment IS NOT NULL
                        GROUP BY 1) t ORDER BY n DESC, v LIMIT 1)) AS assortment
FROM c
"""

FILL_CONSTANT_SQL = f"""
SELECT store_id, sale_date, coalesce(sales, 0) AS sales, coalesce(Sales_Lag1, 0) AS Sales_Lag1,
       coalesce(Sales_MA7, 0) AS Sales_MA7, coalesce(Sales_MA30, 0) AS Sales_MA30
FROM ({STORE_WINDOW_FEATURES_SQL}) w
"""

STORE_FEATURES_SQL = f"""
WITH c AS ({STORE_SALES_CURRENT_SQL}),
w AS (
  SELECT c.*, lag(sales) OVER w AS Sales_Lag1,
    CASE WHEN count(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS Sales_MA7,
    CASE WHEN count(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
         THEN avg(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS Sales_MA30
  FROM c WINDOW w AS (PARTITION BY store_id ORDER BY sale_date))
SELECT store_id AS Store, sale_date AS Date,
  coalesce(CAST(day_of_week AS DOUBLE), (SELECT median(day_of_week) FROM w), 0) AS DayOfWeek,
  coalesce(CAST(month AS DOUBLE), (SELECT median(month) FROM w), 0) AS Month,
  coalesce(CAST(year AS DOUBLE), (SELECT median(year) FROM w), 0) AS Year,
  coalesce(store_type, (SELECT v FROM (SELECT store_type AS v, count(*) AS n FROM w WHERE store_type IS NOT NULL
                        GROUP BY 1) t ORDER BY n DESC, v LIMIT 1), '0') AS StoreType,
  coalesce(assortment, (SELECT v FROM (SELECT assortment AS v, count(*) AS n FROM w WHERE assortment IS NOT NULL
                        GROUP BY 1) t ORDER BY n DESC, v LIMIT 1), '0') AS Assortment,
  coalesce(Sales_Lag1, (SELECT median(Sales_Lag1) FROM w), 0) AS Sales_Lag1,
  coalesce(Sales_MA7, (SELECT median(Sales_MA7) FROM w), 0) AS Sales_MA7,
  coalesce(Sales_MA30, (SELECT median(Sales_MA30) FROM w), 0) AS Sales_MA30
FROM w
"""

REQUEST_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM forecast_requests),
w AS (
  SELECT d.*,
    CASE WHEN store_id IS NOT NULL THEN lag(sales) OVER w END AS Sales_Lag1,
    CASE WHEN store_id IS NOT NULL AND count(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) = 7
         THEN avg(sales) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS Sales_MA7,
    CASE WHEN store_id IS NOT NULL AND count(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) = 30
         THEN avg(sales) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) END AS Sales_MA30
  FROM d WINDOW w AS (PARTITION BY request_id, store_id ORDER BY sale_date NULLS LAST, line_no)),
st AS (SELECT request_id, v FROM (SELECT request_id, store_type AS v, row_number() OVER (PARTITION BY request_id
         ORDER BY count(*) DESC, store_type) AS rn FROM w WHERE store_type IS NOT NULL GROUP BY request_id, store_type) x
       WHERE rn = 1),
sa AS (SELECT request_id, v FROM (SELECT request_id, assortment AS v, row_number() OVER (PARTITION BY request_id
         ORDER BY count(*) DESC, assortment) AS rn FROM w WHERE assortment IS NOT NULL GROUP BY request_id, assortment) x
       WHERE rn = 1)
SELECT w.request_id, w.line_no,
  coalesce(CAST(store_id AS DOUBLE), median(store_id) OVER r, 0) AS Store,
  coalesce(CAST(day_of_week AS DOUBLE), median(day_of_week) OVER r, 0) AS DayOfWeek,
  coalesce(CAST(month AS DOUBLE), median(month) OVER r, 0) AS Month,
  coalesce(CAST(year AS DOUBLE), median(year) OVER r, 0) AS Year,
  coalesce(store_type, st.v, '0') AS StoreType,
  coalesce(assortment, sa.v, '0') AS Assortment,
  coalesce(Sales_Lag1, median(Sales_Lag1) OVER r, 0) AS Sales_Lag1,
  coalesce(Sales_MA7, median(Sales_MA7) OVER r, 0) AS Sales_MA7,
  coalesce(Sales_MA30, median(Sales_MA30) OVER r, 0) AS Sales_MA30
FROM w LEFT JOIN st ON st.request_id = w.request_id LEFT JOIN sa ON sa.request_id = w.request_id
WINDOW r AS (PARTITION BY w.request_id)
"""

# The streamed versions end in the same rows as the batch jobs.
STORE_SALES_CURRENT_STREAM_SQL = STORE_SALES_CURRENT_SQL
REQUEST_FEATURES_STREAM_SQL = REQUEST_FEATURES_SQL
