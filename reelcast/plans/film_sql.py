"""Reference SQL (DuckDB dialect) stating what the film jobs return, over views named after the
tables. Used by the tests to check the Spark jobs on real tables; as_of is 2024-06-30."""

# Clean films: parsed dates, required values, complete rows, inflation join and adjustment.
FILM_CLEAN_SQL = """
SELECT film_id, title, release_date, box_office_opening_day, "cast", director, genre, language,
       runtime_min, CAST(year(release_date) AS INTEGER) AS release_year,
       CAST(m.multiplier AS DOUBLE) AS Multiplier,
       box_office_opening_day * CAST(m.multiplier AS DOUBLE) AS OpeningDay_adjusted
FROM (
  SELECT film_id, title,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
         box_office_opening_day, "cast", director, genre, language, runtime_min
  FROM films
  WHERE box_office_opening_day IS NOT NULL AND NOT isnan(box_office_opening_day) AND "cast" IS NOT NULL
) f
JOIN inflation_multipliers m ON m.year = year(f.release_date)
WHERE film_id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL AND director IS NOT NULL
  AND genre IS NOT NULL AND language IS NOT NULL AND runtime_min IS NOT NULL
"""

# Clean films with the three billing slots.
SLOTS_SQL = f"""
SELECT *, split_part("cast", ',', 1) AS cast_1,
       CASE WHEN length("cast") - length(replace("cast", ',', '')) >= 1 THEN split_part("cast", ', ', 2) ELSE '' END AS cast_2,
       CASE WHEN length("cast") - length(replace("cast", ',', '')) >= 2 THEN split_part("cast", ', ', 3) ELSE '' END AS cast_3
FROM ({FILM_CLEAN_SQL}) c
"""

# Clean films in long form: one row per (role, key).
ROLE_ROWS_SQL = f"""
SELECT 'cast_1' AS role, split_part(cast_1, ',', 1) AS key, film_id, release_date, OpeningDay_adjusted FROM ({SLOTS_SQL}) s
UNION ALL SELECT 'cast_2', split_part(cast_2, ',', 1), film_id, release_date, OpeningDay_adjusted FROM ({SLOTS_SQL}) s
UNION ALL SELECT 'cast_3', split_part(cast_3, ',', 1), film_id, release_date, OpeningDay_adjusted FROM ({SLOTS_SQL}) s
UNION ALL SELECT 'dir', split_part(director, ',', 1), film_id, release_date, OpeningDay_adjusted FROM ({SLOTS_SQL}) s
"""

ENTITY_PROFILE_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY role, key ORDER BY release_date DESC, film_id ASC) AS rn
  FROM ({ROLE_ROWS_SQL}) x
)
SELECT role, key,
  max(CASE WHEN rn = 1 THEN OpeningDay_adjusted END) AS last_collection,
  avg(CASE WHEN rn <= 2 THEN OpeningDay_adjusted END) AS last_2_mean,
  avg(CASE WHEN rn <= 3 THEN OpeningDay_adjusted END) AS last_3_mean,
  avg(CASE WHEN rn <= 5 THEN OpeningDay_adjusted END) AS last_5_mean,
  avg(CASE WHEN rn <= 10 THEN OpeningDay_adjusted END) AS last_10_mean,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 365 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_1year_count,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 730 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_2year_count,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 1095 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_3year_count,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 1825 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_5year_count,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 3650 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_10year_count,
  CAST(count(*) FILTER (WHERE release_date > DATE '2024-06-30' - 7300 AND release_date <= DATE '2024-06-30') AS BIGINT) AS last_20year_count,
  CAST(count(*) AS BIGINT) AS lifetime_count
FROM r GROUP BY role, key
"""

LEAD_PROFILE_SQL = f"SELECT * FROM ({ENTITY_PROFILE_SQL}) p WHERE role = 'cast_1'"

LEAD_TIERS_SQL = f"""
SELECT key AS cast_1, last_3_mean AS cast_1_last_3_mean, lifetime_count AS cast_1_lifetime_count,
  CASE WHEN last_3_mean > 100000000 AND lifetime_count > 12 THEN 'Top-Tier'
       WHEN last_3_mean > 60000000 AND lifetime_count > 7 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS cast_1_class
FROM ({LEAD_PROFILE_SQL}) p
"""

LATEST_VALUE_SQL = f"SELECT key AS cast_1, last_collection AS cast_1_last_collection FROM ({LEAD_PROFILE_SQL}) p"

LAST_N_MEAN_SQL = f"""
SELECT key AS cast_1, last_2_mean AS cast_1_last_2_mean, last_3_mean AS cast_1_last_3_mean,
       last_5_mean AS cast_1_last_5_mean, last_10_mean AS cast_1_last_10_mean
FROM ({LEAD_PROFILE_SQL}) p
"""

TRAILING_COUNT_SQL = f"""
SELECT key AS cast_1, last_1year_count AS cast_1_last_1year_count, last_2year_count AS cast_1_last_2year_count,
       last_3year_count AS cast_1_last_3year_count, last_5year_count AS cast_1_last_5year_count,
       last_10year_count AS cast_1_last_10year_count, last_20year_count AS cast_1_last_20year_count
FROM ({LEAD_PROFILE_SQL}) p
"""

LIFETIME_COUNT_SQL = f"SELECT key AS cast_1, lifetime_count AS cast_1_lifetime_count FROM ({LEAD_PROFILE_SQL}) p"

TOP_N_PER_GROUP_SQL = f"""
SELECT cast_1, CAST(recency AS INTEGER) AS recency, film_id, release_date, OpeningDay_adjusted FROM (
  SELECT split_part("cast", ',', 1) AS cast_1, film_id, release_date, OpeningDay_adjusted,
         row_number() OVER (PARTITION BY split_part("cast", ',', 1) ORDER BY release_date DESC, film_id) AS recency
  FROM ({FILM_CLEAN_SQL}) c) t
WHERE recency <= 10
"""

DIRECTOR_PROFILES_SQL = f"""
SELECT key AS director, last_collection AS dir_last_collection, last_2_mean AS dir_last_2_mean,
  last_3_mean AS dir_last_3_mean, last_5_mean AS dir_last_5_mean, last_10_mean AS dir_last_10_mean,
  last_1year_count AS dir_last_1year_count, last_2year_count AS dir_last_2year_count,
  last_3year_count AS dir_last_3year_count, last_5year_count AS dir_last_5year_count,
  last_10year_count AS dir_last_10year_count, last_20year_count AS dir_last_20year_count,
  lifetime_count AS dir_lifetime_count,
  CASE WHEN last_3_mean > 120000000 AND lifetime_count >= 9 THEN 'Top-Tier'
       WHEN last_3_mean > 75000000 AND lifetime_count >= 5 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS dir_class
FROM ({ENTITY_PROFILE_SQL}) p WHERE role = 'dir'
"""

PROFILE_KEY_SKEW_SQL = f"""
WITH k AS (SELECT role, key, count(*) AS rows FROM ({ROLE_ROWS_SQL}) x GROUP BY role, key),
     t AS (SELECT role, sum(rows) AS total FROM k GROUP BY role)
SELECT role, CAST(rank AS INTEGER) AS rank, key, CAST(rows AS BIGINT) AS rows, CAST(rows AS DOUBLE) / total AS share
FROM (SELECT k.*, t.total, row_number() OVER (PARTITION BY k.role ORDER BY rows DESC, key) AS rank
      FROM k JOIN t USING (role)) r
WHERE rank <= 20
"""


def _prefixed(role: str) -> str:
    measures = ["last_collection", "last_2_mean", "last_3_mean", "last_5_mean", "last_10_mean",
                "last_1year_count", "last_2year_count", "last_3year_count", "last_5year_count",
                "last_10year_count", "last_20year_count", "lifetime_count"]
    return ", ".join(f"{role}.{m} AS {role}_{m}" for m in measures)


# Clean films with slots, calendar, genre slots and the four attached (unscaled) profiles.
ATTACHED_SQL = f"""
WITH p AS ({ENTITY_PROFILE_SQL}),
s AS ({SLOTS_SQL})
SELECT s.*,
  CAST(2024 - year(s.release_date) AS INTEGER) AS year_since_release,
  CAST(month(s.release_date) AS INTEGER) AS month_of_year,
  CAST(day(s.release_date) AS INTEGER) AS day_of_month,
  CASE WHEN split_part(genre, ',', 1) IN ('Action', 'Comedy', 'Drama', 'Crime') THEN split_part(genre, ',', 1) ELSE 'Others' END AS genre_final,
  CASE WHEN (CASE WHEN genre LIKE '%,%' THEN split_part(genre, ', ', 2) ELSE '' END) = 'War' THEN 'Action'
       WHEN (CASE WHEN genre LIKE '%,%' THEN split_part(genre, ', ', 2) ELSE '' END) IN ('Action', 'Comedy', 'Drama', 'Crime')
       THEN split_part(genre, ', ', 2) ELSE 'Others' END AS genre_final_2,
  {_prefixed('cast_1')}, {_prefixed('cast_2')}, {_prefixed('cast_3')}, {_prefixed('dir')}
FROM s
JOIN p AS cast_1 ON cast_1.role = 'cast_1' AND cast_1.key = s.cast_1
JOIN p AS cast_2 ON cast_2.role = 'cast_2' AND cast_2.key = s.cast_2
JOIN p AS cast_3 ON cast_3.role = 'cast_3' AND cast_3.key = s.cast_3
JOIN p AS dir ON dir.role = 'dir' AND dir.key = s.director
"""

_MEASURES = ["last_collection", "last_2_mean", "last_3_mean", "last_5_mean", "last_10_mean",
             "last_1year_count", "last_2year_count", "last_3year_count", "last_5year_count",
             "last_10year_count", "last_20year_count", "lifetime_count"]

ATTACH_PROFILES_SQL = ("SELECT film_id, " + ", ".join(f"{r}_{m}" for r in ("cast_1", "cast_2", "cast_3", "dir")
                                                   for m in _MEASURES) + f" FROM ({ATTACHED_SQL}) a")

_TIERS = """
  CASE WHEN cast_1_last_3_mean > 100000000 AND cast_1_lifetime_count > 12 THEN 'Top-Tier'
       WHEN cast_1_last_3_mean > 60000000 AND cast_1_lifetime_count > 7 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS cast_1_class,
  CASE WHEN cast_2_last_3_mean > 100000000 AND cast_2_lifetime_count > 12 THEN 'Top-Tier'
       WHEN cast_2_last_3_mean > 60000000 AND cast_2_lifetime_count > 7 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS cast_2_class,
  CASE WHEN cast_3_last_3_mean > 100000000 AND cast_3_lifetime_count > 12 THEN 'Top-Tier'
       WHEN cast_3_last_3_mean > 60000000 AND cast_3_lifetime_count > 7 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS cast_3_class,
  CASE WHEN dir_last_3_mean > 120000000 AND dir_lifetime_count >= 9 THEN 'Top-Tier'
       WHEN dir_last_3_mean > 75000000 AND dir_lifetime_count >= 5 THEN 'Mid-Tier' ELSE 'Low-Tier' END AS dir_class
"""

CAST_TIER_SQL = f"SELECT film_id, cast_1_class, cast_2_class, cast_3_class FROM (SELECT film_id, {_TIERS} FROM ({ATTACHED_SQL}) a) t"

DIRECTOR_TIER_SQL = f"SELECT film_id, dir_class FROM (SELECT film_id, {_TIERS} FROM ({ATTACHED_SQL}) a) t"

LABEL_ENCODE_SQL = f"""
SELECT film_id,
  CAST(dense_rank() OVER (ORDER BY cast_1_class) - 1 AS INTEGER) AS cast_1_classnew,
  CAST(dense_rank() OVER (ORDER BY cast_2_class) - 1 AS INTEGER) AS cast_2_classnew,
  CAST(dense_rank() OVER (ORDER BY cast_3_class) - 1 AS INTEGER) AS cast_3_classnew,
  CAST(dense_rank() OVER (ORDER BY dir_class) - 1 AS INTEGER) AS dir_classnew
FROM (SELECT film_id, {_TIERS} FROM ({ATTACHED_SQL}) a) t
"""

ONE_HOT_SQL = f"""
SELECT film_id,
  CAST(genre_final = 'Action' AS INTEGER) AS genre_Action, CAST(genre_final = 'Comedy' AS INTEGER) AS genre_Comedy,
  CAST(genre_final = 'Crime' AS INTEGER) AS genre_Crime, CAST(genre_final = 'Drama' AS INTEGER) AS genre_Drama,
  CAST(genre_final = 'Others' AS INTEGER) AS genre_Others,
  CAST(genre_final_2 = 'Action' AS INTEGER) AS genre_Action_1, CAST(genre_final_2 = 'Comedy' AS INTEGER) AS genre_Comedy_1,
  CAST(genre_final_2 = 'Crime' AS INTEGER) AS genre_Crime_1, CAST(genre_final_2 = 'Drama' AS INTEGER) AS genre_Drama_1,
  CAST(genre_final_2 = 'Others' AS INTEGER) AS genre_Others_1
FROM ({ATTACHED_SQL}) a
"""

_SCALED = [f"{r}_{m}" for r in ("cast_1", "cast_2", "cast_3", "dir")
           for m in ("last_collection", "last_2_mean", "last_3_mean", "last_5_mean", "last_10_mean")]

STANDARD_SCALE_SQL = ("SELECT film_id, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 ELSE stddev_pop({c}) OVER () END AS {c}"
    for c in _SCALED) + f" FROM ({ATTACHED_SQL}) a")

SCALER_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n, avg({c}) AS mean, stddev_pop({c}) AS std FROM ({ATTACHED_SQL}) a"
    for c in _SCALED)

_BAND_INDEX = """CASE WHEN v IS NULL OR isnan(v) OR v < 0 THEN NULL
  WHEN v <= 5000000 THEN 0 WHEN v <= 10000000 THEN 1 WHEN v <= 25000000 THEN 2 WHEN v <= 50000000 THEN 3
  WHEN v <= 75000000 THEN 4 WHEN v <= 100000000 THEN 5 WHEN v <= 150000000 THEN 6 WHEN v <= 200000000 THEN 7
  WHEN v <= 250000000 THEN 8 WHEN v <= 300000000 THEN 9 WHEN v <= 350000000 THEN 10 WHEN v <= 400000000 THEN 11
  WHEN v <= 500000000 THEN 12 WHEN v <= 700000000 THEN 13 END"""

_BAND_LABEL = """CASE band_index WHEN 0 THEN '(-0.001, 5000000.0]' WHEN 1 THEN '(5000000.0, 10000000.0]'
  WHEN 2 THEN '(10000000.0, 25000000.0]' WHEN 3 THEN '(25000000.0, 50000000.0]' WHEN 4 THEN '(50000000.0, 75000000.0]'
  WHEN 5 THEN '(75000000.0, 100000000.0]' WHEN 6 THEN '(100000000.0, 150000000.0]' WHEN 7 THEN '(150000000.0, 200000000.0]'
  WHEN 8 THEN '(200000000.0, 250000000.0]' WHEN 9 THEN '(250000000.0, 300000000.0]' WHEN 10 THEN '(300000000.0, 350000000.0]'
  WHEN 11 THEN '(350000000.0, 400000000.0]' WHEN 12 THEN '(400000000.0, 500000000.0]' WHEN 13 THEN '(500000000.0, 700000000.0]' END"""

BIN_VALUES_SQL = f"""
SELECT film_id, OpeningDay_adjusted, band_index, {_BAND_LABEL} AS OpeningDayBins FROM (
  SELECT film_id, OpeningDay_adjusted, CAST({_BAND_INDEX.replace('v', 'OpeningDay_adjusted')} AS INTEGER) AS band_index
  FROM ({FILM_CLEAN_SQL}) c) b
"""

BAND_CLASS_BALANCE_SQL = f"""
SELECT OpeningDayBins, band_index, CAST(count(*) AS BIGINT) AS films,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM (SELECT {_BAND_LABEL} AS OpeningDayBins, band_index FROM (
        SELECT CAST({_BAND_INDEX.replace('v', 'OpeningDay_adjusted')} AS INTEGER) AS band_index FROM ({ATTACHED_SQL}) a) x) y
GROUP BY OpeningDayBins, band_index
"""

_DATE_OK = "regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL"

PARSE_DATE_SQL = f"""
SELECT film_id, release_date AS release_date_text,
  CASE WHEN {_DATE_OK} THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
  CASE WHEN release_date IS NULL THEN 'missing' WHEN {_DATE_OK} THEN 'ok' ELSE 'invalid' END AS status
FROM films
"""

INFLATION_JOIN_SQL = f"""
SELECT film_id, CAST(year(d) AS INTEGER) AS release_year, CAST(m.multiplier AS DOUBLE) AS Multiplier
FROM (SELECT film_id, CASE WHEN {_DATE_OK} THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d FROM films) f
JOIN inflation_multipliers m ON m.year = year(f.d)
"""

INFLATION_ADJUST_SQL = f"""
SELECT film_id, box_office_opening_day, CAST(m.multiplier AS DOUBLE) AS Multiplier,
       box_office_opening_day * CAST(m.multiplier AS DOUBLE) AS OpeningDay_adjusted
FROM (SELECT film_id, box_office_opening_day,
             CASE WHEN {_DATE_OK} THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS d FROM films) f
JOIN inflation_multipliers m ON m.year = year(f.d)
"""

LIST_SLOTS_SQL = f"SELECT film_id, \"cast\", cast_1, cast_2, cast_3 FROM ({SLOTS_SQL}) s"

CALENDAR_FEATURES_SQL = f"""
SELECT film_id, release_date, CAST(2024 - year(release_date) AS INTEGER) AS year_since_release,
       CAST(month(release_date) AS INTEGER) AS month_of_year, CAST(day(release_date) AS INTEGER) AS day_of_month
FROM ({FILM_CLEAN_SQL}) c
"""

_SLOT1 = "split_part(genre, ',', 1)"
_SLOT2 = "CASE WHEN genre LIKE '%,%' THEN split_part(genre, ', ', 2) ELSE '' END"

GENRE_SLOTS_SQL = f"""
SELECT film_id, genre,
  CASE WHEN {_SLOT1} IN ('Action', 'Comedy', 'Drama', 'Crime') THEN {_SLOT1} ELSE 'Others' END AS genre_final,
  CASE WHEN ({_SLOT2}) = 'War' THEN 'Action' WHEN ({_SLOT2}) IN ('Action', 'Comedy', 'Drama', 'Crime') THEN {_SLOT2} ELSE 'Others' END AS genre_final_2
FROM ({FILM_CLEAN_SQL}) c
"""

REMAP_VALUES_SQL = f"""
SELECT film_id, {_SLOT2} AS slot_2_raw, CASE WHEN ({_SLOT2}) = 'War' THEN 'Action' ELSE {_SLOT2} END AS slot_2
FROM ({FILM_CLEAN_SQL}) c
"""

COLLAPSE_CATEGORIES_SQL = f"""
SELECT film_id, {_SLOT1} AS slot_1_raw,
  CASE WHEN {_SLOT1} IN ('Action', 'Comedy', 'Drama', 'Crime') THEN {_SLOT1} ELSE 'Others' END AS genre_final
FROM ({FILM_CLEAN_SQL}) c
"""

DROP_COLUMNS_SQL = """
SELECT film_id, title, release_date, box_office_opening_day, box_office_opening_weekend, "cast", director,
       genre, language, runtime_min, trailer_id_1, trailer_id_3, trailer_id_4 FROM films
"""

DROP_NULL_SUBSET_SQL = """
SELECT * FROM films WHERE box_office_opening_day IS NOT NULL AND NOT isnan(box_office_opening_day) AND "cast" IS NOT NULL
"""

DROP_NULL_ANY_SQL = """
SELECT film_id, title, release_date, box_office_opening_day, "cast", director, genre, language, runtime_min
FROM films
WHERE film_id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL AND box_office_opening_day IS NOT NULL
  AND NOT isnan(box_office_opening_day) AND "cast" IS NOT NULL AND director IS NOT NULL AND genre IS NOT NULL
  AND language IS NOT NULL AND runtime_min IS NOT NULL
"""

DUPLICATE_COUNT_SQL = """
SELECT CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups
FROM (SELECT count(*) AS n FROM films
      GROUP BY catalog_ref, source_ref, title, release_date, box_office_opening_day, box_office_opening_weekend,
               "cast", director, genre, language, runtime_min, trailer_id_1, trailer_id_3, trailer_id_4) g
"""

FILM_CLEANING_REPORT_SQL = f"""
WITH stages AS (
  SELECT 1 AS stage_no, 'raw' AS stage, (SELECT count(*) FROM films) AS rows
  UNION ALL SELECT 2, 'required', (SELECT count(*) FROM films WHERE box_office_opening_day IS NOT NULL
                                   AND NOT isnan(box_office_opening_day) AND "cast" IS NOT NULL)
  UNION ALL SELECT 3, 'complete', (SELECT count(*) FROM films WHERE box_office_opening_day IS NOT NULL
      AND NOT isnan(box_office_opening_day) AND "cast" IS NOT NULL AND title IS NOT NULL AND {_DATE_OK}
      AND director IS NOT NULL AND genre IS NOT NULL AND language IS NOT NULL AND runtime_min IS NOT NULL)
  UNION ALL SELECT 4, 'in_lookup', (SELECT count(*) FROM ({FILM_CLEAN_SQL}) c)
  UNION ALL SELECT 5, 'profiled', (SELECT count(*) FROM ({ATTACHED_SQL}) a)
  UNION ALL SELECT 6, 'banded', (SELECT count(*) FROM ({ATTACHED_SQL}) a
                                 WHERE OpeningDay_adjusted >= 0 AND OpeningDay_adjusted <= 700000000)
  UNION ALL SELECT 7, 'repeated', (SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT title, release_date,
      box_office_opening_day, "cast", director, genre, language, runtime_min FROM ({ATTACHED_SQL}) a) d) FROM ({ATTACHED_SQL}) a)
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(rows AS BIGINT) AS rows,
       CAST(CASE WHEN stage = 'repeated' THEN NULL ELSE lag(rows) OVER (ORDER BY stage_no) - rows END AS BIGINT) AS dropped
FROM stages
"""

CSV_ROUNDTRIP_SQL = FILM_CLEAN_SQL

# Profiles kept current from a stream end equal to profiles built in one pass.
ENTITY_PROFILE_INCREMENTAL_SQL = ENTITY_PROFILE_SQL

# The 51 model features (z-scored money measures) and the band label, in model order.
_COUNTS_IN_MODEL = ([f"{r}_last_{n}year_count" for r in ("cast_1", "cast_2", "cast_3") for n in (2, 3, 5)])
_MODEL_COLUMNS = (["year_since_release", "month_of_year", "day_of_month"]
                  + [c for r in ("cast_1", "cast_2", "cast_3")
                     for c in (f"{r}_last_2year_count", f"{r}_last_3year_count", f"{r}_last_5year_count",
                               f"{r}_lifetime_count")]
                  + [f"dir_last_{n}year_count" for n in (2, 3, 5, 10, 20)] + ["dir_lifetime_count"]
                  + _SCALED
                  + [f"genre_{g}" for g in ("Action", "Crime", "Comedy", "Drama", "Others")]
                  + [f"genre_{g}_1" for g in ("Action", "Crime", "Comedy", "Drama", "Others")])

FILM_MODEL_INPUT_SQL = f"""
WITH a AS ({ATTACHED_SQL}),
s AS (
  SELECT a.*,
    {", ".join(f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1 ELSE stddev_pop({c}) OVER () END AS z_{c}" for c in _SCALED)},
    CAST(genre_final = 'Action' AS INTEGER) AS genre_Action, CAST(genre_final = 'Crime' AS INTEGER) AS genre_Crime,
    CAST(genre_final = 'Comedy' AS INTEGER) AS genre_Comedy, CAST(genre_final = 'Drama' AS INTEGER) AS genre_Drama,
    CAST(genre_final = 'Others' AS INTEGER) AS genre_Others,
    CAST(genre_final_2 = 'Action' AS INTEGER) AS genre_Action_1, CAST(genre_final_2 = 'Crime' AS INTEGER) AS genre_Crime_1,
    CAST(genre_final_2 = 'Comedy' AS INTEGER) AS genre_Comedy_1, CAST(genre_final_2 = 'Drama' AS INTEGER) AS genre_Drama_1,
    CAST(genre_final_2 = 'Others' AS INTEGER) AS genre_Others_1,
    CAST({_BAND_INDEX.replace('v', 'OpeningDay_adjusted')} AS INTEGER) AS band_index
  FROM a)
SELECT film_id, {", ".join(("z_" + c + " AS " + c) if c in _SCALED else c for c in _MODEL_COLUMNS)},
  {_BAND_LABEL} AS OpeningDayBins
FROM s
"""

# Row count, column count and nulls per column of three tables (NaN counts as null).
_PROFILED = {
    "films": ["film_id", "catalog_ref", "source_ref", "title", "release_date", "box_office_opening_day",
              "box_office_opening_weekend", "cast", "director", "genre", "language", "runtime_min",
              "trailer_id_1", "trailer_id_3", "trailer_id_4"],
    "store_sales": ["store_id", "sale_date", "day_of_week", "month", "year", "sales", "customers", "is_open",
                    "promo", "state_holiday", "school_holiday", "store_type", "assortment", "submitted_at"],
    "forecast_requests": ["request_id", "line_no", "store_id", "sale_date", "day_of_week", "month", "year",
                          "store_type", "assortment", "promo", "sales", "sent_at"],
}
_FLOATING = {"box_office_opening_day", "box_office_opening_weekend", "sales"}

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
    f"CAST(count(*) AS BIGINT) AS rows, CAST({len(cols)} AS INTEGER) AS columns, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL{f' OR isnan(\"{c}\")' if c in _FLOATING else ''}) AS BIGINT) AS nulls "
    f"FROM {t}"
    for t, cols in _PROFILED.items() for i, c in enumerate(cols))
