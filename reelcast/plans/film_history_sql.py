"""Reference SQL (DuckDB dialect) for films' profiles before their release and their drift."""

from reelcast import presets
from reelcast.plans.film_sql import ROLE_ROWS_SQL

_COUNTS = "".join(f"""
  count(*) FILTER (WHERE h.release_date > f.release_date - {365 * n}) AS last_{n}year_count,""" for n in presets.TRAILING_YEARS)
_MEANS = "".join(f"""
  avg(h.OpeningDay_adjusted) FILTER (WHERE h.recency <= {n}) AS last_{n}_mean,""" for n in presets.RECENT_NS)
_BY_ROLE = ", ".join(f"max({m}) FILTER (WHERE role = '{r}') AS {r}_{m}" for r in presets.ROLES for m in presets.PROFILE_MEASURES)

PROFILES_BEFORE_RELEASE_SQL = f"""
WITH dated AS (
  SELECT film_id, "cast", director, CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
         THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date
  FROM films
), asked AS (
  SELECT film_id, release_date, unnest(['cast_1', 'cast_2', 'cast_3', 'dir']) AS role, unnest([
    split_part("cast", ',', 1),
    CASE WHEN contains("cast", ',') THEN split_part(split_part("cast", ', ', 2), ',', 1) ELSE '' END,
    CASE WHEN length("cast") - length(replace("cast", ',', '')) >= 2 THEN split_part(split_part("cast", ', ', 3), ',', 1) ELSE '' END,
    split_part(director, ',', 1)]) AS key
  FROM dated WHERE release_date IS NOT NULL AND "cast" IS NOT NULL AND director IS NOT NULL
), earlier AS (
  SELECT a.film_id AS asked_id, a.role, h.release_date, h.OpeningDay_adjusted,
         row_number() OVER (PARTITION BY a.film_id, a.role ORDER BY h.release_date DESC, h.film_id) AS recency
  FROM asked a JOIN ({ROLE_ROWS_SQL}) h ON h.role = a.role AND h.key = a.key AND h.release_date < a.release_date
), measured AS (
  SELECT f.film_id, f.role,
  max(h.OpeningDay_adjusted) FILTER (WHERE h.recency = 1) AS last_collection,{_MEANS}{_COUNTS}
  count(h.recency) AS lifetime_count
  FROM asked f LEFT JOIN earlier h ON h.asked_id = f.film_id AND h.role = f.role
  GROUP BY f.film_id, f.role
)
SELECT film_id, {_BY_ROLE} FROM measured GROUP BY film_id
"""

_MEASURES = [f"{r}_{m}" for r in presets.ROLES for m in presets.PROFILE_MEASURES]
_VALUES = ", ".join(f"CAST({f'round({m})' if m in presets.scaled_columns() else m} AS DOUBLE)" for m in _MEASURES)

FILM_FEATURE_DRIFT_SQL = f"""
WITH dated AS (
  SELECT film_id, CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) AS release_date FROM films
), long AS (
  SELECT release_date > DATE '2024-06-30' - 365 AS recent, unnest({_MEASURES}) AS measure, unnest([{_VALUES}]) AS value
  FROM ({PROFILES_BEFORE_RELEASE_SQL}) p JOIN dated USING (film_id) WHERE release_date <= DATE '2024-06-30'
), shares AS (
  SELECT measure, count(*) FILTER (WHERE NOT recent) OVER upto / nullif(count(*) FILTER (WHERE NOT recent) OVER whole, 0) AS earlier,
         count(*) FILTER (WHERE recent) OVER upto / nullif(count(*) FILTER (WHERE recent) OVER whole, 0) AS recent
  FROM long WHERE value IS NOT NULL WINDOW upto AS (PARTITION BY measure ORDER BY value), whole AS (PARTITION BY measure)
)
SELECT measure, avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE NOT recent) AS earlier_nulls,
       avg(CAST(value IS NULL AS INTEGER)) FILTER (WHERE recent) AS recent_nulls,
       (SELECT max(abs(s.earlier - s.recent)) FROM shares s WHERE s.measure = long.measure) AS distance
FROM long GROUP BY measure
"""
