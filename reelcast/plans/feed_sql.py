"""Reference SQL (DuckDB dialect) stating what the feed jobs return."""

from reelcast.plans.film_sql import FILM_CLEAN_SQL

# Header fields per file with repaired names (blank -> 'Unnamed: <pos>', repeats -> _1, _2 ...).
CSV_HEADER_REPAIR_SQL = """
WITH h AS (
  SELECT DISTINCT file_id,
    regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS l
  FROM film_feed_lines WHERE line_no = 1),
f AS (
  SELECT file_id, CAST(pos - 1 AS INTEGER) AS position,
    CASE WHEN length(raw) >= 2 AND raw LIKE '"%"' THEN replace(raw[2:-2], '""', '"') ELSE raw END AS raw_name
  FROM (SELECT file_id, unnest(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS raw,
               unnest(range(1, len(regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1)) + 1)) AS pos
        FROM h) x),
b AS (SELECT *, CASE WHEN raw_name = '' THEN 'Unnamed: ' || position ELSE raw_name END AS base FROM f)
SELECT file_id, position, raw_name,
  CASE WHEN k = 0 THEN base ELSE base || '_' || k END AS name
FROM (SELECT *, row_number() OVER (PARTITION BY file_id, base ORDER BY position) - 1 AS k FROM b) y
"""

_NA = ("'', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', "
       "'-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")


def _field(name: str, cast: str | None = None) -> str:
    raw = (f"CASE WHEN list_position(names, '{name}') > 0 THEN "
           f"list_extract(fields, list_position(names, '{name}')) END")
    unq = (f"CASE WHEN length({raw}) >= 2 AND ({raw}) LIKE '\"%\"' THEN replace(({raw})[2:-2], '\"\"', '\"') "
           f"ELSE {raw} END")
    val = f"CASE WHEN ({unq}) IN ({_NA}) THEN NULL ELSE {unq} END"
    return f"TRY_CAST({val} AS {cast}) AS {name}" if cast else f"{val} AS {name}"


FILM_FEED_INGEST_SQL = f"""
WITH names AS (
  SELECT file_id, list(name ORDER BY position) AS names FROM ({CSV_HEADER_REPAIR_SQL}) r GROUP BY file_id),
u AS (SELECT DISTINCT file_id, line_no,
        regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS l
      FROM film_feed_lines WHERE line_no > 1),
d AS (SELECT u.file_id, u.line_no, regexp_extract_all(',' || l, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields, n.names
      FROM u JOIN names n ON n.file_id = u.file_id WHERE l <> '')
SELECT file_id, line_no, {_field('catalog_ref')}, {_field('title')}, {_field('release_date')},
  {_field('box_office_opening_day', 'DOUBLE')}, {_field('box_office_opening_weekend', 'DOUBLE')},
  {_field('cast')}, {_field('director')}, {_field('genre')}, {_field('language')},
  {_field('runtime_min', 'INTEGER')}, {_field('trailer_id_1')}, {_field('trailer_id_3')}, {_field('trailer_id_4')}
FROM d WHERE len(fields) = len(names)
"""

CSV_ROUNDTRIP_SQL = FILM_CLEAN_SQL

# The streamed ingest ends in the same rows as the batch ingest.
FILM_FEED_INGEST_STREAM_SQL = FILM_FEED_INGEST_SQL
