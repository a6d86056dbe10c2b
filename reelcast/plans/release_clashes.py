"""How crowded each release date is: the other films that open around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.functions import genres_in, parse_ymd
from reelcast.sources.tables import read_table

RELEASE_CLASHES_SQL = r"""
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS day,
         list_filter(list_transform(string_split(coalesce(genre, ''), ','),
           lambda g: lower(regexp_replace(g, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'))), lambda g: g <> '') AS genres,
         min(film_id) OVER (PARTITION BY catalog_ref, source_ref, title, release_date, box_office_opening_day,
           box_office_opening_weekend, "cast", director, genre, language, runtime_min, trailer_id_1, trailer_id_3, trailer_id_4) AS one
  FROM films)
SELECT a.film_id, a.day AS release_date, count(b.film_id) AS rivals,
       count(b.film_id) FILTER (WHERE b.language = a.language) AS same_language,
       count(b.film_id) FILTER (WHERE list_has_any(a.genres, b.genres)) AS shared_genre
FROM dated a LEFT JOIN dated b ON b.film_id = b.one AND b.one <> a.one AND b.day BETWEEN a.day - 7 AND a.day + 7
WHERE a.day IS NOT NULL GROUP BY a.film_id, a.day
"""


def _films_around(counts: DataFrame, days: int, *keys: str) -> Column:
    """Films with the same keys within ``days`` days of a row's day; ``counts`` has one row per key and day."""
    return F.sum("films").over(Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, days))


def count_rivals(films: DataFrame, days: int) -> DataFrame:
    """film_id, release_date, rivals, same_language and shared_genre of every film with a valid release date.

    Rivals are the other films released at most ``days`` days before or after. Rows that are equal in all but
    film_id are one film. An unknown language or genre matches nothing.

    Films are counted per day, per language and day, and per set of genres and day. Only these counts are compared,
    so a day on which a great many films open costs no more than its different sets of genres.
    """
    dated = films.withColumn("day", F.unix_date(parse_ymd("release_date"))).where("day IS NOT NULL")
    dated = dated.withColumn("genres", F.array_sort(genres_in("genre")))
    single = dated.drop("film_id").distinct()

    def counted(*keys: str) -> DataFrame:
        return single.groupBy(*keys, "day").agg(F.count(F.lit(1)).alias("films"))

    # One row per calendar day: small enough for a single window.
    daily = counted()
    by_day = daily.select("day", (_films_around(daily, days) - 1).alias("rivals"))
    spoken = counted("language").where("language IS NOT NULL")
    by_language = spoken.select("language", "day", (_films_around(spoken, days, "language") - 1).alias("same_language"))

    # Spans of days + 1 days: whatever is near enough lies in the same span or in one beside it.
    sets = counted("genres").where(F.size("genres") > 0).withColumn("span", F.floor(F.col("day") / (days + 1)))
    near = sets.select(F.explode(F.array(*[F.col("span") + i for i in (-1, 0, 1)])).alias("span"),
                       F.col("day").alias("other_day"), F.col("genres").alias("other_genres"), F.col("films").alias("others"))
    by_genres = sets.join(near, "span").where(
        (F.abs(F.col("day") - F.col("other_day")) <= days) & F.arrays_overlap("genres", "other_genres")).groupBy(
        "genres", "day").agg((F.sum("others") - 1).alias("shared_genre"))

    found = dated.select("film_id", "day", "language", "genres").join(by_day, "day").join(
        by_language, ["language", "day"], "left").join(by_genres, ["genres", "day"], "left")
    return found.select("film_id", F.date_from_unix_date("day").alias("release_date"), "rivals",
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("same_language", "shared_genre")])


def release_clashes(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """The rivals of all films with a release date, past or upcoming."""
    return count_rivals(read_table(spark, root, "films"), days)
