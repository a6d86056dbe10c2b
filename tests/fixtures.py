"""Hand-sized tables for the tests (all rows are made up for the tests)."""

from __future__ import annotations

FILM_SCHEMA = ("film_id bigint, catalog_ref string, source_ref string, title string, release_date string, "
               "box_office_opening_day double, box_office_opening_weekend double, cast string, director string, "
               "genre string, language string, runtime_min int, trailer_id_1 string, trailer_id_3 string, "
               "trailer_id_4 string")

M = 1_000_000.0


def film(film_id, date, revenue, cast, director, genre):
    return (film_id, f"c{film_id}", f"s{film_id}", f"Film {film_id}", date, revenue, 1.0, cast, director,
            genre, "en", 100, "t1", "t3", "t4")


FILMS = [
    film(1, "2024-03-01", 5 * M, "Ann, Bo, Cy", "Dee", "Action, War"),
    film(2, "2023-07-01", 100 * M, "Ann, Bo", "Dee", "War, Drama"),
    film(3, "2023-07-01", 50 * M, "Ann", "Dee, Eli", "Comedy"),
    film(4, "2024-12-25", 0.0, "Ann, Cy, Bo", "Eli", "Crime, Romance"),
    film(5, "1979-05-01", 1 * M, "Fay", "Eli", "Drama"),
    film(6, "2010-01-15", 400 * M, "Fay, Bo", "Eli", "Drama, Comedy"),
    film(7, "2020-02-02", None, "Fay", "Eli", "Drama"),
    film(8, "2021-03-03", 2 * M, "Fay", None, "Drama"),
]

INFLATION = [(y, m) for y, m in {
    1980: 16.57, 1981: 14.96, 1982: 13.83, 1983: 12.74, 1984: 11.81, 1985: 11.02, 1986: 10.32,
    1987: 9.44, 1988: 8.72, 1989: 8.04, 1990: 7.26, 1991: 6.39, 1992: 5.86, 1993: 5.33, 1994: 4.85,
    1995: 4.45, 1996: 4.13, 1997: 3.88, 1998: 3.59, 1999: 3.49, 2000: 3.37, 2001: 3.26, 2002: 3.14,
    2003: 3.03, 2004: 2.86, 2005: 2.71, 2006: 2.50, 2007: 2.34, 2008: 2.14, 2009: 2.00, 2010: 1.81,
    2011: 1.66, 2012: 1.54, 2013: 1.45, 2014: 1.41, 2015: 1.37, 2016: 1.33, 2017: 1.28, 2018: 1.23,
    2019: 1.20, 2020: 1.12, 2021: 1.12, 2022: 1.07, 2023: 1.03, 2024: 1.00}.items()]


def film_tables(spark, rows=None):
    films = spark.createDataFrame(FILMS if rows is None else rows, FILM_SCHEMA)
    infl = spark.createDataFrame(INFLATION, "year int, multiplier double")
    return films, infl
