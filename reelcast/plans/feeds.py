"""Film feed jobs: header repair, parsing raw CSV feed lines with quarantine, and a CSV round
trip of the clean films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.plans.film_queries import film_clean
from reelcast.session import scratch_path
from reelcast.sources.csv import ingest_feed_lines, read_csv, repaired_header_names, write_csv
from reelcast.sources.csv_records import read_csv_records
from reelcast.sources.tables import read_table


def csv_header_repair(spark: SparkSession, root: str) -> DataFrame:
    """Usable, unique header names of every feed file."""
    return repaired_header_names(read_table(spark, root, "film_feed_lines"))


def film_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed film rows parsed from the feed lines (malformed lines quarantined)."""
    return ingest_feed_lines(read_table(spark, root, "film_feed_lines")).rows


def film_feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines whose field count differs from their file's header."""
    return ingest_feed_lines(read_table(spark, root, "film_feed_lines")).quarantine


def film_feed_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: good, blank, repeated and quarantined line counts."""
    return ingest_feed_lines(read_table(spark, root, "film_feed_lines")).report


def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Clean films written as CSV with a header and read back with the declared schema."""
    clean = film_clean(spark, root)
    path = scratch_path(spark, "csv_roundtrip")
    write_csv(clean, path)
    return read_csv(spark, path, clean.schema)


def film_files_load(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """Typed film rows of a folder of feed files (``file_id=7/...``) whose quoted values may hold line breaks.

    Malformed records are written whole to the table ``quarantine``, the lines after a quote that is never closed
    one by one.
    """
    records, unclosed = read_csv_records(spark, folder)
    names = ["file_id", "line_no", "line"]
    found = ingest_feed_lines(records.toDF(*names))
    found.quarantine.unionByName(unclosed.toDF(*names).withColumn("reason", F.lit("open_quote"))).write.parquet(quarantine)
    return found.rows.drop("line_no")
