"""A folder of ordinary CSV files whose headers differ, loaded as one table.

Large files are split over tasks, and line breaks inside quotes stay in their values. The first record of a file is
its header. Columns are matched by their exact name over all
files, and get the narrowest of the types bigint, double and string that holds all their values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import null_if_token
from reelcast.session import scratch_path
from reelcast.sources.csv import clean_line, split_fields, unique_names, unquote
from reelcast.sources.csv_records import read_csv_records
from reelcast.sources.tables import written

INTEGER = r"\A[+-]?[0-9]+\z"
DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


@dataclass
class CsvFolder:
    columns: DataFrame      # name, type, files with the column, their good rows, nulls among these
    table: str              # path of the typed table; its first column tells the file
    quarantine: DataFrame   # file, record, line, reason: no_header, field_count or open_quote


def load_csv_folder(spark: SparkSession, folder: str, file_column: str = "file_id", na_tokens=None) -> CsvFolder:
    """Load every CSV file of a folder.

    ``file_column`` names the partition column that tells files apart (``file_id=7/...``); without such
    folders it holds the path. Blank records are skipped. Quarantined are records with another number of fields
    than their header, all records of a file that starts with a blank line, and the lines after a quote that is
    never closed. Missing-value tokens become null; nothing is trimmed. A column without values is double. The
    table is written with case-sensitive names, so a reader of columns that differ only in case needs that
    setting too.
    """
    na_tokens = presets.NA_TOKENS if na_tokens is None else na_tokens
    lines, unclosed = read_csv_records(spark, folder, file_column)
    heads = lines.where("record = 1").withColumn("header", clean_line("line")).select(
        "file", F.when(F.col("header") != "", unique_names(F.transform(split_fields("header"), unquote))).alias("names"))
    body = (lines.where("record > 1").join(heads, "file").withColumn("clean", clean_line("line"))
            .where("clean <> ''").withColumn("fields", split_fields("clean")))
    fits = F.coalesce(F.size("fields") == F.size("names"), F.lit(False)) & F.col("names").isNotNull()
    good = body.where(fits).select("file", "names", F.transform(
        "fields", lambda f: null_if_token(unquote(f), na_tokens)).alias("fields"))
    quarantine = body.where(~fits).select("file", "record", "line", F.when(
        F.col("names").isNull(), "no_header").otherwise("field_count").alias("reason")).union(
        unclosed.withColumn("reason", F.lit("open_quote"))).withColumnRenamed("file", file_column)

    value = F.col("value")
    found = good.select(F.inline(F.arrays_zip(F.col("names").alias("name"), F.col("fields").alias("value")))).groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
        F.bool_and(F.when(value.isNotNull(), value.rlike(INTEGER) & value.try_cast("bigint").isNotNull())).alias("integers"),
        F.bool_and(value.rlike(DECIMAL)).alias("decimals"))
    kind = F.when(F.col("integers"), "bigint").when(F.coalesce("decimals", F.lit(True)), "double").otherwise("string")
    columns = written(heads.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("files"))
                      .join(found, "name", "left").select(
        "name", kind.alias("type"), "files", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls")), "csv_columns")

    types = {r["name"]: r["type"] for r in columns.orderBy("name").collect()}  # one row per column of the table
    while file_column in types:
        file_column = "_" + file_column
    table = scratch_path(spark, "csv_table")
    sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        good.select(F.col("file").alias(file_column), *[
            F.get("fields", F.array_position("names", F.lit(name)).cast("int") - 1).cast(kind).alias(name)
            for name, kind in types.items()]).write.parquet(table)
    finally:
        spark.conf.set("spark.sql.caseSensitive", sensitive)
    return CsvFolder(columns, table, quarantine)
