"""CSV files and raw CSV feed lines.

Files: a header line, fields quoted when they hold a comma, quote, CR or LF (quotes doubled),
null as an empty field and the empty string as ``""``. Reading back uses a declared schema and
keeps the two apart, and neither side trims blanks.

Feed lines: text delivered one physical line per row (file_id, line_no, line). Fields are split
at commas outside double quotes with one regular expression per line, JVM-side; headers are
repaired (blank names become ``Unnamed: <position>``, taken ones get the first free number) and each
data line is checked against its own file's header width, the mismatches quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import null_if_token

_EMPTY_SENTINEL = "\u0000empty\u0000"

WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header line and no index column."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV files written by :func:`write_csv` with a declared schema: an empty field is
    null, a quoted empty field is the empty string, multi-line quoted fields are kept."""
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
          .option("quote", '"').option("escape", '"').option("emptyValue", _EMPTY_SENTINEL)
          .option("dateFormat", "yyyy-MM-dd").csv(path))
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(c))
                           for c in strings})


# ---- feed lines --------------------------------------------------------------------------------

# A field after its leading comma: up to the next comma outside double quotes. A quote that is never
# closed is an ordinary character. Possessive quantifiers keep long fields from exhausting the stack.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+")*+(?:"[^,]*+)?)'


def clean_line(line) -> Column:
    """Remove a leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), "\r\\z", "")


def split_fields(line) -> Column:
    """Raw fields of a CSV line (quotes still on)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD_PATTERN), 1)


def unquote(field) -> Column:
    """A quoted field loses its quotes and doubled quotes become one."""
    c = F.col(field) if isinstance(field, str) else field
    quoted = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(quoted, F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))) \
        .otherwise(c)


def unique_names(raw: Column) -> Column:
    """Usable names of a header: blank ones tell their position, taken ones get the first free number."""
    named = F.transform(raw, lambda name, i: F.when(name == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(name))

    def add(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(1), F.size(taken) + 1), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(F.concat(F.array(name), numbered), lambda n: ~F.array_contains(taken, n))
        return F.concat(taken, F.array(F.get(free, F.lit(0))))

    return F.aggregate(named, F.array().cast("array<string>"), add)


def repaired_header_names(lines: DataFrame) -> DataFrame:
    """file_id, position (0-based), raw_name, name for the header (line 1) of every file."""
    heads = lines.where(F.col("line_no") == 1).dropDuplicates(["file_id", "line_no"]).select(
        "file_id", F.transform(split_fields(clean_line("line")), unquote).alias("raw_name"))
    both = F.arrays_zip("raw_name", unique_names(F.col("raw_name")).alias("name"))
    return heads.select("file_id", F.posexplode(both).alias("position", "both")).select("file_id", "position", "both.raw_name", "both.name")


# Film feed columns and their types.
FILM_FEED_COLUMNS = [("catalog_ref", "string"), ("title", "string"), ("release_date", "string"),
                     ("box_office_opening_day", "double"), ("box_office_opening_weekend", "double"),
                     ("cast", "string"), ("director", "string"), ("genre", "string"),
                     ("language", "string"), ("runtime_min", "int"), ("trailer_id_1", "string"),
                     ("trailer_id_3", "string"), ("trailer_id_4", "string")]


@dataclass
class FeedIngest:
    rows: DataFrame         # one row per good line: file_id, line_no and the typed columns
    quarantine: DataFrame   # file_id, line_no, line, reason
    report: DataFrame       # per file: good, blank, repeated, quarantined line counts


def ingest_feed_lines(lines: DataFrame, columns=None, na_tokens=None,
                      header_lines: DataFrame | None = None) -> FeedIngest:
    """Parse feed lines into typed rows by each file's own header.

    A (file_id, line_no) delivered twice counts once; blank lines are skipped; a line whose
    field count differs from its header's (or whose file has no header line) is quarantined.
    Columns missing from a header are null; blank-named and repeated header columns are not
    kept; missing-value tokens become null and numbers that do not parse are null. Headers come
    from ``header_lines`` when given (for lines whose header arrived earlier), else from
    ``lines`` itself.
    """
    columns = FILM_FEED_COLUMNS if columns is None else columns
    na_tokens = presets.NA_TOKENS if na_tokens is None else na_tokens
    unique = lines.dropDuplicates(["file_id", "line_no"])
    heads = unique if header_lines is None else header_lines
    names = (repaired_header_names(heads).groupBy("file_id")
             .agg(F.sort_array(F.collect_list(F.struct("position", "name"))).alias("__h"))
             .select("file_id", F.transform("__h", lambda x: x["name"]).alias("__names")))
    body = (unique.where(F.col("line_no") > 1)
            .withColumn("__clean", clean_line("line"))
            .withColumn("__blank", F.col("__clean") == ""))
    data = (body.where(~F.col("__blank"))
            .withColumn("__fields", split_fields("__clean"))
            .join(names, "file_id", "left"))
    fits = F.col("__names").isNotNull() & (F.size("__fields") == F.size("__names"))
    # Each field is read once here; within the columns below, its whole expression would be repeated many times.
    good = data.where(fits).withColumn("__values", F.transform("__fields", lambda f: null_if_token(unquote(f), na_tokens)))
    out = [F.col("file_id"), F.col("line_no")]
    for name, dtype in columns:
        value = F.get("__values", F.array_position("__names", F.lit(name)).cast("int") - 1)
        out.append((value if dtype == "string" else value.try_cast(dtype)).alias(name))
    rows = good.select(*out)
    quarantine = data.where(~fits).select(
        "file_id", "line_no", "line",
        F.when(F.col("__names").isNull(), F.lit("no_header")).otherwise(F.lit("field_count")).alias("reason"))
    per_file = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("__delivered"))
    counts = body.join(names, "file_id", "left").groupBy("file_id").agg(
        F.count_if(F.col("__blank")).alias("blank"),
        F.count_if(~F.col("__blank") & F.col("__names").isNotNull()
                   & (F.size(split_fields("__clean")) == F.size("__names"))).alias("good"),
        F.count_if(~F.col("__blank") & (F.col("__names").isNull()
                   | (F.size(split_fields("__clean")) != F.size("__names")))).alias("quarantined"))
    distinct = unique.groupBy("file_id").agg(F.count(F.lit(1)).alias("__unique"))
    report = (per_file.join(distinct, "file_id").join(counts, "file_id", "left")
              .select("file_id", F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
                      F.coalesce("blank", F.lit(0)).cast("bigint").alias("blank"),
                      (F.col("__delivered") - F.col("__unique")).cast("bigint").alias("repeated"),
                      F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")))
    return FeedIngest(rows, quarantine, report)
