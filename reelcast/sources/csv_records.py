"""The records of CSV files, whole where quoted values hold line breaks, with large files still split over tasks.

Whether a line break ends a record depends on all quotes before it in its file. Each task therefore numbers the
lines of its part of a file for both cases: that the part begins outside of quotes, and inside. A running sum over
the parts, which have one row each, then tells which case holds and how many records came before. Only records
of several lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast.sources.tables import written

# odd: quotes up to and with the line, modulo 2; if_outside, if_inside: records begun so far in either case.
NUMBERED = "file string, start long, n long, line string, odd int, was_odd int, if_outside long, if_inside long"


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, state = None, (0, 0, 0, 0)
    for batch in batches:
        quotes = pc.count_substring(batch.column("line"), '"').to_numpy(zero_copy_only=False)
        keys = [*zip(batch.column("file").to_pylist(), batch.column("start").to_pylist())]
        begins = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        columns = np.zeros((5, len(keys)), np.int64)
        for a, b in zip(begins, [*begins[1:], len(keys)]):
            n, odd, outside, inside = state if keys[a] == part else (0, 0, 0, 0)
            part = keys[a]
            after = (np.cumsum(quotes[a:b]) + odd) % 2
            before = np.append(odd, after[:-1])
            columns[:, a:b] = (n + 1 + np.arange(b - a), after, before, outside + np.cumsum(before == 0), inside + np.cumsum(before == 1))
            state = tuple(int(columns[k, b - 1]) for k in (0, 1, 3, 4))
        n, odd, before, outside, inside = columns
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("start"), pa.array(n), batch.column("line"), pa.array(odd.astype(np.int32)),
                                          pa.array(before.astype(np.int32)), pa.array(outside), pa.array(inside)],
                                         [c.split()[0] for c in NUMBERED.split(", ")])


def read_csv_records(spark: SparkSession, folder: str, file_column: str = "file_id") -> tuple[DataFrame, DataFrame]:
    """The records of all CSV files in a folder: (records, unclosed), both with file, record and line.

    ``record`` counts from 1 in each file. Line breaks outside double quotes end records, those inside stay. A quote
    that is never closed takes in the rest of its file; the lines of that record are in ``unclosed``, one by one.
    ``file_column`` names the partition column that tells files apart (``file_id=7/...``); without such folders the
    path does.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    file = F.col(file_column) if file_column in text.columns else F.col("_metadata.file_path")
    kind = text.schema[file_column].dataType if file_column in text.columns else "string"
    lines = written(text.select(file.cast("string").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
                    .mapInArrow(_number_lines, NUMBERED), "csv_lines")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "start").agg(F.max(F.struct("n", "odd", "if_outside", "if_inside")).alias("last")).select(
        "file", "start", F.col("last.odd").alias("part_odd"), "last.if_outside", "last.if_inside")
    parts = parts.withColumn("inside", F.coalesce(F.sum("part_odd").over(earlier), F.lit(0)) % 2 == 1)
    parts = parts.withColumn("begun", F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside")))
    parts = parts.select("file", "start", "inside", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before"),
                         (F.sum("part_odd").over(Window.partitionBy("file")) % 2 == 1).alias("never_closed"),
                         F.sum("begun").over(Window.partitionBy("file")).alias("last_record"))
    placed = lines.join(parts, ["file", "start"]).select(
        F.col("file").cast(kind).alias("file"), "start", "n", "line",
        (F.col("before") + F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))).alias("record"),
        ((F.col("was_odd") == 0) & (F.col("odd") == 0) & ~F.col("inside") | (F.col("was_odd") == 1) & (F.col("odd") == 1) & F.col("inside")).alias("whole"),
        "never_closed", "last_record")
    lost = F.col("never_closed") & (F.col("record") == F.col("last_record"))
    columns = ["file", "record", "line"]
    several = placed.where(~F.col("whole") & ~lost).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("start", "n", "line"))).alias("lines"))
    return (placed.where(F.col("whole") & ~lost).select(columns).union(several.select("file", "record", F.array_join("lines.line", "\n").alias("line"))),
            placed.where(lost).select(columns))
