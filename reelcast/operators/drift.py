"""How far two groups of rows differ in their measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.operators.timeseries import PART_ROWS, in_sorted_parts
from reelcast.sources.tables import written


def measure_drift(df: DataFrame, measures: dict, is_new, part_rows: int = PART_ROWS) -> DataFrame:
    """measure, earlier_nulls, recent_nulls and distance, one row for each of ``measures`` (name to column).

    ``is_new`` tells recent rows from earlier ones. The null shares are those of each group, null for an empty one.
    The distance is the greatest difference, at any value, between the shares of both groups' non-null values up to
    it (the two-sample Kolmogorov-Smirnov statistic); null if a group has no values.

    Rows are counted by measure and value first. These counts are summed up in ranges of about ``part_rows`` values,
    so a measure with very many values is spread over many tasks.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), c.cast("double").alias("value")) for name, c in measures.items()])
    counts = df.select(is_new.alias("is_new"), F.inline(values)).groupBy("measure", "value").agg(
        F.count_if(~F.col("is_new")).alias("earlier"), F.count_if("is_new").alias("recent"))
    # Written, because their number has to be known before they are put in ranges: ``df`` is computed once.
    counts = written(counts, "measure_counts")
    counts = in_sorted_parts(counts, ["measure", "value"], max(1, -(-counts.count() // part_rows)))
    groups = ("earlier", "recent")
    totals = counts.groupBy("measure").agg(
        *[F.sum(g).alias(f"{g}_rows") for g in groups],
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(g))), F.lit(0)).alias(f"{g}_values") for g in groups])

    known = counts.where("value IS NOT NULL")
    sums = known.groupBy("measure", "__part").agg(*[F.sum(g).alias(g) for g in groups])
    before = Window.partitionBy("measure").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("measure", "__part", *[F.coalesce(F.sum(g).over(before), F.lit(0)).alias(f"{g}_before") for g in groups])
    upto = Window.partitionBy("measure", "__part").orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    shares = known.withColumns({f"{g}_upto": F.sum(g).over(upto) for g in groups}).join(sums, ["measure", "__part"]).join(totals, "measure")
    earlier, recent = [F.try_divide(F.col(f"{g}_upto") + F.col(f"{g}_before"), F.col(f"{g}_values")) for g in groups]
    distances = shares.groupBy("measure").agg(F.max(F.abs(earlier - recent)).alias("distance"))
    return totals.join(distances, "measure", "left").select("measure", *[
        F.try_divide(F.col(f"{g}_rows") - F.col(f"{g}_values"), F.col(f"{g}_rows")).alias(f"{g}_nulls") for g in groups], "distance")
