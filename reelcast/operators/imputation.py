"""Imputation: exact and approximate medians, modes and constants, fitted over whole columns.

Fitting returns one fill value per column (the only thing gathered on the driver); applying is
a projection with ``coalesce``.

The exact median never buffers a whole column in one place. It is a distributed selection:
approximate quantiles bracket the middle rank, counts tell whether the middle value is one of the
two or on which side of them it lies, and the search goes on there until few enough values remain to
sort. Each round leaves out all copies of both values, so repeated values cannot stall it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(c: str):
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v.cast("double"))


@dataclass
class _Search:
    """Where a column's value of some rank lies: among ``size`` values above ``low`` and below ``high``."""

    rank: int
    size: int
    low: float | None = None
    high: float | None = None
    found: float | None = None

    def holds(self, v: Column) -> Column:
        return (F.lit(True) if self.low is None else v > self.low) & (F.lit(True) if self.high is None else v < self.high)

    def narrow(self, a: float, b: float, below_a: int, upto_a: int, below_b: int, upto_b: int) -> None:
        """Take in how many of the values lie below and up to two of them."""
        if below_a <= self.rank < upto_a:
            self.found = a
        elif below_b <= self.rank < upto_b:
            self.found = b
        elif self.rank < below_a:
            self.high, self.size = a, below_a
        elif self.rank < below_b:
            self.low, self.high, self.rank, self.size = a, b, self.rank - upto_a, below_b - upto_a
        else:
            self.low, self.rank, self.size = b, self.rank - upto_b, self.size - upto_b


def exact_medians(df: DataFrame, columns, max_candidates: int = 100_000, rel_error: float = 1e-3) -> dict:
    """Exact median of each column over its non-null values (mean of the two middle values
    for an even count); None for a column without values.

    All columns are narrowed down in the same passes, so their number does not change that of the jobs. At most
    ``max_candidates`` values of a column are gathered.
    """
    columns = list(dict.fromkeys(columns))
    if not columns:
        return {}
    values = {c: F.when(_present(c), F.col(c).cast("double")) for c in columns}
    counts = dict(zip(columns, df.agg(*[F.count(v) for v in values.values()]).first()))
    searches = {c: _Search((n - 1) // 2, n) for c, n in counts.items() if n}
    while wide := {c: s for c, s in searches.items() if s.found is None and s.size > max_candidates}:
        shares = [[min(1.0, max(0.0, s.rank / s.size + side * rel_error)) for side in (-2, 2)] for s in wide.values()]
        near = df.agg(*[F.percentile_approx(F.when(s.holds(values[c]), values[c]), share, round(1 / rel_error))
                        for (c, s), share in zip(wide.items(), shares)]).first()
        bounds = [F.count_if(s.holds(values[c]) & (values[c] < x if below else values[c] <= x))
                  for (c, s), pair in zip(wide.items(), near) for x in pair for below in (True, False)]
        sums = df.agg(*bounds).first()
        for i, (s, pair) in enumerate(zip(wide.values(), near)):
            s.narrow(*pair, *sums[4 * i:4 * i + 4])
    few = {c: s for c, s in searches.items() if s.found is None}
    if few:
        entries = F.array(*[F.struct(F.lit(i).alias("i"), F.when(s.holds(values[c]), values[c]).alias("v")) for i, (c, s) in enumerate(few.items())])
        rows = df.select(F.explode(entries).alias("e")).select("e.*").where("v IS NOT NULL").toPandas()
        for i, s in enumerate(few.values()):
            s.found = float(rows.loc[rows["i"] == i, "v"].sort_values().iloc[s.rank])
    medians = {c: searches[c].found if c in searches else None for c in columns}
    if even := [c for c in searches if counts[c] % 2 == 0]:
        sums = df.agg(*[x for c in even for x in (F.count_if(values[c] <= medians[c]), F.min(F.when(values[c] > medians[c], values[c])))]).first()
        for i, c in enumerate(even):
            upto, above = sums[2 * i:2 * i + 2]
            if upto <= counts[c] // 2:
                medians[c] = (medians[c] + above) / 2.0
    return medians


def approx_medians(df: DataFrame, columns, accuracy: int = 10_000) -> dict:
    """Approximate median of each column: an actual value of the column whose rank is within
    ``1 / accuracy`` of the middle; None for a column without values. One pass over the data
    with bounded memory per task."""
    columns = list(columns)
    row = df.agg(*[F.percentile_approx(F.when(_present(c), F.col(c).cast("double")), 0.5, accuracy)
                   .alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def modes(df: DataFrame, columns) -> dict:
    """Most frequent non-null value of each column; the smallest value wins ties.

    Counts per distinct value are combined map-side; the winner is the minimum of
    (-count, value), another partial aggregation, so no column's values are gathered whole.
    """
    result = {}
    for c in columns:
        counts = df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        row = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("m")).collect()[0]
        result[c] = None if row["m"] is None else row["m"]["v"]
    return result


def fill_values(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls (and NaN in floating columns) by the given value per column; a None value
    leaves the column as it is."""
    cols = {}
    for c, v in values.items():
        if v is None:
            continue
        dtype = dict(df.dtypes)[c]
        col = F.col(c)
        if dtype in ("double", "float"):
            col = F.when(F.isnan(col), F.lit(None)).otherwise(col)
        cols[c] = F.coalesce(col, F.lit(v).cast(dtype))
    return df.withColumns(cols) if cols else df


def fill_constant(df: DataFrame, columns, value=0) -> DataFrame:
    """Replace whatever is still missing in ``columns`` by a constant."""
    return fill_values(df, {c: value for c in columns})
