"""Encoding and scaling with fitting kept apart from applying, so saved state scores new rows.

* label encoding: ``StringIndexer`` ordered alphabetically (Spark's default is by frequency);
* one-hot: a fixed vocabulary turned into 0/1 integer columns, none dropped;
* standard scaling: z-scores by the population deviation (MLlib's scaler uses the sample
  deviation), a constant column dividing by 1. The fitted statistics are a small table that can
  be saved with a model.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_label_encoder(df: DataFrame, columns, suffix: str = "new") -> StringIndexerModel:
    """Code each column by the sorted distinct values present (0-based), each on its own."""
    return StringIndexer(inputCols=list(columns), outputCols=[c + suffix for c in columns],
                         stringOrderType="alphabetAsc", handleInvalid="keep").fit(df)


def apply_label_encoder(df: DataFrame, model: StringIndexerModel) -> DataFrame:
    out = model.transform(df)
    return out.withColumns({c: F.col(c).cast("int") for c in model.getOutputCols()})


def one_hot(df: DataFrame, column: str, vocabulary, prefix: str, suffix: str = "") -> DataFrame:
    """Add ``<prefix><value><suffix>`` = 1 when the column equals the value, else 0."""
    return df.withColumns({f"{prefix}{v}{suffix}": (F.col(column) == F.lit(v)).cast("int")
                           for v in vocabulary})


def fit_standard_scaler(df: DataFrame, columns) -> DataFrame:
    """Statistics table: column_name, n, mean, std (population deviation), in column order.

    One aggregation pass computes all columns; the result has one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(columns):
        aggs += [F.avg(c).alias(f"__m{i}"), F.stddev_pop(c).alias(f"__s{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("mean"),
                                 F.col(f"__s{i}").alias("std")) for i, c in enumerate(columns)])
    return (wide.select(F.col("__n").cast("bigint").alias("n"), F.inline(entries))
            .select("column_name", "n", F.col("mean").cast("double"), F.col("std").cast("double")))


def scaler_parameters(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (small, one row per column) statistics table to {column: (mean, divisor)}."""
    params = {}
    for r in stats.collect():
        std = r["std"]
        divisor = 1.0 if std is None or std == 0.0 else float(std)
        params[r["column_name"]] = (0.0 if r["mean"] is None else float(r["mean"]), divisor)
    return params


def apply_standard_scaler(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each column by (value - mean) / divisor; a zero deviation divides by 1."""
    return df.withColumns({c: ((F.col(c) - F.lit(m)) / F.lit(s)).cast("double")
                           for c, (m, s) in params.items()})
