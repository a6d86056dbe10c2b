"""Column drops, null filters, duplicate counts and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType, VariantType


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop named columns, failing on a name the table lacks (compared exactly, case included).

    Spark's own ``drop`` silently ignores absent names, which hides schema drift in a feed.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"cannot drop absent column(s): {', '.join(missing)}")
    drop = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in drop])


def present(df: DataFrame, column: str):
    """Condition: the column holds a value (not null, and not NaN in floating columns)."""
    c = F.col(f"`{column}`")
    dtype = df.schema[column].dataType
    return c.isNotNull() & ~F.isnan(c) if isinstance(dtype, (DoubleType, FloatType)) else c.isNotNull()


def drop_null_subset(df: DataFrame, columns) -> DataFrame:
    """Keep rows where every listed column is present (NaN counts as missing).

    Written as plain ``IS NOT NULL`` tests so that they reach the Parquet scan as pushed filters.
    """
    return df.where(reduce(lambda a, b: a & b, [present(df, c) for c in columns]))


def drop_null_any(df: DataFrame) -> DataFrame:
    """Keep rows complete in every column (NaN counts as missing)."""
    return drop_null_subset(df, df.columns)


def row_digest(df: DataFrame, columns) -> Column:
    """SHA-256 of the values of plain columns, the same for rows that compare equal, nulls included."""
    kinds = {f.name: f.dataType for f in df.schema}
    parts = []
    for c in columns:
        value = F.col(f"`{c}`")
        if isinstance(kinds[c], (DoubleType, FloatType)):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        # With its length before it, no value can run into the next one.
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_count(df: DataFrame, exclude=()) -> DataFrame:
    """One row: rows, duplicate_rows (rows equal to an earlier one on every column but
    ``exclude``) and duplicate_groups (distinct rows occurring more than once).

    Nulls compare equal. One grouping with map-side partial aggregation, so a group of copies
    holding a large share of the table costs no more than any other group. Rows are told apart by a
    digest, so that wide ones are not shuffled; nested columns are compared as they are.
    """
    cols = [c for c in df.columns if c not in set(exclude)]
    nested = [c for c in cols if isinstance(df.schema[c].dataType, (ArrayType, MapType, StructType, VariantType))]
    plain = [c for c in cols if c not in nested]
    keys = [row_digest(df, plain).alias("__digest")] if plain else []
    groups = df.groupBy(*keys, *[F.col(f"`{c}`") for c in nested]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("duplicate_groups"),
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, position (1-based), rows, columns, nulls.

    A single aggregation pass counts rows and the nulls of every column (NaN counts as null in
    floating columns; empty strings do not); the result is then unpivoted.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
        aggs.append(F.count_if(missing).alias(f"__n{i}"))
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                                 F.col(f"__n{i}").alias("nulls")) for i, f in enumerate(fields)])
    return (wide.select(F.col("__rows").alias("rows"), F.inline(entries))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("position").cast("int"), F.col("rows").cast("bigint"),
                    F.lit(len(fields)).cast("int").alias("columns"),
                    F.col("nulls").cast("bigint")))


def union_all(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
