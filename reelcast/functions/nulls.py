"""Missing values: text tokens and NaN become SQL NULL on entry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c, tokens=None) -> Column:
    """Null when the text equals one of the missing-value tokens (exact match)."""
    tokens = presets.NA_TOKENS if tokens is None else tokens
    v = _col(c)
    return F.when(v.isin(*tokens), F.lit(None).cast("string")).otherwise(v)


def null_if_nan(c) -> Column:
    """Null for NaN, so that Spark treats it as missing like any null."""
    v = _col(c)
    return F.when(F.isnan(v), F.lit(None)).otherwise(v)
