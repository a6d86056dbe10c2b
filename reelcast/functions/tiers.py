"""Tier rating from a recent mean and a film count, by an ordered rule list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast import presets

_COMPARE = {">": lambda c, b: c > F.lit(b), ">=": lambda c, b: c >= F.lit(b)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier(mean_col, count_col, rules=None, default: str = presets.DEFAULT_TIER) -> Column:
    """First rule whose mean bound is strictly exceeded and whose count test holds wins.

    ``rules`` is a list of (tier, mean bound, count bound, '>' or '>=').
    """
    rules = presets.CAST_TIER_RULES if rules is None else rules
    m, c = _col(mean_col), _col(count_col)
    expr = None
    for name, mean_bound, count_bound, op in rules:
        cond = (m > F.lit(float(mean_bound))) & _COMPARE[op](c, count_bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
