"""Right-closed revenue bands of the target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edge_text(x: float) -> str:
    return repr(float(x))


def band_labels(edges=None) -> list[str]:
    """Interval labels: '(-0.001, 5000000.0]', '(5000000.0, 10000000.0]', ...

    The first band also holds its lower edge, which its label shows by starting just below it.
    Formatted in Python because Spark prints large doubles in exponent form.
    """
    edges = presets.BAND_EDGES if edges is None else edges
    lows = [edges[0] - 0.001] + list(edges[1:-1])
    return [f"({_edge_text(lo)}, {_edge_text(hi)}]" for lo, hi in zip(lows, edges[1:])]


def band_index(value, edges=None) -> Column:
    """0-based band of ``value``: band i holds edge_i < v <= edge_(i+1); band 0 also holds
    edge_0. Null outside [edge_0, last edge] and for null or NaN values."""
    edges = presets.BAND_EDGES if edges is None else edges
    v = _col(value)
    expr = F.when(v.isNull() | F.isnan(v) | (v < F.lit(float(edges[0]))), F.lit(None))
    for i, hi in enumerate(edges[1:]):
        expr = expr.when(v <= F.lit(float(hi)), F.lit(i))
    return expr.otherwise(F.lit(None)).cast("int")


def band_label(index_col, edges=None) -> Column:
    """Label of a band index (null stays null)."""
    idx = _col(index_col)
    expr = None
    for i, label in enumerate(band_labels(edges)):
        expr = F.when(idx == F.lit(i), F.lit(label)) if expr is None else expr.when(idx == F.lit(i), F.lit(label))
    return expr
