"""Genre slots: value remapping and collapsing to a small vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions.lists import list_slot


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remap(c, mapping: dict[str, str]) -> Column:
    """Replace exact (case-sensitive) values by others; everything else passes unchanged."""
    out = _col(c)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(out == F.lit(src), F.lit(dst)) if expr is None
                else expr.when(out == F.lit(src), F.lit(dst)))
    return out if expr is None else expr.otherwise(out)


def collapse_category(c, keep=None, other: str = presets.OTHER_GENRE) -> Column:
    """Keep values that equal one of ``keep`` exactly; anything else (including '' and null)
    becomes ``other``."""
    keep = presets.KEPT_GENRES if keep is None else keep
    v = _col(c)
    return F.when(v.isin(*keep), v).otherwise(F.lit(other))


def genre_slot_1(genre) -> Column:
    """Raw first genre: the text before the first ','."""
    return list_slot(genre, 1)


def genre_slot_2(genre) -> Column:
    """Raw second genre: second piece at ', ' when the text holds a ',', else ''."""
    return list_slot(genre, 2)
