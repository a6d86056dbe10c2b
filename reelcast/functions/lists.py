"""Slots of delimited lists held in one string (cast, directors, genres).

Slot 1 is the text before the first ','. Later slots split at ', ' (comma and one space) and
exist only when the text holds enough commas; a missing slot is '' rather than null, so that it
keys one shared profile. Pieces are never trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_piece(text, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text when there is none; null stays null."""
    return F.split_part(_col(text), F.lit(sep), F.lit(1))


def list_slot(text, i: int, sep: str = ", ", guard: str = ",") -> Column:
    """The i-th (1-based) slot of a delimited list.

    Slot 1 is :func:`first_piece`. Slot i > 1 is the i-th piece of the text split at ``sep``
    when the text holds at least i - 1 ``guard`` characters, else ''. ``'A,B'`` gives '' for
    slot 2 because it has no ', '; ``'A, B,C, D'`` gives 'B,C'.
    """
    t = _col(text)
    if i == 1:
        return F.coalesce(first_piece(t, guard), F.lit(""))
    n_guard = F.length(t) - F.length(F.replace(t, F.lit(guard), F.lit("")))
    return F.when(n_guard >= i - 1,
                  F.coalesce(F.split_part(t, F.lit(sep), F.lit(i)), F.lit(""))).otherwise(F.lit(""))


def genres_in(text) -> Column:
    """The different genres of a comma-separated list, in lower case and without blanks around; null text has none."""
    names = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","), lambda g: F.lower(F.regexp_replace(g, r"(?U)^\s+|\s+$", "")))
    return F.array_distinct(F.filter(names, lambda g: g != ""))
