"""Column-expression builders. Each returns a ``Column``; all of them compile to built-in Spark
expressions, so they stay inside whole-stage code generation."""

from reelcast.functions.bands import band_index, band_label, band_labels
from reelcast.functions.categories import collapse_category, genre_slot_1, genre_slot_2, remap
from reelcast.functions.dates import parse_ymd, parse_status, years_between
from reelcast.functions.lists import first_piece, genres_in, list_slot
from reelcast.functions.nulls import null_if_nan, null_if_token
from reelcast.functions.tiers import tier

__all__ = ["band_index", "band_label", "band_labels", "collapse_category", "genre_slot_1",
           "genre_slot_2", "remap", "parse_ymd", "parse_status", "years_between", "first_piece", "genres_in",
           "list_slot", "null_if_nan", "null_if_token", "tier"]
