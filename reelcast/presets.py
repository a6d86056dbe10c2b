"""Constants of the film band model and the store scoring features.

These values define the results: the inflation multipliers, the revenue band edges, the tier
rules, the genre vocabulary, the missing-value tokens of the feeds and the ordered feature lists.
Every job takes them as parameters; these are the defaults.
"""

from __future__ import annotations

import datetime as dt

DEFAULT_AS_OF = dt.date(2024, 6, 30)

# Right-closed revenue band edges of the target, in money units (0, 5M, 10M, ... 700M).
BAND_EDGES = [0, 5_000_000, 10_000_000, 25_000_000, 50_000_000, 75_000_000, 100_000_000,
              150_000_000, 200_000_000, 250_000_000, 300_000_000, 350_000_000, 400_000_000,
              500_000_000, 700_000_000]

# Tier rules, checked in order: (tier, minimum last-3 mean exclusive, count bound, count test).
CAST_TIER_RULES = [("Top-Tier", 100_000_000, 12, ">"), ("Mid-Tier", 60_000_000, 7, ">")]
DIRECTOR_TIER_RULES = [("Top-Tier", 120_000_000, 9, ">="), ("Mid-Tier", 75_000_000, 5, ">=")]
DEFAULT_TIER = "Low-Tier"

# Genres kept as they are; anything else collapses to OTHER_GENRE. War is read as Action in slot 2.
KEPT_GENRES = ["Action", "Comedy", "Drama", "Crime"]
OTHER_GENRE = "Others"
SLOT2_REMAP = {"War": "Action"}
# One-hot vocabulary in alphabetical order, and the order the model reads the indicators.
GENRE_VOCABULARY = ["Action", "Comedy", "Crime", "Drama", "Others"]
GENRE_MODEL_ORDER = ["Action", "Crime", "Comedy", "Drama", "Others"]

# Text read as a missing value in CSV feeds.
NA_TOKENS = ["", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
             "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

ROLES = ["cast_1", "cast_2", "cast_3", "dir"]
RECENT_NS = [2, 3, 5, 10]
TRAILING_YEARS = [1, 2, 3, 5, 10, 20]

PROFILE_MEASURES = (["last_collection"] + [f"last_{n}_mean" for n in RECENT_NS]
                    + [f"last_{n}year_count" for n in TRAILING_YEARS] + ["lifetime_count"])
MONEY_MEASURES = ["last_collection"] + [f"last_{n}_mean" for n in RECENT_NS]


def scaled_columns() -> list[str]:
    """The 20 money measures that are z-scored, role by role."""
    return [f"{r}_{m}" for r in ROLES for m in MONEY_MEASURES]


def film_model_features() -> list[str]:
    """The 51 model features, in the order the model reads them."""
    cols = ["year_since_release", "month_of_year", "day_of_month"]
    for r in ["cast_1", "cast_2", "cast_3"]:
        cols += [f"{r}_last_{n}year_count" for n in (2, 3, 5)] + [f"{r}_lifetime_count"]
    cols += [f"dir_last_{n}year_count" for n in (2, 3, 5, 10, 20)] + ["dir_lifetime_count"]
    for r in ROLES:
        cols += [f"{r}_{m}" for m in MONEY_MEASURES]
    cols += [f"genre_{g}" for g in GENRE_MODEL_ORDER]
    cols += [f"genre_{g}_1" for g in GENRE_MODEL_ORDER]
    return cols


LABEL = "OpeningDayBins"

# Store scoring features, in model order.
STORE_FEATURES = ["Store", "DayOfWeek", "Month", "Year", "StoreType", "Assortment",
                  "Sales_Lag1", "Sales_MA7", "Sales_MA30"]

# Forest settings: the baseline and the search space of the tuned model.
BASELINE_FOREST = {"num_trees": 100, "impurity": "gini", "feature_subset": "sqrt",
                   "bootstrap": True, "max_depth": 30, "min_rows_per_leaf": 1}
MAX_TREE_DEPTH = 30  # deepest tree Spark's forests grow; deeper or unlimited settings are capped
SEARCH_SPACE = {
    "bootstrap": [True, False],
    "max_depth": [10, 20, 30, 40, 50, 60, 70, 80, 90, 100, None],
    "feature_subset": ["auto", "sqrt", "log2", "all"],
    "min_rows_per_leaf": [1, 2, 4, 5, 6, 7, 8],
    "num_trees": list(range(600, 2401, 200)),
}
HOLDOUT_SHARE = 0.15
SPLIT_SEED = 42
CV_FOLDS = 3
SEARCH_TRIALS = 30
ACCURACY_THRESHOLD = 0.70
