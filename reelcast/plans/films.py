"""The film feature job, step by step: raw film rows to clean films, person profiles, tiers,
target bands and the encoded, scaled feature table the band model reads.

Order matters and follows the job: ids dropped and dates parsed; required values; unused
columns dropped; complete rows; inflation join and adjustment; billing slots; profiles of all
clean films; genre slots and calendar; profile joins (co-directed films and slots that still
hold a comma drop out here); tiers and bands from unscaled values; label and one-hot encoding;
z-scores of the money measures.

Note on leakage: a film's profiles include its own revenue and later films, and are built
before any train/test split, so holdout accuracy of a model on these features is optimistic.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import (band_index, band_label, collapse_category, first_piece,
                                genre_slot_1, genre_slot_2, list_slot, parse_ymd, remap, tier,
                                years_between)
from reelcast.operators.cleaning import drop_columns, drop_null_any, drop_null_subset
from reelcast.operators.encoding import (apply_label_encoder, apply_standard_scaler,
                                         fit_label_encoder, fit_standard_scaler, one_hot,
                                         scaler_parameters)
from reelcast.operators.joins import broadcast_if_small
from reelcast.operators.profiles import entity_profile

ID_COLUMNS = ["catalog_ref", "source_ref"]
UNUSED_COLUMNS = ["box_office_opening_weekend", "trailer_id_1", "trailer_id_3", "trailer_id_4"]
REQUIRED_COLUMNS = ["box_office_opening_day", "cast"]
TIER_COLUMNS = [f"{r}_class" for r in presets.ROLES]
# Profiles of one role that are shipped whole to every task, at some 200 bytes each.
MAX_BROADCAST_PROFILES = 300_000
# What the model input and the bands are made of, besides the profiles.
MODEL_COLUMNS = ["film_id", "OpeningDay_adjusted", "year_since_release", "month_of_year", "day_of_month",
                 "genre_final", "genre_final_2"]


def inflation_lookup(inflation: DataFrame) -> DataFrame:
    """(year, Multiplier) with a size-checked broadcast: one row per year, so it stays small."""
    lk = inflation.select(F.col("year").cast("int").alias("__year"),
                          F.col("multiplier").cast("double").alias("Multiplier"))
    return broadcast_if_small(lk)


def join_inflation(df: DataFrame, inflation: DataFrame, date_col: str = "release_date") -> DataFrame:
    """Add release_year and the year's Multiplier; rows of years outside the lookup drop out."""
    df = df.withColumn("release_year", F.year(date_col).cast("int"))
    lk = inflation_lookup(inflation)
    return df.join(lk, df["release_year"] == lk["__year"], "inner").drop("__year")


def adjust_for_inflation(df: DataFrame, value: str = "box_office_opening_day",
                         out: str = "OpeningDay_adjusted") -> DataFrame:
    """value * Multiplier, unrounded."""
    return df.withColumn(out, (F.col(value) * F.col("Multiplier")).cast("double"))


def clean_films(films: DataFrame, inflation: DataFrame, id_columns=None,
                unused_columns=None) -> DataFrame:
    """Raw films to clean, dated, inflation-adjusted films.

    Unparseable dates become null before the complete-row filter, so those films drop out.
    Text passes unchanged and repeated entries are kept.
    """
    df = drop_columns(films, ID_COLUMNS if id_columns is None else id_columns)
    df = df.withColumn("release_date", parse_ymd("release_date"))
    df = drop_null_subset(df, REQUIRED_COLUMNS)
    df = drop_columns(df, UNUSED_COLUMNS if unused_columns is None else unused_columns)
    df = drop_null_any(df)
    return adjust_for_inflation(join_inflation(df, inflation))


def with_cast_slots(df: DataFrame, column: str = "cast") -> DataFrame:
    """cast_1, cast_2, cast_3: the first three billed names ('' when absent)."""
    return df.withColumns({f"cast_{i}": list_slot(column, i) for i in (1, 2, 3)})


def with_calendar(df: DataFrame, as_of: dt.date, date_col: str = "release_date") -> DataFrame:
    """year_since_release (calendar years to as_of), month_of_year, day_of_month."""
    return df.withColumns({
        "year_since_release": years_between(as_of, date_col),
        "month_of_year": F.month(date_col).cast("int"),
        "day_of_month": F.dayofmonth(date_col).cast("int"),
    })


def with_genre_slots(df: DataFrame, column: str = "genre") -> DataFrame:
    """genre_final (slot 1) and genre_final_2 (slot 2 with War read as Action), collapsed."""
    return df.withColumns({
        "genre_final": collapse_category(genre_slot_1(column)),
        "genre_final_2": collapse_category(remap(genre_slot_2(column), presets.SLOT2_REMAP)),
    })


def role_key(role: str):
    """Profile key of a role: text of its slot (or of director) before the first ','."""
    return first_piece("director" if role == "dir" else role)


def role_profile(slots: DataFrame, role: str, as_of: dt.date, prefix: str = "") -> DataFrame:
    """Profile of one role over clean films with slots: one row per key."""
    rows = slots.select(role_key(role).alias("key"), "film_id", "release_date", "OpeningDay_adjusted")
    return entity_profile(rows, ["key"], as_of, prefix=prefix)


def role_rows(slots: DataFrame, columns=("film_id", "release_date", "OpeningDay_adjusted")) -> DataFrame:
    """One row per film and role: role, key and the given columns."""
    entries = F.array(*[F.struct(F.lit(r).alias("role"), role_key(r).alias("key")) for r in presets.ROLES])
    return slots.select(F.inline(entries), *columns)


def all_role_profiles(slots: DataFrame, as_of: dt.date) -> DataFrame:
    """(role, key) and the 12 measures for every role, from one pass over the film rows."""
    return entity_profile(role_rows(slots), ["role", "key"], as_of)


def attach_profiles(slots: DataFrame, as_of: dt.date, profile_source: DataFrame | None = None,
                    keep_names: bool = True) -> DataFrame:
    """Inner-join the three cast profiles and the director profile (on the whole director text).

    Profiles come from ``profile_source`` (default: the same rows). There are far fewer persons than
    films, so the profiles of a role are broadcast up to ``MAX_BROADCAST_PROFILES``: no film is shuffled,
    and the shared '' slot stays spread over all tasks. More profiles are joined by shuffles, whose skewed
    partitions adaptive execution splits. Without ``keep_names``, each name is dropped once its profile is there,
    so that the next shuffle does not carry it.
    """
    source = slots if profile_source is None else profile_source
    # One row per person and role: persisted so the four joins read one computation.
    profiles = all_role_profiles(source, as_of).persist()
    sizes = {r["role"]: r["count"] for r in profiles.groupBy("role").count().collect()}
    out = slots
    for role in presets.ROLES:
        prof = profiles.where(F.col("role") == role).select(
            F.col("key").alias(f"__{role}_key"), *[F.col(m).alias(f"{role}_{m}") for m in presets.PROFILE_MEASURES])
        join_col = "director" if role == "dir" else role
        if sizes.get(role, 0) <= MAX_BROADCAST_PROFILES:
            prof = F.broadcast(prof)
        out = out.join(prof, out[join_col] == prof[f"__{role}_key"], "inner").drop(f"__{role}_key")
        if not keep_names:
            out = out.drop(join_col)
    return out


def with_tiers(df: DataFrame) -> DataFrame:
    """cast_{1,2,3}_class and dir_class from unscaled last-3 means and lifetime counts."""
    cols = {f"{r}_class": tier(f"{r}_last_3_mean", f"{r}_lifetime_count", presets.CAST_TIER_RULES)
            for r in ("cast_1", "cast_2", "cast_3")}
    cols["dir_class"] = tier("dir_last_3_mean", "dir_lifetime_count", presets.DIRECTOR_TIER_RULES)
    return df.withColumns(cols)


def with_band(df: DataFrame, value: str = "OpeningDay_adjusted") -> DataFrame:
    """band_index and OpeningDayBins label (null outside the bands)."""
    return (df.withColumn("band_index", band_index(value))
            .withColumn(presets.LABEL, band_label("band_index")))


def with_genre_indicators(df: DataFrame) -> DataFrame:
    """genre_<v> for slot 1 and genre_<v>_1 for slot 2, over the fixed vocabulary."""
    df = one_hot(df, "genre_final", presets.GENRE_VOCABULARY, "genre_")
    return one_hot(df, "genre_final_2", presets.GENRE_VOCABULARY, "genre_", "_1")


@dataclass
class FilmFeatureState:
    """Fitted state of the feature job: tier codes and scaling statistics."""
    label_encoder: StringIndexerModel
    scaler_stats: DataFrame
    scaler_params: dict


def profiled_films(films: DataFrame, inflation: DataFrame, as_of: dt.date, model_only: bool = False) -> DataFrame:
    """Clean films with slots, calendar, genre slots and the four attached profiles (unscaled);
    genre is dropped. The clean rows are persisted because five branches read them. With ``model_only``,
    only ``MODEL_COLUMNS`` and the profiles are kept, so that joins of many profiles shuffle narrow rows."""
    slots = with_cast_slots(clean_films(films, inflation))
    slots = (slots.drop("title", "cast", "language") if model_only else slots).persist()
    body = with_genre_slots(with_calendar(slots, as_of))
    if model_only:
        body = body.select(*MODEL_COLUMNS, *[r for r in presets.ROLES if r != "dir"], "director")
    return attach_profiles(body, as_of, profile_source=slots, keep_names=not model_only).drop("genre")


def build_film_features(films: DataFrame, inflation: DataFrame, as_of: dt.date = presets.DEFAULT_AS_OF,
                        scaler_stats: DataFrame | None = None, model_only: bool = False) -> tuple[DataFrame, FilmFeatureState]:
    """The feature table and its fitted state.

    Fits (tier codes, scaling statistics) run over the profiled rows, which are persisted so
    the joins run once. Given ``scaler_stats``, as saved with a model, are applied instead of new ones.
    With ``model_only``, the table lacks the columns that neither the model input nor the bands need.
    """
    attached = with_band(with_tiers(profiled_films(films, inflation, as_of, model_only))).persist()
    encoder = fit_label_encoder(attached, TIER_COLUMNS)
    stats = fit_standard_scaler(attached, presets.scaled_columns()) if scaler_stats is None else scaler_stats
    params = scaler_parameters(stats)
    out = apply_label_encoder(attached, encoder)
    out = with_genre_indicators(out)
    out = apply_standard_scaler(out, params)
    return out, FilmFeatureState(encoder, stats, params)


def model_input(features: DataFrame) -> DataFrame:
    """film_id, the 51 ordered model features and the band label."""
    return features.select("film_id", *presets.film_model_features(), presets.LABEL)
