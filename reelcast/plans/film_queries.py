"""Film jobs over the named tables ``films`` and ``inflation_multipliers`` under ``root``.

Every function takes ``(spark, root, ...)`` and returns a DataFrame; ``as_of`` fixes the date
that trailing counts and film ages are measured from.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcast import presets
from reelcast.functions import (band_index, band_label, collapse_category, first_piece,
                                genre_slot_1, genre_slot_2, parse_status, parse_ymd, remap, tier)
from reelcast.operators import cleaning
from reelcast.operators.cleaning import union_all
from reelcast.operators.profiles import (entity_profile as _entity_profile, history_counts,
                                         recent_values, top_n_per_group as _top_n)
from reelcast.plans import films as steps
from reelcast.session import run_path
from reelcast.sources.tables import publish, read_table

AS_OF = presets.DEFAULT_AS_OF


def _films(spark, root):
    return read_table(spark, root, "films")


def _inflation(spark, root):
    return read_table(spark, root, "inflation_multipliers")


def film_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean, dated, inflation-adjusted films ready for profiling."""
    return steps.clean_films(_films(spark, root), _inflation(spark, root))


def _slots(spark, root):
    return steps.with_cast_slots(film_clean(spark, root))


def _leads(spark, root):
    return film_clean(spark, root).withColumn("cast_1", first_piece("cast"))


# ---- scans, filters and scalar columns -------------------------------------------------------

def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Release date text parsed to a date, with a status of ok / missing / invalid."""
    f = _films(spark, root)
    return f.select("film_id", F.col("release_date").alias("release_date_text"),
                    parse_ymd("release_date").alias("release_date"),
                    parse_status("release_date").alias("status"))


def drop_columns(spark: SparkSession, root: str, columns=("catalog_ref", "source_ref")) -> DataFrame:
    """Films without the named id columns; an absent name is an error."""
    return cleaning.drop_columns(_films(spark, root), list(columns))


def drop_null_subset(spark: SparkSession, root: str) -> DataFrame:
    """Films that have both an opening-day revenue and a cast."""
    return cleaning.drop_null_subset(_films(spark, root), steps.REQUIRED_COLUMNS)


def drop_null_any(spark: SparkSession, root: str) -> DataFrame:
    """Complete film rows once ids and unused columns are gone (dates tested as text)."""
    df = cleaning.drop_columns(_films(spark, root), steps.ID_COLUMNS + steps.UNUSED_COLUMNS)
    return cleaning.drop_null_any(df)


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeating an earlier row in every column except the load id."""
    return cleaning.duplicate_count(_films(spark, root), exclude=["film_id"])


def table_profile(spark: SparkSession, root: str,
                  tables=("films", "store_sales", "forecast_requests")) -> DataFrame:
    """Row count, column count and nulls per column of each named table."""
    return union_all([cleaning.table_profile(read_table(spark, root, t), t) for t in tables])


def inflation_join(spark: SparkSession, root: str) -> DataFrame:
    """Multiplier of each film's release year; unparseable dates and other years drop out."""
    f = _films(spark, root).select("film_id", parse_ymd("release_date").alias("release_date"))
    return steps.join_inflation(f, _inflation(spark, root)).select("film_id", "release_year", "Multiplier")


def inflation_adjust(spark: SparkSession, root: str) -> DataFrame:
    """Opening-day revenue in present money."""
    f = _films(spark, root).select("film_id", "box_office_opening_day",
                                   parse_ymd("release_date").alias("release_date"))
    out = steps.adjust_for_inflation(steps.join_inflation(f, _inflation(spark, root)))
    return out.select("film_id", "box_office_opening_day", "Multiplier", "OpeningDay_adjusted")


def list_slots(spark: SparkSession, root: str) -> DataFrame:
    """First three billed cast names of each clean film."""
    return _slots(spark, root).select("film_id", "cast", "cast_1", "cast_2", "cast_3")


def calendar_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Film age in calendar years, month and day of month."""
    out = steps.with_calendar(film_clean(spark, root), as_of)
    return out.select("film_id", "release_date", "year_since_release", "month_of_year", "day_of_month")


def genre_slots(spark: SparkSession, root: str) -> DataFrame:
    """Two genre slots over five categories."""
    return steps.with_genre_slots(film_clean(spark, root)).select("film_id", "genre", "genre_final",
                                                                  "genre_final_2")


def remap_values(spark: SparkSession, root: str) -> DataFrame:
    """Second genre slot before and after reading War as Action."""
    raw = genre_slot_2("genre")
    return film_clean(spark, root).select("film_id", raw.alias("slot_2_raw"),
                                          remap(raw, presets.SLOT2_REMAP).alias("slot_2"))


def collapse_categories(spark: SparkSession, root: str) -> DataFrame:
    """First genre slot collapsed to Action, Comedy, Drama, Crime or Others."""
    raw = genre_slot_1("genre")
    return film_clean(spark, root).select("film_id", raw.alias("slot_1_raw"),
                                          collapse_category(raw).alias("genre_final"))


def bin_values(spark: SparkSession, root: str) -> DataFrame:
    """Target band of each clean film's adjusted opening day."""
    out = film_clean(spark, root).withColumn("band_index", band_index("OpeningDay_adjusted"))
    return out.select("film_id", "OpeningDay_adjusted", "band_index",
                      band_label("band_index").alias(presets.LABEL))


# ---- lead actor profiles ---------------------------------------------------------------------

def top_n_per_group(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each lead's n most recent films."""
    out = _top_n(_leads(spark, root), ["cast_1"], n)
    return out.select("cast_1", F.col("recency").cast("int"), "film_id", "release_date",
                      "OpeningDay_adjusted")


def latest_value(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted opening day of each lead's most recent film."""
    out = recent_values(_leads(spark, root), ["cast_1"], "OpeningDay_adjusted", ns=[1], prefix="cast_1_")
    return out.select("cast_1", "cast_1_last_collection")


def last_n_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean adjusted opening day of each lead's 2, 3, 5 and 10 most recent films."""
    out = recent_values(_leads(spark, root), ["cast_1"], "OpeningDay_adjusted", prefix="cast_1_")
    return out.select("cast_1", *[f"cast_1_last_{n}_mean" for n in presets.RECENT_NS])


def trailing_count(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each lead's films within the last 1, 2, 3, 5, 10 and 20 years of as_of."""
    return history_counts(_leads(spark, root), ["cast_1"], as_of, prefix="cast_1_", lifetime=False)


def lifetime_count(spark: SparkSession, root: str) -> DataFrame:
    """All clean films of each lead, future releases included."""
    return history_counts(_leads(spark, root), ["cast_1"], AS_OF, prefix="cast_1_", trailing=False)


def lead_tiers(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Every lead actor with recent average, film count and tier."""
    prof = _entity_profile(_leads(spark, root), ["cast_1"], as_of, prefix="cast_1_")
    return prof.select("cast_1", "cast_1_last_3_mean", "cast_1_lifetime_count",
                       tier("cast_1_last_3_mean", "cast_1_lifetime_count",
                            presets.CAST_TIER_RULES).alias("cast_1_class"))


# ---- profiles of every role and their use ----------------------------------------------------

def entity_profile(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The 12 measures per (role, key) for cast_1, cast_2, cast_3 and dir."""
    return steps.all_role_profiles(_slots(spark, root), as_of)


def director_profiles(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Director profiles by first credited name, with tier."""
    prof = steps.role_profile(_slots(spark, root), "dir", as_of, prefix="dir_")
    return prof.select(F.col("key").alias("director"), *[c for c in prof.columns if c != "key"],
                       tier("dir_last_3_mean", "dir_lifetime_count",
                            presets.DIRECTOR_TIER_RULES).alias("dir_class"))


def profile_key_skew(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k heaviest keys per role and their share of the clean films.

    Counts are combined map-side; the top-k window runs after a partial per-partition limit,
    so no role's key list is gathered whole into one task.
    """
    rows = steps.role_rows(_slots(spark, root))
    counts = history_counts(rows, ["role", "key"], AS_OF, trailing=False).select(
        "role", "key", F.col("lifetime_count").alias("rows"))
    totals = counts.groupBy("role").agg(F.sum("rows").alias("__total"))
    w = Window.partitionBy("role").orderBy(F.col("rows").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(F.broadcast(totals), "role")
            .select("role", F.col("rank").cast("int"), "key", F.col("rows").cast("bigint"),
                    (F.col("rows") / F.col("__total")).cast("double").alias("share")))


def attach_profiles(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The 48 prefixed profile measures on each film that has all four profiles."""
    out = steps.attach_profiles(_slots(spark, root), as_of)
    return out.select("film_id", *[f"{r}_{m}" for r in presets.ROLES for m in presets.PROFILE_MEASURES])


def cast_tier(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tier of each billed cast slot of each profiled film."""
    out = steps.with_tiers(steps.attach_profiles(_slots(spark, root), as_of))
    return out.select("film_id", "cast_1_class", "cast_2_class", "cast_3_class")


def director_tier(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Tier of each profiled film's director."""
    out = steps.with_tiers(steps.attach_profiles(_slots(spark, root), as_of))
    return out.select("film_id", "dir_class")


def label_encode(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Integer codes of the four tier columns by the sorted tiers present."""
    from reelcast.operators.encoding import apply_label_encoder, fit_label_encoder
    tiers = steps.with_tiers(steps.attach_profiles(_slots(spark, root), as_of))
    tiers = tiers.select("film_id", *steps.TIER_COLUMNS).persist()
    model = fit_label_encoder(tiers, steps.TIER_COLUMNS)
    return apply_label_encoder(tiers, model).select("film_id", *[c + "new" for c in steps.TIER_COLUMNS])


def one_hot(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Ten genre indicator columns of each profiled film."""
    out = steps.with_genre_indicators(steps.profiled_films(_films(spark, root), _inflation(spark, root), as_of))
    return out.select("film_id", *[f"genre_{g}" for g in presets.GENRE_VOCABULARY],
                      *[f"genre_{g}_1" for g in presets.GENRE_VOCABULARY])


def _attached_money(spark, root, as_of):
    out = steps.attach_profiles(_slots(spark, root), as_of)
    return out.select("film_id", *presets.scaled_columns())


def standard_scale(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Z-scores of the 20 money measures of the profiled films (population deviation)."""
    from reelcast.operators.encoding import apply_standard_scaler, fit_standard_scaler, scaler_parameters
    money = _attached_money(spark, root, as_of).persist()
    params = scaler_parameters(fit_standard_scaler(money, presets.scaled_columns()))
    return apply_standard_scaler(money, params)


def scaler_statistics(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The fitted scaling statistics (column_name, n, mean, std), one row per scaled column, published in the
    folder of these inputs, where later scoring finds them."""
    from reelcast.operators.encoding import fit_standard_scaler
    stats = fit_standard_scaler(_attached_money(spark, root, as_of), presets.scaled_columns())
    folder = run_path(spark, "film_scaler_statistics", root, as_of)
    stats.write.parquet(path := f"{folder}/{uuid.uuid4().hex}")
    publish(spark, folder, path)
    return spark.read.schema(stats.schema).parquet(path)


# ---- the feature table and what is read from it ----------------------------------------------

def film_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF, model_only: bool = False) -> DataFrame:
    """The encoded and scaled film feature table, whole or with what the model input and the bands need."""
    return steps.build_film_features(_films(spark, root), _inflation(spark, root), as_of, model_only=model_only)[0]


def film_model_input(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """film_id, the 51 ordered model features and the band label."""
    return steps.model_input(film_features(spark, root, as_of, model_only=True))


def band_class_balance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Spread of the feature rows over the target bands, the null band included."""
    bands = (film_features(spark, root, as_of, model_only=True).groupBy(presets.LABEL, "band_index")
             .agg(F.count(F.lit(1)).alias("films")))
    # At most one row per band plus the null band: the total is taken over that small table.
    total = F.sum("films").over(Window.partitionBy())
    return bands.select(presets.LABEL, F.col("band_index").cast("int"), F.col("films").cast("bigint"),
                        (F.col("films") / total).cast("double").alias("share"))


def film_cleaning_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Films surviving each stage of the feature job, with the losses between stages."""
    films, infl = _films(spark, root), _inflation(spark, root)
    required = F.col("box_office_opening_day").isNotNull() & ~F.isnan("box_office_opening_day") \
        & F.col("cast").isNotNull()
    raw = films.agg(F.count(F.lit(1)).alias("raw"), F.count_if(required).alias("required"))
    dated = cleaning.drop_columns(films, steps.ID_COLUMNS).withColumn("release_date", parse_ymd("release_date"))
    complete = cleaning.drop_null_any(cleaning.drop_columns(cleaning.drop_null_subset(
        dated, steps.REQUIRED_COLUMNS), steps.UNUSED_COLUMNS))
    features = film_features(spark, root, as_of)
    def stage(frame, no, name, rows):
        return frame.select(F.lit(no).cast("int").alias("stage_no"), F.lit(name).alias("stage"),
                            rows.cast("bigint").alias("rows"))

    stages = union_all([
        stage(raw, 1, "raw", F.col("raw")),
        stage(raw, 2, "required", F.col("required")),
        stage(complete.agg(F.count(F.lit(1)).alias("n")), 3, "complete", F.col("n")),
        stage(steps.join_inflation(complete, infl).agg(F.count(F.lit(1)).alias("n")), 4, "in_lookup", F.col("n")),
        stage(features.agg(F.count(F.lit(1)).alias("n")), 5, "profiled", F.col("n")),
        stage(features.agg(F.count(presets.LABEL).alias("n")), 6, "banded", F.col("n")),
        stage(cleaning.duplicate_count(features, exclude=["film_id"]), 7, "repeated", F.col("duplicate_rows")),
    ])
    prev = stages.select((F.col("stage_no") + 1).alias("stage_no"), F.col("rows").alias("__prev"))
    return (stages.join(F.broadcast(prev), "stage_no", "left")
            .select("stage_no", "stage", "rows",
                    F.when(F.col("stage") == "repeated", F.lit(None))
                    .otherwise(F.col("__prev") - F.col("rows")).cast("bigint").alias("dropped"))
            .orderBy("stage_no"))
