"""Recursive multi-year forecasts for every district at once.

Each forecast is a fold over the months of its horizon: the state (the last
six values) produces the month's features, an exported linear scorer turns
them into a prediction, the prediction is blended with the district's
climatology, and the blended value joins the state.  Months depend on each
other, so no window can express the recursion; instead every (district,
model) pair is one row whose whole horizon is computed in one go, month by month
for many rows together (:mod:`panelcast.operators.month_paths`).  Rows run in
parallel across tasks; the result is exploded to one row per month.

Scorers are applied from their own feature lists inside the expression:
names compare lower-cased with '-' read as '_', features no forecast builds
count as 0, so adding a scorer needs no code change.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.calendar import (HORIZON_ORIGIN_YEAR, SEASON_MONTHS,
                                          first_of_month, months_between_inclusive)
from panelcast.functions.values import let
from panelcast.operators.features import FORECAST_FEATURES, normalise_feature
from panelcast.operators.month_paths import plain_paths
from panelcast.operators.noisy_runs import ranked_runs
from panelcast.operators.ordering import with_scalars
from panelcast.session import ship_package

HORIZON_START = "2025-01-01"
HORIZON_END = "2035-12-01"
# Blend of a month's value: this share of the scorer's prediction plus the
# climate share of the weighted climatology.
MODEL_SHARE = 0.3
CLIMATE_SHARE = 0.7
# Exponent applied to a month's climatology weight in the blend.
WEIGHT_POWER = 1.5
STATE_LENGTH = 6

STATE_FEATURES = ("rfh_lag1", "rfh_lag2", "rfh_roll3", "rfh_roll6", "rfh_diff")
#: Forecast features in the order in which a prediction adds them up.
FEATURE_ORDER = (*STATE_FEATURES, "year", "month", "quarter", "is_monsoon", "sin_month", "cos_month", "month_avg_rfh",
                 "season_monsoon", "season_post_monsoon", "season_summer", "season_winter", "time_idx")

FORECAST_COLUMNS = ["district_code", "model", "step", "date", "yhat"]
# Exported models in the order wide forecasts and their CSV files list them.
WIDE_MODEL_ORDER = ("gbt_fast", "forest", "gbt_deep", "ridge_base")


def feature_weight(terms: Column, name: str) -> Column:
    """Total weight a scorer gives the forecast feature ``name`` (0 if none)."""
    return F.aggregate(terms, F.lit(0.0),
                       lambda a, t: a + F.when(t["f"] == name, t["w"]).otherwise(F.lit(0.0)))


def scorer_terms(scorers: DataFrame) -> DataFrame:
    """Scorers with normalised feature names zipped to their weights, and ``weights``,
    those of the forecast features in ``FEATURE_ORDER``."""
    terms = F.arrays_zip(F.transform("features", normalise_feature).alias("f"), F.col("weights").alias("w"))
    return scorers.select("model", "intercept", "noise_sd", "var_amp", terms.alias("terms")).withColumn(
        "weights", F.array(*(feature_weight(F.col("terms"), f) for f in FEATURE_ORDER)))


def _uniform(key: Column) -> Column:
    """A repeatable uniform in (0, 1) from the first 32 bits of md5(key)."""
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def noise_draws(noise_key: Column, district: Column, model: Column, step: Column,
                ) -> tuple[Column, Column]:
    """(uniform in (0, 1), standard normal) for one forecast month.

    Draws hash the request's key with district, model and month number, so
    a forecast is repeatable and independent of partitioning.  The normal
    comes from two uniforms by Box-Muller.
    """
    base = F.concat_ws("|", noise_key.cast("string"), district, model, step.cast("string"))
    u0 = _uniform(F.concat(base, F.lit("|0")))
    u1 = _uniform(F.concat(base, F.lit("|1")))
    u2 = _uniform(F.concat(base, F.lit("|2")))
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return u0, normal


def with_noise(prediction: Column, draws: tuple[Column, Column], noise_sd: Column,
               var_amp: Column) -> Column:
    """A scorer's prediction varied by up to ``var_amp`` of itself, plus normal noise."""
    u, z = draws
    return prediction * (F.lit(1.0) + (u * 2 - 1) * var_amp) + z * noise_sd


def climate_share(month: Column) -> Column:
    """The part of a month's forecast that the district's weighted climatology makes."""
    weight = F.element_at("month_weight", month)
    clim = F.element_at("month_avg", month) * F.signum(weight) * F.pow(
        F.abs(weight), F.lit(WEIGHT_POWER))
    return F.lit(CLIMATE_SHARE) * clim


def blended(prediction: Column, month: Column) -> Column:
    """A month's forecast: the prediction and the district's weighted climatology."""
    return F.lit(MODEL_SHARE) * prediction + climate_share(month)


def appended(values: Column, value: Column) -> Column:
    """The state after another month: its latest values, oldest first."""
    grown = F.concat(values, F.array(value))
    return F.when(F.size(values) >= STATE_LENGTH,
                  F.slice(grown, 2, STATE_LENGTH)).otherwise(grown)


def state_features(v: Column) -> dict[str, Column]:
    """The forecast features that depend on the latest values, oldest first."""
    n = F.size(v)
    lag1 = F.element_at(v, -1)
    lag2 = F.when(n > 1, F.element_at(v, -2)).otherwise(F.lit(0.0))
    roll3 = F.when(n >= 3, (F.element_at(v, -3) + F.element_at(v, -2)
                            + F.element_at(v, -1)) / 3).otherwise(lag1)
    roll6 = F.when(n >= 6, F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / 6
                   ).otherwise(roll3)
    diff = F.when(n > 1, lag1 - lag2).otherwise(F.lit(0.0))
    return dict(zip(STATE_FEATURES, (lag1, lag2, roll3, roll6, diff)))


def calendar_features(date: Column, month_avg: Column,
                      origin_year: int = HORIZON_ORIGIN_YEAR) -> dict[str, Column]:
    """The forecast features that depend only on the month, as doubles."""
    month = F.month(date)
    year = F.year(date)

    def in_season(name: str) -> Column:
        return month.isin(list(SEASON_MONTHS[name])).cast("double")

    return {
        "year": year.cast("double"), "month": month.cast("double"),
        "quarter": F.quarter(date).cast("double"),
        "is_monsoon": in_season("Monsoon"),
        "sin_month": F.sin(F.lit(2 * math.pi) * month / 12),
        "cos_month": F.cos(F.lit(2 * math.pi) * month / 12),
        "month_avg_rfh": F.element_at(month_avg, month),
        "season_monsoon": in_season("Monsoon"),
        "season_post_monsoon": in_season("Post-Monsoon"),
        "season_summer": in_season("Summer"),
        "season_winter": in_season("Winter"),
        "time_idx": ((year - origin_year) * 12 + month).cast("double"),
    }


def _months(start: Column, months: Column, weights: Column, origin_year: int) -> Column:
    """What a row's months bring along, whatever the values before them: ``step``,
    ``base``, the scorer's intercept and calendar terms, and ``climate``, the weighted
    climatology."""
    def month(s: Column) -> Column:
        date = F.add_months(start, s)
        base = F.col("intercept")
        for name, value in calendar_features(date, F.col("month_avg"), origin_year).items():
            base = base + weights[name] * value
        return F.struct((s + 1).alias("step"), base.alias("base"),
                        climate_share(F.month(date)).alias("climate"))

    return F.transform(F.sequence(F.lit(0), months - 1), month)


def scorer_weights() -> Column:
    """The weight that a row's scorer gives each forecast feature, by name."""
    return F.struct(*(F.col("weights")[k].alias(f) for k, f in enumerate(FEATURE_ORDER)))


def noisy_path(start: Column, months: Column, noise_key: Column,
               origin_year: int = HORIZON_ORIGIN_YEAR) -> Column:
    """The forecasts of one row for ``months`` months from ``start`` on, with the noise
    of ``noise_key``.  Null without months or history.

    The row holds ``district_code``, ``model``, ``last_values`` (oldest first),
    ``month_avg`` and ``month_weight`` (12 items), ``intercept``, ``weights`` (from
    :func:`scorer_terms`), ``noise_sd`` and ``var_amp``.
    """
    def path(w: Column, ahead: Column) -> Column:
        def step(acc: Column, month: Column) -> Column:
            p = month["base"]
            for name, value in state_features(acc["v"]).items():
                p = p + w[name] * value
            draws = noise_draws(noise_key, F.col("district_code"), F.col("model"), month["step"])
            p = with_noise(p, draws, F.col("noise_sd"), F.col("var_amp"))
            return let(F.lit(MODEL_SHARE) * p + month["climate"], lambda y: F.struct(
                appended(acc["v"], y).alias("v"), F.concat(acc["out"], F.array(y)).alias("out")))

        init = F.struct(F.col("last_values").alias("v"), F.array().cast("array<double>").alias("out"))
        return F.aggregate(ahead, init, step)["out"]

    found = let(scorer_weights(), lambda w: let(_months(start, months, w, origin_year), lambda ahead: path(w, ahead)))
    return F.when((months > 0) & (F.size("last_values") > 0), found)


def _plain_paths(jobs: DataFrame, start: Column, months: Column, keys: list[str], origin_year: int) -> DataFrame:
    """``keys``, ``_start`` and ``_out``, the forecasts without noise, of every row with
    months and history."""
    ship_package(jobs.sparkSession)
    kept = [*keys, "_start"]
    rows = jobs.filter(start.isNotNull() & (months > 0) & (F.size("last_values") > 0)).select(
        *keys, start.alias("_start"), (F.year(start) * 12 + F.month(start) - 1).cast("long").alias("first"),
        months.cast("long").alias("months"), "last_values", "month_avg", "month_weight", "intercept",
        "weights")
    schema = T.StructType([*rows.select(*kept).schema, T.StructField("path", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(plain_paths(
        kept, STATE_LENGTH, MODEL_SHARE, CLIMATE_SHARE, WEIGHT_POWER, origin_year), schema).withColumnRenamed("path", "_out")


def _spread(jobs: DataFrame, keys: list[str]) -> DataFrame:
    """Job rows are few but each runs whole horizons: deal them out by key to as many
    tasks as a shuffle has (an explicit count, which adaptive execution keeps)."""
    return jobs.repartition(int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def recursive_forecast(jobs: DataFrame, start: Column, months: Column,
                       noise: bool = False, origin_year: int = HORIZON_ORIGIN_YEAR,
                       keys: list[str] | None = None) -> DataFrame:
    """Run one recursion per row of ``jobs``, which holds the columns that
    :func:`noisy_path` needs and, with ``noise``, ``noise_key``.

    Returns ``keys`` plus step, date, yhat.
    """
    keys = keys or ["district_code", "model"]
    jobs = _spread(jobs, keys)
    if noise:
        run = jobs.select(*keys, start.alias("_start"),
                          noisy_path(start, months, F.col("noise_key"), origin_year).alias("_out"))
    else:
        run = _plain_paths(jobs, start, months, keys, origin_year)
    # The outer form keeps the planner from inferring a filter on the fold's
    # result and evaluating the fold twice; rows without output are dropped.
    return (run.select(*keys, "_start", F.posexplode_outer("_out").alias("_i", "yhat"))
            .filter(F.col("_i").isNotNull())
            .select(*keys, (F.col("_i") + 1).cast("int").alias("step"),
                    F.add_months("_start", F.col("_i")).alias("date"), "yhat"))


#: Noisy runs behind the forecast bands, and the ranks that are shown of them.
BAND_RUNS = 100
BAND_RANKS = {"p10": 10, "p50": 50, "p90": 90}


def forecast_bands(state: DataFrame, scorers: DataFrame, start: str = HORIZON_START,
                   end: str = HORIZON_END) -> DataFrame:
    """How far noisy forecasts spread: for every district, scorer and month the 10th,
    50th and 90th smallest of 100 runs with the noise keys 1 to 100.

    All runs of a district and scorer are computed and reduced together, so no run is
    ever shuffled.
    """
    ship_package(state.sparkSession)
    s = F.to_date(F.lit(start))
    n = months_between_inclusive(s, F.to_date(F.lit(end)))
    keys = ["district_code", "model"]
    # a scorer without one of its numbers has no forecast
    whole = F.forall(F.array("intercept", "noise_sd", "var_amp"), F.isnotnull) & F.forall(
        "terms", lambda t: t["w"].isNotNull() | ~F.coalesce(t["f"].isin(FORECAST_FEATURES), F.lit(False)))
    runs = _spread(all_district_jobs(state, scorers).filter(whole & (n > 0) & (F.size("last_values") > 0)), keys).select(
        *keys, "last_values", "noise_sd", "var_amp", let(scorer_weights(), lambda w: F.struct(
            F.array(*(w[f] for f in STATE_FEATURES)).alias("state_weights"),
            _months(s, n, w, HORIZON_ORIGIN_YEAR).alias("months"))).alias("_f")).select(
        *keys, "last_values", "noise_sd", "var_amp", "_f.state_weights",
        F.col("_f.months.base").alias("base"), F.col("_f.months.climate").alias("climate"))
    ranks = list(BAND_RANKS.values())
    bands = runs.mapInArrow(ranked_runs(BAND_RUNS, ranks, MODEL_SHARE, STATE_LENGTH), ", ".join(
        ["district_code string", "model string", *(f"rank_{r} array<double>" for r in ranks)]))
    months = F.arrays_zip(*(F.col(f"rank_{r}").alias(name) for name, r in BAND_RANKS.items()))
    return bands.select(*keys, F.posexplode(months).alias("_i", "_b")).select(
        *keys, (F.col("_i") + 1).cast("int").alias("step"), F.add_months(s, F.col("_i")).alias("date"), "_b.*")


def horizon_climatology(state: DataFrame, start: str = HORIZON_START,
                        end: str = HORIZON_END) -> DataFrame:
    """Every state district's month mean and weight for each horizon month."""
    s = F.to_date(F.lit(start))
    n = months_between_inclusive(s, F.to_date(F.lit(end)))
    months = state.select("district_code", "month_avg", "month_weight",
                          F.explode(F.sequence(F.lit(0), n - 1)).alias("_i"))
    d = F.add_months(s, F.col("_i"))
    return months.select(
        "district_code", d.alias("date"),
        F.element_at("month_avg", F.month(d)).alias("month_avg_rfh"),
        F.element_at("month_weight", F.month(d)).alias("month_weight"))


def all_district_jobs(state: DataFrame, scorers: DataFrame, also: list[str] | None = None) -> DataFrame:
    """One job per (state row, scorer), with the columns ``also`` of the state.

    Scorers are a handful of rows: they are packed into one array and put on
    every state row as a scalar, then exploded.
    """
    packed = scorer_terms(scorers).agg(F.collect_list(F.struct(
        "model", "intercept", "noise_sd", "var_amp", "terms", "weights")).alias("_scorers"))
    columns = ["district_code", *(also or []), "last_values", "month_avg", "month_weight"]
    return (with_scalars(state, packed)
            .select(*columns, F.explode("_scorers").alias("_s")).select(*columns, "_s.*"))


def forecast_all_districts(state: DataFrame, scorers: DataFrame,
                           start: str = HORIZON_START, end: str = HORIZON_END) -> DataFrame:
    """Noise-free forecast of every district with every scorer over the horizon."""
    s = F.to_date(F.lit(start))
    n = months_between_inclusive(s, F.to_date(F.lit(end)))
    return recursive_forecast(all_district_jobs(state, scorers), s, n).select(
        *FORECAST_COLUMNS)


# --- requests -----------------------------------------------------------------

REQUEST_COLUMNS = ["request_id", "district_code", "known_models", "unknown_models",
                   "start", "end", "months", "status"]


def resolve_requests(requests: DataFrame, districts: DataFrame, scorers: DataFrame,
                     state: DataFrame, default_start: str = HORIZON_START) -> DataFrame:
    """Match names, split models, fix the horizon and give every request a status.

    Names match after trimming spaces and lower-casing; a name shared by
    several boundaries gives one row per boundary, no match one row with a
    NULL code.  Status is the first of no_district, no_history, no_models,
    empty_horizon that applies, else ok.
    """
    reqs = requests.dropDuplicates(["request_id"]).withColumn(
        "_name", F.lower(F.trim("district_name")))
    names = (districts.filter(F.col("district_name").isNotNull())
             .select(F.lower(F.trim("district_name")).alias("_name"),
                     F.col("district_code")))
    matched = reqs.join(names, "_name", "left")
    model_names = scorers.agg(F.collect_set("model").alias("_known_set"))
    with_models = with_scalars(matched, model_names)
    asked = F.array_distinct(F.coalesce("models", F.array().cast("array<string>")))
    known = F.filter(asked, lambda m: F.array_contains("_known_set", m))
    unknown = F.filter(asked, lambda m: ~F.coalesce(
        F.array_contains("_known_set", m), F.lit(False)))
    # Only a missing start means the default; an unreadable one leaves the
    # request without a horizon.
    start = F.when(F.col("start_month").isNull(), F.to_date(F.lit(default_start))) \
        .otherwise(first_of_month("start_month"))
    end = first_of_month("end_month")
    have_state = state.select("district_code", F.lit(True).alias("_has_state"))
    out = (with_models.withColumns({
        "known_models": known, "unknown_models": unknown,
        "start": start, "end": end,
    }).withColumn("months", F.coalesce(months_between_inclusive(F.col("start"), F.col("end")),
                                       F.lit(0)))
        .join(have_state, "district_code", "left"))
    status = (F.when(F.col("district_code").isNull(), F.lit("no_district"))
              .when(F.col("_has_state").isNull(), F.lit("no_history"))
              .when(F.size("known_models") == 0, F.lit("no_models"))
              .when(F.col("months") <= 0, F.lit("empty_horizon"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status).select(*REQUEST_COLUMNS, "noise_key")


def request_jobs(resolved: DataFrame, state: DataFrame, scorers: DataFrame) -> DataFrame:
    """One job per answered (request, district, known model)."""
    ok = (resolved.filter(F.col("status") == "ok")
          .select("request_id", "district_code", "start", "months", "noise_key",
                  F.explode("known_models").alias("model")))
    # Scorers are a fixed handful of rows: broadcasting them is bounded.
    return (ok.join(F.broadcast(scorer_terms(scorers)), "model")
            .join(state, "district_code"))


def answer_requests(resolved: DataFrame, state: DataFrame, scorers: DataFrame,
                    noise: bool = False) -> DataFrame:
    """Forecast rows for every answered request, district and known model."""
    jobs = request_jobs(resolved, state, scorers)
    keys = ["request_id", "district_code", "model"]
    return recursive_forecast(jobs, F.col("start"), F.col("months"), noise=noise,
                              keys=keys).select(*keys, "step", "date", "yhat")


def forecast_wide(forecasts: DataFrame, model_names: list[str]) -> DataFrame:
    """One row per (request, district, month) with a column per model."""
    return (forecasts.groupBy("request_id", "district_code", "date")
            .pivot("model", model_names).agg(F.first("yhat"))
            .select("request_id", "district_code", "date", *model_names))


def forecast_long(wide: DataFrame, model_names: list[str]) -> DataFrame:
    """Back to one row per model and month; NULL cells are dropped."""
    return (wide.unpivot(["request_id", "district_code", "date"], model_names,
                         "model", "yhat")
            .filter(F.col("yhat").isNotNull())
            .select("request_id", "district_code", "date", "model", "yhat"))


def score_rows(rows: DataFrame, scorers: DataFrame, feature_columns: list[str]) -> DataFrame:
    """Apply every scorer to every row: intercept + sum of weight * feature.

    Each scorer's weight for every column is resolved once on the scorer
    table (features it names that the rows lack weigh nothing), so scoring a
    row is plain arithmetic.  Scorers are a fixed handful of rows, packed
    into one array and attached as a scalar subquery.
    """
    weights = F.struct(*[feature_weight(F.col("terms"), c).alias(c) for c in feature_columns])
    packed = scorer_terms(scorers).agg(F.collect_list(F.struct(
        "model", "intercept", weights.alias("w"))).alias("_scorers"))
    # Outer, as a plain explode also filters the table's source by the list's size; a table
    # that is read from one shuffle twice would then be shuffled twice.
    per = (with_scalars(rows, packed)
           .withColumn("_s", F.explode_outer("_scorers")).drop("_scorers").filter(F.col("_s").isNotNull()))
    p = F.col("_s.intercept")
    for c in feature_columns:
        p = p + F.col(f"_s.w.{c}") * F.col(c).cast("double")
    return per.withColumn("model", F.col("_s.model")).withColumn("predicted", p).drop("_s")


def score_holdout(causal: DataFrame, scorers: DataFrame, share: float = 0.2,
                  min_rows: int = 10) -> DataFrame:
    """Scorers on each district's last ``share`` of causal rows (all under ``min_rows``).

    ``causal`` should come from ``causal_feature_table(..., keep_counts=True)``
    so the split needs no extra aggregate; positions are renumbered from 1."""
    from panelcast.operators.features import (FIRST_CAUSAL_POSITION, FORECAST_FEATURES,
                                              chronological_split)
    test = (chronological_split(causal, share, min_rows, first_position=FIRST_CAUSAL_POSITION)
            .filter("is_test"))
    scored = score_rows(test, scorers, FORECAST_FEATURES)
    return scored.select("model", "district_code",
                         (F.col("position") + FIRST_CAUSAL_POSITION - 1).alias("position"),
                         "date", F.col("rfh").alias("actual"), "predicted")
