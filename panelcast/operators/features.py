"""Per-district feature tables for model training and evaluation.

Two definitions of the same feature names exist:

* **inclusive** - the exploratory table: rolling means include the current
  reading, the month mean is over all districts and all years, and the row
  index runs over the whole table.  It leaks the target and is only for
  reproducing the exploratory holdout.
* **causal** - what the forecast sees: only values before the row, with the
  forecast's fallbacks for short histories, and a month mean over the
  district's earlier readings.  Train and evaluate models on this one.

A district's readings are ordered by date, then value, then gauge (NULL
first).  All sequence features come from
:mod:`panelcast.operators.sequence`, which splits a hot district across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import (calendar_columns, horizon_index,
                                          season_flag)
from panelcast.operators.sequence import DEFAULT_BLOCK, number_in_order

KEY = "district_code"


def district_order_ties() -> list[Column]:
    """Tie breakers after the date in a district's order: value, then gauge."""
    return [F.col("rfh").asc(), F.col("station_id").asc_nulls_first()]


INCLUSIVE_COLUMNS = [
    "district_code", "date", "station_id", "year", "month", "quarter", "is_monsoon",
    "rfh_lag1", "rfh_lag2", "rfh_roll3", "rfh_roll6", "rfh_diff", "sin_month",
    "cos_month", "month_avg_rfh", "time_idx", "season_monsoon",
    "season_post_monsoon", "season_summer", "rfh"]

CAUSAL_COLUMNS = [
    "district_code", "position", "date", "year", "month", "quarter", "is_monsoon",
    "rfh_lag1", "rfh_lag2", "rfh_roll3", "rfh_roll6", "rfh_diff", "sin_month",
    "cos_month", "month_avg_rfh", "season_monsoon", "season_post_monsoon",
    "season_summer", "season_winter", "time_idx", "rfh"]

# The predictors a forecast builds each month, in its default order.
FORECAST_FEATURES = [
    "year", "month", "quarter", "is_monsoon", "rfh_lag1", "rfh_lag2", "rfh_roll3",
    "rfh_roll6", "rfh_diff", "sin_month", "cos_month", "month_avg_rfh",
    "season_monsoon", "season_post_monsoon", "season_summer", "season_winter",
    "time_idx"]

WARMUP_ROWS = 5


def _coded(strict: DataFrame) -> DataFrame:
    return strict.filter(F.col(KEY).isNotNull())


def past_values(n: int) -> list[Column]:
    """The district's last ``n`` values before a row, oldest first."""
    return [F.col(f"_past_{k}") for k in range(n, 0, -1)]


def mean_of(values: list[Column]) -> Column:
    return reduce(Column.__add__, values) / len(values)


def inclusive_feature_table(strict: DataFrame, block: int = DEFAULT_BLOCK,
                            keep_position: bool = False,
                            district: str | None = None) -> DataFrame:
    """The exploratory feature table (see module doc) for every district, or with
    the same values for one ``district`` alone.

    ``time_idx`` is the 0-based position over all rows ordered by district
    code and then district order, assigned before the warm-up rows (each
    district's first five) are dropped, so it has gaps.
    """
    month_means = (strict.groupBy(F.month("date").cast("int").alias("month"))
                   .agg(F.avg("rfh").alias("month_avg_rfh")))
    readings, before = _coded(strict), 0
    if district is not None:
        before = readings.filter(F.col(KEY) < district).count()
        readings = readings.filter(F.col(KEY) == district)
    numbered = number_in_order(readings, KEY, "date", district_order_ties(),
                               name="position", global_name="time_idx",
                               total_name="district_rows", past=("rfh", WARMUP_ROWS), block=block)
    if before:
        numbered = numbered.withColumn("time_idx", F.col("time_idx") + before)
    kept = numbered.filter(F.col("position") > WARMUP_ROWS).withColumns({
        "rfh_lag1": F.col("_past_1"),
        "rfh_lag2": F.col("_past_2"),
        "rfh_roll3": mean_of([*past_values(2), F.col("rfh")]),
        "rfh_roll6": mean_of([*past_values(5), F.col("rfh")]),
        "rfh_diff": F.col("rfh") - F.col("_past_1"),
    })
    cal = calendar_columns("date")
    out = (kept.withColumns(cal)
           .join(F.broadcast(month_means), "month", "left")
           .withColumns({
               "season_monsoon": F.lit(0),
               "season_post_monsoon": season_flag("month", "Post-Monsoon"),
               "season_summer": season_flag("month", "Summer"),
           }))
    # With keep_position, each row also carries its place among the district's
    # kept rows and their number, for splits that need no extra aggregate.
    kept_rows = F.greatest(F.col("district_rows") - WARMUP_ROWS, F.lit(0))
    extra = [F.col("position"), kept_rows.alias("district_rows")] if keep_position else []
    return out.select(*INCLUSIVE_COLUMNS, *extra)


def causal_feature_table(strict: DataFrame, block: int = DEFAULT_BLOCK,
                         origin_year: int = 2025, keep_counts: bool = False) -> DataFrame:
    """Features from past values only, with the forecast's definitions.

    Past = the up to six rows before a row in district order; the first row
    of a district has no past and is left out.  ``month_avg_rfh`` is the mean
    of the district's earlier rows in the same calendar month (0 when none).
    """
    numbered = number_in_order(
        _coded(strict), KEY, "date", district_order_ties(), name="position",
        total_name="district_rows", past=("rfh", 6), by_month="rfh", block=block)
    past = F.col("position") - 1
    lag1 = F.col("_past_1")
    roll3 = F.when(past >= 3, mean_of(past_values(3))).otherwise(lag1)
    kept = numbered.filter(F.col("position") >= 2).withColumns({
        "rfh_lag1": lag1,
        "rfh_lag2": F.when(past >= 2, F.col("_past_2")).otherwise(F.lit(0.0)),
        "rfh_roll3": roll3,
        "rfh_roll6": F.when(past >= 6, mean_of(past_values(6))).otherwise(roll3),
        "rfh_diff": F.when(past >= 2, lag1 - F.col("_past_2")).otherwise(F.lit(0.0)),
    })
    out = kept.withColumns(calendar_columns("date")).withColumns({
        "month_avg_rfh": F.when(F.col("_month_n") > 0, F.col("_month_s") / F.col("_month_n"))
                          .otherwise(F.lit(0.0)),
        "season_monsoon": season_flag("month", "Monsoon"),
        "season_post_monsoon": season_flag("month", "Post-Monsoon"),
        "season_summer": season_flag("month", "Summer"),
        "season_winter": season_flag("month", "Winter"),
        "time_idx": horizon_index("date", origin_year),
    })
    cols = CAUSAL_COLUMNS + ([(F.col("district_rows") - 1).alias("district_rows")]
                             if keep_counts else [])
    return out.select(*cols)


def test_share_cut(n: Column, share: float = 0.2, min_rows: int = 10) -> Column:
    """Number of training rows among n: n - ceil(share * n), 0 under ``min_rows``."""
    return F.when(n < min_rows, F.lit(0)).otherwise(n - F.ceil(F.lit(share) * n))


FIRST_INCLUSIVE_POSITION = WARMUP_ROWS + 1
FIRST_CAUSAL_POSITION = 2


def chronological_split(features: DataFrame, share: float = 0.2, min_rows: int = 10,
                        first_position: int | None = None) -> DataFrame:
    """Number each district's rows in ``order`` and flag the latest share as test.

    ``features`` must carry ``position`` (1.. in district order, as produced
    by the feature builders).  When it carries ``district_rows`` (the
    builders' ``keep_position``/``keep_counts``) and ``first_position`` says
    where each district's kept rows start, no aggregate is needed; otherwise
    the count per district is a map-side aggregate joined back.
    """
    if first_position is not None and "district_rows" in features.columns:
        split = features.withColumns({
            "_n": F.col("district_rows"), "_first": F.lit(first_position).cast("long")})
    else:
        counts = features.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("position").alias("_first"))
        split = features.join(counts, KEY)
    pos = (F.col("position") - F.col("_first") + 1).cast("long")
    return (split.withColumn("position", pos)
            .withColumn("is_test", F.col("position") > test_share_cut(
                F.col("_n"), share, min_rows))
            .drop("_n", "_first", "district_rows"))


def best_covered_district(strict: DataFrame, min_rows: int = 100) -> DataFrame:
    """The district with the most feature rows (ties to the smallest code),
    when it has at least ``min_rows``; otherwise no row.

    Every reading after the warm-up makes one feature row, so counting the
    readings is enough."""
    counts = _coded(strict).groupBy(KEY).agg(
        (F.count(F.lit(1)) - WARMUP_ROWS).alias("rows"))
    return (counts.orderBy(F.desc("rows"), F.asc(KEY)).limit(1)
            .filter(F.col("rows") >= max(min_rows, 1)))


def holdout_rows(strict: DataFrame, district: str, share: float = 0.2,
                 min_rows: int = 10) -> DataFrame:
    """The latest ``share`` of a district's inclusive features (all under ``min_rows``)."""
    features = inclusive_feature_table(strict, keep_position=True, district=district)
    split = chronological_split(features, share=share, min_rows=min_rows,
                                first_position=FIRST_INCLUSIVE_POSITION)
    return split.filter("is_test").drop("is_test")


def latest_observations(strict: DataFrame, last: int = 6) -> DataFrame:
    """Each district's ``last`` most recent readings; recency 1 is the newest.

    ``row_number() <= k`` over a district plans as a WindowGroupLimit that
    keeps k rows per district before the shuffle, so a hot district sends
    only k rows per task across the network.
    """
    w = Window.partitionBy(KEY).orderBy(
        F.col("date").desc(), F.col("rfh").desc(), F.col("station_id").desc_nulls_last())
    return (_coded(strict).withColumn("recency", F.row_number().over(w).cast("int"))
            .filter(F.col("recency") <= last)
            .select(KEY, "recency", "date", "rfh"))


def forecast_state(latest: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per district: last values (oldest first) and 12-month climatology.

    Months without readings get mean 0.0 and weight 1.0.
    """
    values = (latest.groupBy(KEY)
              .agg(F.sort_array(F.collect_list(F.struct("recency", "rfh")), asc=False)
                   .alias("_v"))
              .select(KEY, F.transform("_v", lambda x: x["rfh"]).alias("last_values")))
    clim = (weights.groupBy(KEY)
            .agg(F.map_from_entries(F.collect_list(
                F.struct("month", F.struct("month_avg_rfh", "month_weight")))).alias("_m")))
    months = F.sequence(F.lit(1), F.lit(12))
    return (values.join(clim, KEY, "left").select(
        KEY, "last_values",
        F.transform(months, lambda m: F.coalesce(
            F.element_at("_m", m)["month_avg_rfh"], F.lit(0.0))).alias("month_avg"),
        F.transform(months, lambda m: F.coalesce(
            F.element_at("_m", m)["month_weight"], F.lit(1.0))).alias("month_weight")))


def normalise_feature(name: Column) -> Column:
    """Feature names compare lower-cased with '-' read as '_'."""
    return F.regexp_replace(F.lower(name), "-", "_")


def align_model_features(scorers: DataFrame, columns: list[str]) -> DataFrame:
    """Each scorer feature with its weight and whether the table provides it.

    ``season_winter`` is always present: forecasts build it from the month.
    """
    known = sorted({c.lower().replace("-", "_") for c in columns} | {"season_winter"})
    known_arr = F.array(*[F.lit(c) for c in known])
    pairs = scorers.select("model", F.posexplode(
        F.arrays_zip(F.col("features").alias("feature"), F.col("weights").alias("weight"))))
    return pairs.select(
        "model", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.feature").alias("feature"), F.col("col.weight").alias("weight"),
        F.coalesce(F.array_contains(known_arr, normalise_feature(F.col("col.feature"))),
                   F.lit(False)).alias("present"))




def align_features(df: DataFrame, features: list[str], mode: str = "fill") -> DataFrame:
    """Select a model's features in the model's order.

    Names match columns after lower-casing and reading '-' as '_'.  In
    ``fill`` mode an absent feature becomes a 0 column (what a forecast row
    needs); in ``intersect`` mode it is dropped (what scoring an existing
    table with whatever it has needs).
    """
    if mode not in ("fill", "intersect"):
        raise ValueError("mode is 'fill' or 'intersect'")
    by_name = {c.lower().replace("-", "_"): c for c in df.columns}
    cols = []
    for f in features:
        found = by_name.get(f.lower().replace("-", "_"))
        if found is not None:
            cols.append(F.col(found).alias(f))
        elif mode == "fill":
            cols.append(F.lit(0).alias(f))
    return df.select(*cols)
