"""Replays of the recursive forecast from every past New Year.

Each district has one state per New Year, made of the readings before it: its last
six values and its monthly means.  All states come from one pass over the readings:
sums, counts and latest values by year, then running totals over a district's years,
of which there are a few dozen however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import quality_metrics
from panelcast.operators.forecast import STATE_LENGTH, all_district_jobs, recursive_forecast
from panelcast.operators.ordering import with_scalars
from panelcast.session import checkpointed

KEY = "district_code"
MONTHS = range(1, 13)


def yearly_history(strict: DataFrame) -> DataFrame:
    """Per district and year: ``sums`` and ``counts`` of its readings by month (12
    items) and its ``latest`` values, oldest first."""
    rows = strict.filter(F.col(KEY).isNotNull()).withColumn("year", F.year("date"))
    month = F.month("date")
    totals = rows.groupBy(KEY, "year").agg(
        F.array(*(F.coalesce(F.sum(F.when(month == m, F.col("rfh"))), F.lit(0.0)) for m in MONTHS)).alias("sums"),
        F.array(*(F.count_if(month == m) for m in MONTHS)).alias("counts"))
    newest = Window.partitionBy(KEY, "year").orderBy(
        F.col("date").desc(), F.col("rfh").desc(), F.col("station_id").desc_nulls_last())
    latest = (rows.withColumn("recency", F.row_number().over(newest))
              .filter(F.col("recency") <= STATE_LENGTH).groupBy(KEY, "year")
              .agg(F.sort_array(F.collect_list(F.struct("recency", "rfh")), asc=False).alias("latest")))
    return totals.join(latest.withColumn("latest", F.col("latest.rfh")), [KEY, "year"])


def _weight(mean: Column, top: Column) -> Column:
    return F.when(mean.isNull() | (top == 0), F.lit(1.0)).otherwise(mean / top)


def new_year_states(history: DataFrame) -> DataFrame:
    """The forecast state of every district at each New Year that readings precede.

    Years are those in which any district has readings.  A state has the columns of
    ``forecast_state`` and ``year``, the year that follows.
    """
    years = history.agg(F.collect_set("year").alias("_years"))  # a few dozen
    grid = with_scalars(history.select(KEY).distinct(), years).select(
        KEY, F.explode("_years").alias("year")).join(history, [KEY, "year"], "left")
    before = Window.partitionBy(KEY).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    totals = grid.select(
        KEY, "year",
        F.array(*(F.sum(F.col("sums")[m - 1]).over(before) for m in MONTHS)).alias("_sums"),
        F.array(*(F.sum(F.col("counts")[m - 1]).over(before) for m in MONTHS)).alias("_counts"),
        F.flatten(F.collect_list("latest").over(before)).alias("_latest")).filter(F.size("_latest") > 0)
    means = F.transform(F.arrays_zip("_sums", "_counts"), lambda x: F.when(x["_counts"] > 0, x["_sums"] / x["_counts"]))
    top = F.array_max("_means")
    return totals.withColumn("_means", means).select(
        KEY, "year",
        F.slice("_latest", -F.least(F.size("_latest"), F.lit(STATE_LENGTH)), STATE_LENGTH).alias("last_values"),
        F.transform("_means", lambda x: F.coalesce(x, F.lit(0.0))).alias("month_avg"),
        F.transform("_means", lambda x: _weight(x, top)).alias("month_weight"))


def scored_replays(strict: DataFrame, scorers: DataFrame) -> DataFrame:
    """Forecasts for each past year, made from what was known at its New Year, beside
    what came: a row for each district, model and month with readings."""
    history = checkpointed(yearly_history(strict))
    states = checkpointed(new_year_states(history))
    keys = [KEY, "year", "model"]
    jobs = all_district_jobs(states, scorers, also=["year"])
    forecasts = recursive_forecast(jobs, F.make_date("year", F.lit(1), F.lit(1)), F.lit(12), keys=keys)
    month = F.col("step") - 1
    known = history.select(KEY, "year", "sums", "counts").join(states.select(KEY, "year", "month_avg"), [KEY, "year"])
    return forecasts.join(known, [KEY, "year"]).filter(F.col("counts")[month] > 0).select(
        KEY, "model", "step", "date", (F.col("sums")[month] / F.col("counts")[month]).alias("actual"),
        F.col("yhat").alias("predicted"), F.col("month_avg")[month].alias("climatology"))


def replay_quality(pairs: DataFrame) -> DataFrame:
    """Quality of scored replays per model and lead month."""
    return pairs.groupBy("model", "step").agg(
        *quality_metrics(), F.avg(F.abs(F.col("actual") - F.col("climatology"))).alias("climatology_mae"))
