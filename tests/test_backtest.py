"""Replayed forecasts equal forecasts made from the earlier readings alone, and noisy
runs spread around the plain forecast."""

from __future__ import annotations

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelcast.operators import features as FT
from panelcast.operators import forecast as FC
from panelcast.operators import readings as R
from panelcast.operators import summaries as S
from panelcast.operators.backtest import replay_quality, scored_replays
from panelcast.operators.noisy_runs import uniforms
from tests.helpers import feed, scorers

MODELS = [("m1", ["rfh_lag1", "rfh_roll3", "sin_month", "time_idx"], [0.5, 0.3, 2.0, 0.01], 1.0),
          ("m2", ["rfh_roll6", "rfh_diff", "elevation"], [0.9, -0.2, 5.0], 0.0)]


def readings(spark, change_from: int | None = None):
    """Made-up readings of three districts with gaps; one starts late, and values of
    ``change_from`` and later differ."""
    rng, rows = random.Random(5), []
    for code, first in (("A", 2001), ("B", 2001), ("C", 2003)):
        for year in range(first, 2006):
            for month in range(1, 13):
                value = rng.uniform(0, 90)
                if rng.random() < 0.3 or (code, year) == ("B", 2003):
                    continue
                late = change_from is not None and year >= change_from
                rows.append((f"{year}-{month:02d}-{1 + 10 * (month % 3):02d}", code, str(value + 50 * late)))
    rows += [("2004-05-01", "A", "7"), ("2004-05-01", "A", "9", "gauge"), ("2002-01-01", None, "5")]
    return R.clean_strict(R.current_readings(feed(spark, rows)))


def state(strict):
    return FT.forecast_state(FT.latest_observations(strict), S.month_weights(S.district_climatology(strict)))


def test_replays_equal_forecasts_from_earlier_readings(spark):
    strict, models = readings(spark), scorers(spark, MODELS)
    got = {(r.district_code, r.model, r.date): r for r in scored_replays(strict, models).collect()}
    actual = {(r[0], r[1]): r[2] for r in strict.groupBy(
        "district_code", F.trunc("date", "month")).agg(F.avg("rfh")).collect()}
    want = {}
    for year in range(2001, 2006):
        known = state(strict.filter(F.year("date") < year))
        means = {r.district_code: r.month_avg for r in known.collect()}
        for r in FC.forecast_all_districts(known, models, f"{year}-01-01", f"{year}-12-01").collect():
            if (r.district_code, r.date) in actual:
                want[r.district_code, r.model, r.date] = (
                    r.step, actual[r.district_code, r.date], r.yhat, means[r.district_code][r.step - 1])
    assert set(got) == set(want) and len(want) > 100
    for key, values in want.items():
        r = got[key]
        assert (r.step, r.actual, r.predicted, r.climatology) == pytest.approx(values, rel=1e-9, abs=1e-9)


def test_later_readings_change_no_replay(spark):
    models = scorers(spark, MODELS[:1])
    before, after = ({(r.district_code, r.date): r.predicted for r in scored_replays(rows, models).collect()}
                     for rows in (readings(spark), readings(spark, change_from=2004)))
    same = {k for k in before if before[k] == after[k]}
    assert same >= {k for k in before if k[1] < dt.date(2005, 1, 1)} and same != set(before)


def test_replay_quality_by_lead_month(spark):
    pairs = spark.createDataFrame(
        [("A", "m", 1, 10.0, 12.0, 9.0), ("A", "m", 1, 20.0, 16.0, 23.0), ("A", "m", 2, 0.0, 1.0, 0.0)],
        "district_code string, model string, step int, actual double, predicted double, climatology double")
    first, second = sorted(replay_quality(pairs).collect(), key=lambda r: r.step)
    assert (first.n, first.mae, first.climatology_mae, first.accuracy) == (2, 3.0, 2.0, 80.0)
    assert (second.n, second.mae, second.r2) == (1, 1.0, None)


def test_plain_forecasts_are_noisy_ones_without_noise(spark):
    """Plain ones are computed many rows at a time."""
    models = scorers(spark, MODELS).withColumns({"noise_sd": F.lit(0.0), "var_amp": F.lit(0.0)})
    lacking = models.filter("model = 'm1'").withColumns({"model": F.lit("m3"), "intercept": F.lit(None).cast("double")})
    jobs = FC.all_district_jobs(state(readings(spark)), models.union(lacking)).withColumn("noise_key", F.lit(1))
    start, months = F.to_date(F.lit("2025-11-15")), F.when(F.col("district_code") == "A", 40).otherwise(3)
    plain = FC.recursive_forecast(jobs, start, months)
    assert "MapInArrow" in plain._jdf.queryExecution().executedPlan().toString()
    got, want = ({tuple(r[:4]): r.yhat for r in rows.collect()} for rows in (
        plain, FC.recursive_forecast(jobs, start, months, noise=True)))
    assert set(got) == set(want) and len(got) == 3 * (40 + 3 + 3)
    for key, value in want.items():
        assert (value is None) == (key[1] == "m3") and got[key] == (value and pytest.approx(value, rel=1e-12))


def test_bands_are_ranks_of_noisy_runs(spark):
    known = state(readings(spark))
    noisy = scorers(spark, MODELS[:1])
    quiet = scorers(spark, MODELS[1:]).withColumns({"noise_sd": F.lit(0.0), "var_amp": F.lit(0.0)})
    bands = {(r.district_code, r.model, r.date): r for r in FC.forecast_bands(
        known, noisy.union(quiet), "2025-01-01", "2026-02-01").collect()}
    plain = FC.forecast_all_districts(known, quiet, "2025-01-01", "2026-02-01").collect()
    assert len(bands) == 3 * 2 * 14 and len(plain) == 3 * 14
    for r in plain:
        band = bands[r.district_code, r.model, r.date]
        assert band.step == r.step and band.p10 == band.p50 == band.p90 == pytest.approx(r.yhat, rel=1e-12)
    jobs = FC.all_district_jobs(known, noisy).withColumn("noise_key", F.explode(F.sequence(F.lit(1), F.lit(100))))
    runs = FC.recursive_forecast(jobs, F.to_date(F.lit("2025-01-01")), F.lit(14), noise=True)
    ranked = runs.groupBy("district_code", "model", "date").agg(F.array_sort(F.collect_list("yhat")).alias("y"))
    for r in ranked.collect():
        band = bands[r.district_code, r.model, r.date]
        assert len(r.y) == 100 and r.y[0] < r.y[-1]
        assert (band.p10, band.p50, band.p90) == pytest.approx((r.y[9], r.y[49], r.y[89]), rel=1e-12)


@pytest.mark.parametrize("name", ["D1|m1", "Кума|m1", "D" * 60 + "|m1"])
def test_noise_of_many_runs_is_that_of_single_ones(name):
    found = uniforms(name, 100, 12)
    for run, month, draw in [(1, 1, 0), (9, 12, 2), (10, 9, 1), (100, 10, 0)]:
        text = f"{run}|{name}|{month}|{draw}".encode()
        assert found[run - 1, month - 1, draw] == (int(hashlib.md5(text).hexdigest()[:8], 16) + 0.5) / 2**32
