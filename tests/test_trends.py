"""Best ARIMA orders on planted series, and trends against a direct computation."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.arima_orders import best_arima, best_order, forecast_series
from panelcast.operators.trends import seasonal_trends

FIELDS = "district_code string, month date, y double"


def month(t: int) -> dt.date:
    return dt.date(1980 + t // 12, t % 12 + 1, 1)


def planted(ar: list[float], ma: list[float], n: int = 1500, seasonal: bool = False) -> np.ndarray:
    """A made-up series whose differences follow the given terms."""
    rng, w, e = np.random.default_rng(8), [0.0] * 14, [0.0] * 14
    for _ in range(n):
        e.append(rng.normal())
        w.append(e[-1] + sum(a * w[-k] for k, a in enumerate(ar, 1)) + sum(b * e[-k - 1] for k, b in enumerate(ma, 1)))
    step, y = 12 if seasonal else 1, [100.0] * 12
    for value in w[14:]:
        y.append(y[-step] + value)
    return np.array(y)


@pytest.mark.parametrize("ar, ma", [([0.6], [0.5]), ([0.5, -0.4], [])])
def test_planted_orders_are_recovered(ar, ma):
    order, fitted, _, _ = best_order(planted(ar, ma))
    assert order == (1, len(ar), len(ma))
    assert np.allclose(fitted, [*ar, *ma], atol=0.08)


def test_forecast_continues_the_differences():
    y = planted([0.9], [])
    (s, p, _), values = forecast_series(y, 3)
    assert (s, p) == (1, 1)
    last = y[-1] - y[-2]
    assert np.allclose(np.diff([y[-1], *values]) / last, [0.9, 0.81, 0.73], atol=0.05)
    assert forecast_series(planted([], [], seasonal=True), 3)[0][0] == 12


def test_districts_with_gaps_and_short_histories(spark):
    y = planted([0.6], [], 200)
    rows = [("A", month(t), float(v)) for t, v in enumerate(y) if t not in (70, 71)]
    rows += [("short", month(t), 1.0) for t in range(119)] + [("flat", month(t), 2.0) for t in range(140)]
    got = {}
    for r in best_arima(spark.createDataFrame(rows, FIELDS)).collect():
        got.setdefault(r.district_code, []).append(r)
    assert set(got) == {"A", "flat"} and all(len(v) == 12 for v in got.values())
    assert [r.date for r in sorted(got["A"], key=lambda r: r.h)] == [month(len(y) + k) for k in range(12)]
    assert {(r.s, r.p, r.q, r.yhat) for r in got["flat"]} == {(1, 0, 0, 2.0)}


def expected_trend(values: dict[dt.date, float]) -> tuple | None:
    slopes, s, variance = [], 0, 0.0
    for m in range(1, 13):
        years = {d.year: v for d, v in values.items() if d.month == m}
        variance += len(years) * (len(years) - 1) * (2 * len(years) + 5) / 18
        for i in years:
            for j in (j for j in years if j > i):
                d = years[j] - years[i]
                d = 0 if abs(d) <= 1e-9 else d
                slopes.append(d / (j - i))
                s += (d > 0) - (d < 0)
    return (len(slopes), s, statistics.median(slopes), (s - (s > 0) + (s < 0)) / math.sqrt(variance)) if slopes else None


def test_trends_equal_direct_computation(spark):
    rng, series = random.Random(6), {}
    for code, slope in (("up", 0.2), ("down", -0.3), ("none", 0.0)):
        series[code] = {month(t): 10 * (t % 12) + slope * t / 12 + rng.choice([0, 1, 2, 1 + 1e-12])
                        for t in range(180) if rng.random() < 0.8}
    series["once"] = {month(t): 1.0 for t in range(7)}
    series["same"] = {month(t): 1.0 for t in range(30)}
    rows = [(code, d, float(v)) for code, values in series.items() for d, v in values.items()]
    got = {r[0]: tuple(r)[1:] for r in seasonal_trends(spark.createDataFrame(rows, FIELDS)).collect()}
    want = {code: t for code, values in series.items() if (t := expected_trend(values))}
    assert set(got) == set(want) == {"up", "down", "none", "same"}
    for code in want:
        assert got[code] == pytest.approx(want[code], abs=1e-12)
    assert got["up"][3] > 2 and got["down"][3] < -2


def test_pairs_of_years_are_not_made_rows(spark):
    """Their number grows with the square of the years."""
    trends = seasonal_trends(spark.createDataFrame([("A", month(t), 1.0) for t in range(30)], FIELDS))
    assert "Generate" not in trends._jdf.queryExecution().executedPlan().toString()


def test_districts_are_fitted_in_several_tasks(spark):
    rows = [(f"D{k}", month(t), float(t % 12)) for k in range(40) for t in range(121)]
    fitted = best_arima(spark.createDataFrame(rows, FIELDS))
    tasks = fitted.groupBy(F.spark_partition_id()).agg(F.count_distinct("district_code").alias("n")).collect()
    assert len(tasks) > 1 and sum(t.n for t in tasks) == 40
