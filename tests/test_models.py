"""Trained models recover planted signals; saved trees forecast step by step."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelcast.operators import autoregression as AR
from panelcast.operators import features as FT


def _planted_rows(spark, n=600):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        month = i % 12 + 1
        lag1 = float(rng.uniform(0, 100))
        feats = {f: 0.0 for f in FT.FORECAST_FEATURES}
        feats.update({"month": float(month), "rfh_lag1": lag1,
                      "is_monsoon": float(month in (6, 7, 8, 9))})
        rfh = 0.5 * lag1 + 40.0 * feats["is_monsoon"] + float(rng.normal(0, 1))
        rows.append(("A", i + 1, *[feats[f] for f in FT.FORECAST_FEATURES], rfh))
    schema = "district_code string, position long, " + ", ".join(
        f"{f} double" for f in FT.FORECAST_FEATURES) + ", rfh double"
    return spark.createDataFrame(rows, schema)


def test_arima_recovers_planted_coefficient(spark):
    rng = np.random.default_rng(3)
    rows = []
    for code, phi in [("A", 0.6), ("B", -0.4)]:
        y, d = 100.0, 0.0
        for i in range(400):
            d = phi * d + float(rng.normal(0, 1))
            y += d
            rows.append((code, dt.date(1990 + i // 12, i % 12 + 1, 1), y))
    series = spark.createDataFrame(rows, "district_code string, month date, y double")
    fits = {r["district_code"]: r["phi"] for r in AR.arima_110(series).filter("h = 1").collect()}
    assert abs(fits["A"] - 0.6) < 0.1 and abs(fits["B"] + 0.4) < 0.1
    path = AR.arima_110(series).filter(F.col("district_code") == "A").orderBy("h").collect()
    assert len(path) == 12 and path[0]["date"] == dt.date(2023, 5, 1)
    short = spark.createDataFrame([("C", dt.date(2000, 1, 1), 1.0), ("C", dt.date(2000, 2, 1), 2.0)],
                                  "district_code string, month date, y double")
    assert AR.arima_110(short).count() == 0


def test_sarima_recovers_seasonal_pattern(spark):
    rows = []
    for i in range(120):
        rows.append(("A", dt.date(2000 + i // 12, i % 12 + 1, 1),
                     50.0 + 30.0 * math.sin(2 * math.pi * (i % 12) / 12) + 0.01 * (i % 5)))
    series = spark.createDataFrame(rows, "district_code string, month date, y double")
    gap = series.filter(F.col("month") != dt.date(2005, 3, 1))
    filled = AR.gap_free_monthly(gap)
    assert filled.count() == 120 and filled.filter("filled").count() == 1
    out = AR.sarima_forecast(filled).orderBy("h").collect()
    assert len(out) == 12
    for r in out:
        m = (r["date"].month - 1)
        assert abs(r["yhat"] - (50.0 + 30.0 * math.sin(2 * math.pi * m / 12))) < 1.0


def test_sarima_recovers_planted_coefficients(spark):
    rng, rows = random.Random(3), []
    planted = {"A": (0.6, 0.6), "B": (-0.4, 0.3)}
    for code, (ar, sar) in planted.items():
        z, y = [0.0] * 13, [50.0] * 12
        for t in range(1200):
            z.append(ar * z[-1] + sar * z[-12] - ar * sar * z[-13] + rng.gauss(0, 1))
            y.append(y[-12] + z[-1])
            rows.append((code, dt.date(1900 + t // 12, t % 12 + 1, 1), y[-1]))
    rows += [("flat", dt.date(2000 + t // 12, t % 12 + 1, 1), 5.0) for t in range(60)]
    rows += [("short", dt.date(2000 + t // 12, t % 12 + 1, 1), t * t / 7) for t in range(26)]
    series = spark.createDataFrame(rows, "district_code string, month date, y double")
    fits = {r["district_code"]: (r["ar"], r["sar"]) for r in AR.sarima_forecast(series).filter("h = 1").collect()}
    assert set(fits) == set(planted)
    for code, found in fits.items():
        assert all(abs(a - b) < 0.05 for a, b in zip(found, planted[code]))
