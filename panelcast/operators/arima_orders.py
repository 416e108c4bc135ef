"""The ARIMA or seasonal ARIMA order that fits each district's past best.

A district's monthly series is short, so each district is one row, fitted with
NumPy: least squares in two stages, since the shocks that moving-average terms build
on aren't observed.  A long autoregression estimates them first; each order is then
a plain regression on earlier values and shocks, judged by the Bayesian information
criterion.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.autoregression import KEY, gap_free_monthly, histories
from panelcast.session import checkpointed, ship_package

SEASON = 12
#: Lags of the autoregression that estimates the shocks.
LONG_LAGS = 24
#: Months at the start that no order is judged on, so that all have the same ones.
WARM_UP = 48
MIN_MONTHS = 120
MAX_ORDER = 2
LEAST_ERROR = 1e-9


def _lags(order: int, differenced_over: int) -> list[int]:
    """Lags of a term of the given order; seasonal models also look back a year."""
    return [*range(1, order + 1), *([SEASON] if differenced_over == SEASON else [])]


def _shocks(w: np.ndarray) -> np.ndarray:
    """Residuals of ``w`` on its last values; NaN where these are incomplete."""
    past = np.column_stack([np.roll(w, k) for k in range(1, LONG_LAGS + 1)])
    known = np.arange(len(w)) >= np.flatnonzero(~np.isnan(w))[0] + LONG_LAGS
    out = np.full(len(w), np.nan)
    out[known] = w[known] - past[known] @ np.linalg.lstsq(past[known], w[known])[0]
    return out


def best_order(y: np.ndarray) -> tuple[tuple[int, int, int], np.ndarray, np.ndarray, np.ndarray]:
    """The best (s, p, q) for a series, its coefficients, and the differences and
    shocks that they apply to.  ``s`` is the distance of the differences in months."""
    found, months = [], slice(WARM_UP, len(y))
    for s in (1, SEASON):
        w = np.concatenate([np.full(s, np.nan), y[s:] - y[:-s]])
        e = _shocks(w)
        for p, q in product(range(MAX_ORDER + 1), repeat=2):
            terms = [np.roll(w, k)[months] for k in _lags(p, s)] + [np.roll(e, k)[months] for k in _lags(q, s)]
            n = len(y) - WARM_UP
            x = np.array(terms, float).reshape(len(terms), n).T
            fitted = np.linalg.lstsq(x, w[months])[0] if terms else np.zeros(0)
            error = max(float(((w[months] - x @ fitted) ** 2).sum()), LEAST_ERROR)
            found.append((n * np.log(error / n) + len(terms) * np.log(n), (s, p, q), fitted, w, e))
    return min(found, key=lambda f: f[:2])[1:]


def forecast_series(y: np.ndarray, horizon: int) -> tuple[tuple[int, int, int], np.ndarray]:
    """The best order of a series and its next ``horizon`` values, shocks being 0."""
    (s, p, q), fitted, w, e = best_order(y)
    y, w, e = (np.concatenate([x, np.zeros(horizon)]) for x in (y, w, e))
    for t in range(len(y) - horizon, len(y)):
        w[t] = fitted @ np.array([w[t - k] for k in _lags(p, s)] + [e[t - k] for k in _lags(q, s)])
        y[t] = w[t] + y[t - s]
    return (s, p, q), y[-horizon:]


def best_arima(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast every district with the order that fits it best.

    ``series`` has a row for each district and month with readings.  Missing months
    take the mean of that calendar month, 0 if there is none; districts with fewer
    than ``MIN_MONTHS`` months have no forecast.  Returns district_code, h, date, the
    order (s, p, q) and yhat.
    """
    ship_package(series.sparkSession)
    series = checkpointed(series)  # a row for each district and month, used several times
    enough = series.groupBy(KEY).count().filter(F.col("count") >= MIN_MONTHS).select(KEY)
    filled = gap_free_monthly(series.join(enough, KEY, "left_semi")).withColumn(
        "y", F.coalesce("y", F.lit(0.0)))

    def fit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for code, months, y in zip(part[KEY], part["months"], part["y"]):
                (s, p, q), values = forecast_series(y, horizon)
                yield pd.DataFrame({KEY: code, "h": np.arange(1, horizon + 1), "last": months[-1],
                                    "s": s, "p": p, "q": q, "yhat": values})

    found = histories(filled).mapInPandas(
        fit, f"{KEY} string, h int, last date, s int, p int, q int, yhat double")
    return found.select(KEY, "h", F.add_months("last", F.col("h")).alias("date"), "s", "p", "q", "yhat")
