"""Rainfall trends per district, undisturbed by seasons and outliers.

Each calendar month is compared with the same month of every later year: the signs
give a rank test (seasonal Kendall), the median of all slopes the rate of change.
A district has one value per month, however many readings; its pairs grow with the
square of the years only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.autoregression import histories
from panelcast.session import ship_package

KEY = "district_code"
#: Smaller differences are rounding.
SAME = 1e-9


def trend(months: np.ndarray, y: np.ndarray) -> tuple[int, int, float, float] | None:
    """``pairs``, ``s``, ``slope`` and ``z`` of one district's values, in order of their
    months, which are counted from year 0 on."""
    slopes, variance = [], 0.0
    for m in range(12):
        years, values = months[months % 12 == m] // 12, y[months % 12 == m]
        n = len(years)
        a, b = np.triu_indices(n, 1)
        change = values[b] - values[a]
        slopes.append(np.where(np.abs(change) > SAME, change, 0.0) / (years[b] - years[a]))
        variance += n * (n - 1) * (2 * n + 5) / 18
    found = np.concatenate(slopes)
    if not len(found):
        return None
    s = int(np.sign(found).sum())
    return len(found), s, float(np.median(found)), (s - np.sign(s)) / variance ** 0.5


def seasonal_trends(series: DataFrame) -> DataFrame:
    """Trend of each district's monthly means (district_code, month, y).

    ``pairs`` is the number of compared years over all calendar months, ``s`` the
    rises less the falls, ``slope`` the median change a year, and ``z`` how many
    standard deviations ``s`` lies from no trend (without a correction for ties).
    Years without readings are skipped; a district without two years of one month has
    no row.  Pairs are never made rows: only the monthly means are shuffled.
    """
    ship_package(series.sparkSession)

    def trends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = ((code, trend(months, y)) for code, months, y in zip(part[KEY], part["months"], part["y"]))
            yield pd.DataFrame([(code, *t) for code, t in found if t], columns=[KEY, "pairs", "s", "slope", "z"])

    numbered = histories(series).select(KEY, "y", F.transform(
        "months", lambda d: F.year(d) * 12 + F.month(d) - 1).alias("months"))
    return numbered.mapInPandas(trends, f"{KEY} string, pairs long, s long, slope double, z double")
