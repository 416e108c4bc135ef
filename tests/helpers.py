"""Builders for small hand-made inputs shaped like the input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.tables import DISTRICTS, OBSERVATIONS, PREDICTIONS, SCORERS

T0 = dt.datetime(2021, 1, 5, 8, 0, 0)


def feed(spark: SparkSession, rows: list[tuple], file_id: int = 1,
         received_at: dt.datetime = T0, tag_row: bool = True) -> DataFrame:
    """Feed lines from (date, code, rfh[, station, version]) tuples; a tag row
    heads the file like a real delivery."""
    out = []
    line = 1
    if tag_row:
        out.append((file_id, line, received_at, "#date", "#adm2+code", "#adm2+name",
                    "#meta+pixels", "#climate+rainfall", "#climate+rainfall+avg",
                    "#meta+version", "#meta+station"))
        line += 1
    for r in rows:
        date, code, rfh = r[0], r[1], r[2]
        station = r[3] if len(r) > 3 else None
        version = r[4] if len(r) > 4 else "final"
        out.append((file_id, line, received_at, date, code, None, "10", rfh, "1.0",
                    version, station))
        line += 1
    return spark.createDataFrame(out, OBSERVATIONS)


def districts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Boundaries from (code, name, geometry) tuples."""
    return spark.createDataFrame(
        [(code, name, "P1", geom, dt.date(2020, 11, 13), 100.0) for code, name, geom in rows],
        DISTRICTS)


def square(x0: float, y0: float, x1: float, y1: float) -> list[list[float]]:
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def ring(*points: tuple[float, float]) -> list[list[float]]:
    return [[float(x), float(y)] for x, y in points]


def predictions(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Scored pairs from (model, code, date, actual, predicted[, run_id])."""
    return spark.createDataFrame(
        [(r[5] if len(r) > 5 else 0, r[0], r[1], r[2], r[3], r[4]) for r in rows], PREDICTIONS)


def scorers(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Scorers from (model, features, weights, intercept)."""
    return spark.createDataFrame([(m, f, w, b, 2.0, 0.5) for m, f, w, b in rows], SCORERS)
