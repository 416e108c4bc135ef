"""Jobs that build feature tables, splits and the holdout file."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as FT
from panelcast.operators import summaries as S
from panelcast.plans.readings import strict
from panelcast.session import checkpointed, new_output_dir
from panelcast.sources import feature_csv
from panelcast.sources import tables


def stored_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict readings stored once for jobs that pass over them several times."""
    return checkpointed(strict(spark, tables_dir))


def inclusive_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploratory feature table of every district."""
    return FT.inclusive_feature_table(stored_strict(spark, tables_dir))


def causal_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features from past values only, for training and evaluation."""
    return FT.causal_feature_table(strict(spark, tables_dir))


def best_covered_district(spark: SparkSession, tables_dir: str,
                          min_rows: int = 100) -> DataFrame:
    """The district with the most feature rows, if it has enough."""
    return FT.best_covered_district(strict(spark, tables_dir), min_rows)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every district's feature rows numbered in time, the latest fifth flagged as test."""
    feats = FT.inclusive_feature_table(stored_strict(spark, tables_dir), keep_position=True)
    return FT.chronological_split(feats, first_position=FT.FIRST_INCLUSIVE_POSITION).select(
        "district_code", "time_idx", "position", "is_test")


def holdout_features(spark: SparkSession, tables_dir: str, min_rows: int = 100,
                     output_dir: str | None = None) -> DataFrame:
    """The best-covered district's latest fifth, written as a headed CSV.

    When no district has ``min_rows`` feature rows the job reports it and
    writes nothing.
    """
    readings = stored_strict(spark, tables_dir)
    chosen = FT.best_covered_district(readings, min_rows).first()
    if chosen is None:
        warnings.warn(f"no district has {min_rows} feature rows; no holdout written",
                      stacklevel=2)
        return FT.inclusive_feature_table(readings.limit(0))
    rows = FT.holdout_rows(readings, chosen["district_code"]).select(*FT.INCLUSIVE_COLUMNS)
    if output_dir is not False:
        out = output_dir or new_output_dir(spark, "holdout")
        feature_csv.write_feature_csv(rows, out)
    return rows


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each district's six most recent strict readings."""
    return FT.latest_observations(strict(spark, tables_dir))


def state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast state of every district, stored once (one row per district)."""
    s = stored_strict(spark, tables_dir)
    return checkpointed(FT.forecast_state(FT.latest_observations(s),
                                          S.month_weights(S.district_climatology(s))))


def forecast_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast state row per district."""
    return state(spark, tables_dir)


def align_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorer features against the inclusive table's columns."""
    return FT.align_model_features(tables.scorers(spark, tables_dir),
                                   FT.INCLUSIVE_COLUMNS)


def load_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a holdout CSV written by :func:`holdout_features` (or by hand)."""
    return feature_csv.read_feature_csv(spark, path)
