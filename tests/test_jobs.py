"""Jobs that store results: re-running them adds or changes nothing."""

from __future__ import annotations

import json
import os

import pytest
from panelcast.plans import readings as rd


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_rerun_adds_no_rows(spark, sf001, scratch):
    first = rd.ingest_observations(spark, sf001, output_dir=scratch)
    n = first.count()
    again = rd.ingest_observations(spark, sf001, output_dir=scratch)
    assert again.count() == n
    years = [d for d in os.listdir(f"{scratch}/typed") if d.startswith("year=")]
    assert "year=__HIVE_DEFAULT_PARTITION__" in years and len(years) > 10
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.filter("date_ok and rfh_ok").count() == 0


def test_current_table_remerge_changes_nothing(spark, sf001, scratch):
    once = _rows(rd.current_readings(spark, sf001, table_dir=scratch))
    twice = _rows(rd.current_readings(spark, sf001, table_dir=scratch))
    assert once == twice
    assert any(d.startswith("reading_year=2") for d in os.listdir(scratch))
