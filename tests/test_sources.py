"""Round trips of every file the jobs write and read."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from panelcast.plans.readings import ingest_observations
from panelcast.sources import feature_csv
from panelcast.sources.stored import append_new_lines, read_stored, replace_partitions


def test_feature_csv_round_trip_and_label_check(spark, scratch):
    rows = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), None, 2020, 1, 1, 0, 1.5, 2.5, 1, 0, 0, 3.25, 7)],
        "district_code string, date date, station_id string, year int, month int, quarter int, "
        "is_monsoon int, rfh_lag1 double, rfh_lag2 double, season_monsoon int, "
        "season_post_monsoon int, season_summer int, rfh double, time_idx bigint")
    spelled = rows.withColumn("season_monsoon", F.lit("True")).withColumn(
        "season_summer", F.lit("False"))
    feature_csv.write_feature_csv(spelled, f"{scratch}/f")
    back = feature_csv.read_feature_csv(spark, f"{scratch}/f").first()
    assert (back["season_monsoon"], back["season_summer"], back["season_winter"]) == (1, 0, 0)
    assert back["rfh"] == 3.25 and back["date"] == dt.date(2020, 1, 1)
    assert "rfh" not in feature_csv.predictors(feature_csv.read_feature_csv(spark, f"{scratch}/f"))
    rows.drop("rfh").write.option("header", True).csv(f"{scratch}/nolabel")
    with pytest.raises(feature_csv.MissingLabelError):
        feature_csv.read_feature_csv(spark, f"{scratch}/nolabel")


def test_series_csv_drops_incomplete_lines(spark, scratch):
    series = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0 / 3), (dt.date(2020, 2, 1), 2.0)],
                                   "ds date, y double")
    feature_csv.write_series_csv(series, f"{scratch}/s")
    extra = spark.createDataFrame([("2020-13-01", "1"), ("2020-03-01", ""), ("x", "2")],
                                  "ds string, y string")
    extra.write.mode("append").option("header", True).csv(f"{scratch}/s")
    back = sorted(tuple(r) for r in feature_csv.read_series_csv(spark, f"{scratch}/s").collect())
    assert back == sorted(tuple(r) for r in series.collect())


def test_appending_lines_again_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "file_id long, line_no int")
    append_new_lines(rows, f"{scratch}/t")
    append_new_lines(rows, f"{scratch}/t")
    assert read_stored(spark, f"{scratch}/t", rows.schema).count() == 3


def test_appending_lines_completes_a_stopped_load(spark, scratch):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "file_id long, line_no int")
    assert read_stored(spark, f"{scratch}/t", rows.schema).count() == 0
    rows.limit(1).write.parquet(f"{scratch}/t")  # half of a load that was stopped
    os.makedirs(f"{scratch}/t/_temporary")
    os.remove(f"{scratch}/t/_SUCCESS")
    append_new_lines(rows, f"{scratch}/t")
    assert read_stored(spark, f"{scratch}/t", rows.schema).count() == 3


def test_other_partitions_stay(spark, scratch):
    rows = spark.createDataFrame([(1, 2020), (2, 2021), (3, None)], "x int, year int")
    replace_partitions(rows, f"{scratch}/v", "year")
    replace_partitions(rows.filter("x != 1").withColumn("x", F.col("x") * 10), f"{scratch}/v", "year")
    got = read_stored(spark, f"{scratch}/v", rows.schema).collect()
    assert {tuple(r) for r in got} == {(1, 2020), (20, 2021), (30, None)}


FEED_TEXTS = ['comma, "quote" and \\backslash\\', " edge spaces ", "Zażółć 'x'", 'two\nlines', None, '"']


def write_csv(path: str, names: list[str], rows: list[dict]) -> None:
    import csv
    with open(path, "w", newline="", encoding="utf-8") as fh:
        out = csv.DictWriter(fh, names, extrasaction="ignore")
        out.writeheader()
        out.writerows(rows)


def test_feed_columns_are_found_by_name(spark, scratch):
    """Made-up deliveries whose columns stand in any order; one is delivered twice, and
    one has no district names."""
    os.makedirs(f"{scratch}/feed")
    districts = spark.createDataFrame([("A", "Alpha"), ("B", None)], "district_code string, district_name string")
    names = ["file_id", "line_no", "received_at", "date", "adm2_pcode", "adm2_en", "rfh", "version"]

    def delivery(file_id: int) -> list[dict]:
        when = "2021-01-05 08:00:00.123456"
        tag = {"file_id": file_id, "line_no": 1, "received_at": when, "date": "#date", "rfh": "#rfh"}
        return [tag] + [{"file_id": file_id, "line_no": k + 2, "received_at": when, "date": "2020-01-01",
                         "adm2_pcode": "ABC"[k % 3], "adm2_en": text, "rfh": f"{k}.5", "version": text}
                        for k, text in enumerate(FEED_TEXTS)]

    write_csv(f"{scratch}/feed/1.csv", names, delivery(1))
    write_csv(f"{scratch}/feed/1-again.csv", names[::-1], delivery(1))
    write_csv(f"{scratch}/feed/2.csv", ["unknown", *names[3:5], *names[6:], *names[:3]], delivery(2))
    from panelcast.plans.readings import ingest_feed
    got = {(r.file_id, r.line_no): r for r in ingest_feed(spark, f"{scratch}/feed", districts, f"{scratch}/out"
                                                          ).collect()}
    assert sorted(got) == [(f, k + 2) for f in (1, 2) for k in range(len(FEED_TEXTS))]
    for k, text in enumerate(FEED_TEXTS):
        own, other = got[1, k + 2], got[2, k + 2]
        assert own.version == own.district_name == other.version == text
        assert other.district_name == {"A": "Alpha"}.get("ABC"[k % 3])
        assert own.rfh == other.rfh == k + 0.5 and own.received_at.microsecond == 123456
    write_csv(f"{scratch}/feed/3.csv", names[:6], delivery(3))
    with pytest.raises(Exception, match="3.csv has no column rfh"):
        ingest_feed(spark, f"{scratch}/feed", districts, f"{scratch}/out")


def test_each_year_of_new_lines_is_one_file(spark, scratch):
    lines = spark.range(400).select(F.col("id").alias("file_id"), F.lit(1).alias("line_no"),
                                    (F.col("id") % 5).cast("int").alias("year")).repartition(8)
    append_new_lines(lines, f"{scratch}/typed", partition_by=["year"])
    append_new_lines(lines, f"{scratch}/typed", partition_by=["year"])
    stored = spark.read.parquet(f"{scratch}/typed")
    assert stored.count() == 400
    assert stored.select("year", F.input_file_name()).distinct().count() == 5
