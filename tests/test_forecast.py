"""Recursive forecasts, requests and their wide/long shapes."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from panelcast.operators import features as FT
from panelcast.operators import forecast as FC
from panelcast.operators import readings as R
from tests.helpers import districts, feed, scorers, square

MONTHS12 = [0.0] * 12


def _state(spark, rows):
    return spark.createDataFrame(
        rows, "district_code string, last_values array<double>, month_avg array<double>, "
              "month_weight array<double>")


def test_blend_and_unseen_month(spark):
    avg = [50.0] + [0.0] * 11
    weight = [0.25] + [1.0] * 11
    st = _state(spark, [("A", [1.0], avg, weight)])
    sc = scorers(spark, [("flat", [], [], 100.0)])
    out = {r["step"]: r["yhat"] for r in
           FC.forecast_all_districts(st, sc, "2025-01-01", "2025-02-01").collect()}
    assert math.isclose(out[1], 34.375) and math.isclose(out[2], 30.0)


def test_state_features_feed_back(spark):
    # A scorer that returns its lag-1 input, with no climatology, gives
    # yhat = 0.3 * previous value each month.
    st = _state(spark, [("A", [10.0], MONTHS12, [1.0] * 12)])
    sc = scorers(spark, [("lag", ["RFH_LAG1", "elevation"], [1.0, 5.0], 0.0)])
    out = [r["yhat"] for r in FC.forecast_all_districts(st, sc, "2025-01-01", "2025-03-01")
           .orderBy("step").collect()]
    assert [round(v, 9) for v in out] == [3.0, 0.9, 0.27]
    # roll6 falls back to roll3 and then lag1 while the state is short.
    sc6 = scorers(spark, [("r6", ["rfh_roll6"], [1.0], 0.0)])
    st6 = _state(spark, [("A", [10.0, 20.0, 30.0], MONTHS12, [1.0] * 12)])
    first = FC.forecast_all_districts(st6, sc6, "2025-01-01", "2025-01-01").first()["yhat"]
    assert math.isclose(first, 0.3 * 20.0)


def test_noise_is_repeatable_and_keyed(spark):
    st = _state(spark, [("A", [10.0, 12.0], [5.0] * 12, [1.0] * 12)])
    sc = scorers(spark, [("m", ["rfh_lag1"], [0.5], 1.0)])
    jobs = FC.all_district_jobs(st, sc)
    start, n = F.to_date(F.lit("2025-01-01")), F.lit(24)

    def run(key):
        return [r["yhat"] for r in FC.recursive_forecast(
            jobs.withColumn("noise_key", F.lit(key).cast("long")), start, n, noise=True)
            .orderBy("step").collect()]

    assert run(7) == run(7)
    assert run(7) != run(8)
    plain = [r["yhat"] for r in FC.recursive_forecast(jobs, start, n).orderBy("step").collect()]
    assert plain != run(7)


def test_requests_resolve_and_answer(spark):
    d = districts(spark, [("A", "Moka", [[square(0, 0, 1, 1)]]),
                          ("B", "Twin", [[square(1, 0, 2, 1)]]),
                          ("C", "twin ", [[square(2, 0, 3, 1)]]),
                          ("D", "Empty", [[square(3, 0, 4, 1)]])])
    st = _state(spark, [(c, [1.0, 2.0], [1.0] * 12, [1.0] * 12) for c in "ABC"])
    sc = scorers(spark, [("m1", ["rfh_lag1"], [1.0], 0.0), ("m2", ["month"], [1.0], 0.0)])
    # Made-up requests covering each status.
    reqs = spark.createDataFrame([
        (1, " MOKA", ["m2", "zz", "m1", "m2"], None, "2025-03", 9, dt.datetime(2025, 1, 1)),
        (1, " MOKA", ["m2", "zz", "m1", "m2"], None, "2025-03", 9, dt.datetime(2025, 1, 1)),
        (2, "Twin", ["m1"], "2025-02", "2025-01", 9, dt.datetime(2025, 1, 1)),
        (3, "Nowhere", ["m1"], None, "2025-12", 9, dt.datetime(2025, 1, 1)),
        (4, "Empty", ["m1"], None, "2025-12", 9, dt.datetime(2025, 1, 1)),
        (5, "Moka", None, None, "2025-12", 9, dt.datetime(2025, 1, 1)),
        (6, None, ["m1"], None, "2025-12", 9, dt.datetime(2025, 1, 1))],
        "request_id long, district_name string, models array<string>, start_month string, "
        "end_month string, noise_key long, requested_at timestamp_ntz")
    res = {(r["request_id"], r["district_code"]): r for r in
           FC.resolve_requests(reqs, d, sc, st).collect()}
    assert res[(1, "A")]["known_models"] == ["m2", "m1"]
    assert res[(1, "A")]["unknown_models"] == ["zz"]
    assert (res[(1, "A")]["months"], res[(1, "A")]["status"]) == (3, "ok")
    assert {k[1] for k in res if k[0] == 2} == {"B", "C"}
    assert res[(2, "B")]["status"] == "empty_horizon"
    assert res[(3, None)]["status"] == "no_district"
    assert res[(4, "D")]["status"] == "no_history"
    assert res[(5, "A")]["status"] == "no_models"
    assert res[(6, None)]["status"] == "no_district"
    answers = FC.answer_requests(FC.resolve_requests(reqs, d, sc, st), st, sc)
    assert answers.count() == 2 * 3
    wide = FC.forecast_wide(answers, ["m1", "m2"])
    assert wide.count() == 3
    back = FC.forecast_long(wide, ["m1", "m2"])

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    assert rows(back) == rows(answers.select("request_id", "district_code", "date",
                                             "model", "yhat"))


def test_unreadable_start_has_no_horizon(spark):
    d = districts(spark, [("A", "Moka", [[square(0, 0, 1, 1)]])])
    st = _state(spark, [("A", [1.0], [1.0] * 12, [1.0] * 12)])
    sc = scorers(spark, [("m1", ["rfh_lag1"], [1.0], 0.0)])
    # Made-up requests: one with a start month that is not YYYY-MM.
    reqs = spark.createDataFrame(
        [(1, "Moka", ["m1"], "2025/03", "2025-12", 1, dt.datetime(2025, 1, 1)),
         (2, "Moka", ["m1"], None, "2025-02", 1, dt.datetime(2025, 1, 1))],
        "request_id long, district_name string, models array<string>, start_month string, "
        "end_month string, noise_key long, requested_at timestamp_ntz")
    got = {r["request_id"]: (r["start"], r["months"], r["status"])
           for r in FC.resolve_requests(reqs, d, sc, st).collect()}
    assert got[1] == (None, 0, "empty_horizon")
    assert got[2] == (dt.date(2025, 1, 1), 2, "ok")


def test_district_forecast_is_independent_of_others(spark):
    st = _state(spark, [("A", [5.0, 7.0, 9.0], [3.0] * 12, [0.5] * 12),
                        ("B", [100.0], [50.0] * 12, [1.0] * 12)])
    sc = scorers(spark, [("m", ["rfh_lag1", "rfh_roll6", "month"], [0.4, 0.3, 0.1], 1.0)])

    def rows(df):
        return sorted(tuple(r) for r in df.filter("district_code = 'A'").collect())

    together = FC.forecast_all_districts(st, sc)
    alone = FC.forecast_all_districts(st.filter("district_code = 'A'"), sc)
    assert rows(together) == rows(alone) and len(rows(alone)) == 132


def _readings_shuffled(df):
    """How often the finished plan of ``df`` shuffles the readings by district and year."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("\n+- == Initial Plan")[0]
    return sum("REPARTITION_BY_COL" in line and "ReusedExchange" not in line for line in plan.splitlines())


def test_scoring_held_out_rows_shuffles_readings_once(spark):
    rows = [(f"{2000 + t // 12}-{t % 12 + 1:02d}-01", code, str(t)) for code in "AB" for t in range(60)]
    causal = FT.causal_feature_table(R.clean_strict(R.current_readings(feed(spark, rows))), keep_counts=True)
    some = scorers(spark, [("one", ["rfh_lag1"], [1.0], 1.0), ("none", [], [], 7.0)])
    scored = FC.score_holdout(causal, some)
    assert _readings_shuffled(scored) == 1
    assert {(r.model, r.predicted - r.actual) for r in scored.filter("model = 'one'").collect()} == {("one", 0.0)}
    assert scored.count() == 2 * 2 * 12
    assert FC.score_holdout(causal, some.limit(0)).count() == 0
