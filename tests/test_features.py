"""Feature tables, splits and forecast state on hand-made districts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from panelcast.operators import features as FT
from panelcast.operators import readings as R
from panelcast.operators import summaries as S
from tests.helpers import feed


def _dekads(n: int, start_year: int = 2000):
    for i in range(n):
        yield f"{start_year + i // 36}-{(i // 3) % 12 + 1:02d}-{[1, 11, 21][i % 3]:02d}"


def _strict(spark, rows):
    return R.clean_strict(R.current_readings(feed(spark, rows)))


def test_table_lags_and_rolling_means(spark):
    values = [10, 20, 30, 40, 50, 90]
    rows = [(d, "A", str(v)) for d, v in zip(_dekads(6), values)]
    table = FT.inclusive_feature_table(_strict(spark, rows)).collect()
    assert len(table) == 1
    r = table[0]
    assert (r["rfh_lag1"], r["rfh_lag2"], r["rfh_roll3"], r["rfh_roll6"], r["rfh_diff"]) == \
        (50.0, 40.0, 60.0, 40.0, 40.0)
    assert r["time_idx"] == 5 and r["season_monsoon"] == 0


def test_blocked_windows_match_one_block(spark):
    rows = [(d, code, str((i * 7919) % 97 + 0.5), st)
            for code in ["A", "B"] for i, d in enumerate(_dekads(40))
            for st in ([None] if code == "B" else ["G1", "G2", None])]
    strict = _strict(spark, rows)
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(FT.inclusive_feature_table(strict, block=7)) == \
        rows(FT.inclusive_feature_table(strict))
    assert rows(FT.causal_feature_table(strict, block=7)) == \
        rows(FT.causal_feature_table(strict))
    # One district alone has the values it has among all.
    assert rows(FT.inclusive_feature_table(strict, district="B")) == \
        rows(FT.inclusive_feature_table(strict).filter("district_code = 'B'"))


def test_readings_are_shuffled_once_for_all_features(spark):
    rows = [(d, "A", str(i), st) for i, d in enumerate(_dekads(80)) for st in ["G1", None]]
    table = FT.causal_feature_table(_strict(spark, rows))
    assert table.count() == 159
    table.collect()
    plan = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [x for x in plan.splitlines() if "REPARTITION_BY_COL" in x]
    assert len(shuffles) == 2 and sum("ReusedExchange" in x for x in shuffles) == 1


def test_history_before_a_block_counts(spark):
    # One reading a year: all that a row looks back to lies in other blocks.
    rows = [(f"{2000 + i}-01-01", "A", str(v)) for i, v in enumerate([10, 20, 30, 40, 50, 90, 70])]
    last = FT.causal_feature_table(_strict(spark, rows)).orderBy("position").collect()[-1]
    assert (last["position"], last["rfh_lag1"], last["rfh_lag2"], last["rfh_roll3"], last["rfh_roll6"],
            last["month_avg_rfh"]) == (7, 90, 50, 60, 40, 40)


def test_causal_features_use_only_the_past(spark):
    cases = {1: (10, 0, 10, 10, 0), 2: (20, 10, 20, 20, 10), 5: (50, 40, 40, 40, 10),
             6: (90, 50, 60, 40, 40)}
    values = [10, 20, 30, 40, 50, 90, 70]
    rows = [(d, "A", str(v)) for d, v in zip(_dekads(7), values)]
    strict = _strict(spark, rows)
    table = {r["position"]: r for r in FT.causal_feature_table(strict).collect()}
    for past, expected in cases.items():
        r = table[past + 1]
        assert (r["rfh_lag1"], r["rfh_lag2"], r["rfh_roll3"], r["rfh_roll6"],
                r["rfh_diff"]) == expected
    # Changing a later value leaves earlier rows untouched.
    changed = _strict(spark, [(d, "A", str(v)) for d, v in zip(_dekads(7), values[:-1] + [999])])
    before = {r["position"]: r for r in FT.causal_feature_table(changed).collect()}
    def features(r):
        return {k: v for k, v in r.asDict().items() if k != "rfh"}

    assert all(features(before[p]) == features(table[p]) for p in range(2, 8))


def test_split_sizes_and_district_choice(spark):
    for n, test_rows in [(9, 9), (10, 2), (101, 21), (528, 106)]:
        rows = [(d, "A", "1") for d in _dekads(n + 5)]
        feats = FT.inclusive_feature_table(_strict(spark, rows), keep_position=True)
        split = FT.chronological_split(feats)
        assert split.filter("is_test").count() == test_rows
    counts = [("A", 99), ("B", 100), ("C", 120)]
    rows = [(d, code, "1") for code, n in counts for d in _dekads(n + 5)]
    strict = _strict(spark, rows)
    feats = FT.inclusive_feature_table(strict)
    assert [tuple(r) for r in FT.best_covered_district(strict).collect()] == [
        ("C", feats.filter("district_code = 'C'").count())]
    only_a = strict.filter(F.col("district_code") == "A")
    assert FT.best_covered_district(only_a).collect() == []


def test_latest_and_state(spark):
    rows = [(d, "A", str(v)) for d, v in zip(_dekads(8), [1, 2, 3, 4, 5, 6, 7, 8])] + \
        [("2000-07-01", "B", "0")]
    strict = _strict(spark, rows)
    latest = FT.latest_observations(strict)
    state = {r["district_code"]: r for r in
             FT.forecast_state(latest, S.month_weights(S.district_climatology(strict))).collect()}
    assert state["A"]["last_values"] == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    assert state["B"]["last_values"] == [0.0]
    assert state["B"]["month_weight"] == [1.0] * 12
    assert state["A"]["month_avg"][0] == 2.0 and state["A"]["month_avg"][2] == 7.5


def test_align_model_features(spark):
    from tests.helpers import scorers
    sc = scorers(spark, [("m", ["rfh_lag1", "season_Post-Monsoon", "elevation",
                                "season_Winter"], [1.0, 2.0, 3.0, 4.0], 0.0)])
    got = [(r["feature"], r["present"]) for r in
           FT.align_model_features(sc, FT.INCLUSIVE_COLUMNS).orderBy("position").collect()]
    assert got == [("rfh_lag1", True), ("season_Post-Monsoon", True), ("elevation", False),
                   ("season_Winter", True)]


def test_cyclic_month_features(spark):
    rows = [(d, "A", "1") for d in _dekads(9)]
    r = FT.inclusive_feature_table(_strict(spark, rows)).orderBy("date").first()
    assert math.isclose(r["sin_month"], math.sin(2 * math.pi * r["month"] / 12))
    assert r["date"] == dt.date(2000, 2, 21)


def test_align_features_fill_and_intersect(spark):
    df = spark.createDataFrame([(1.0, 2, 3.0)], "rfh_lag1 double, season_summer int, rfh double")
    wanted = ["season_Summer", "elevation", "RFH_LAG1"]
    filled = FT.align_features(df, wanted, "fill")
    assert filled.columns == wanted and tuple(filled.first()) == (2, 0, 1.0)
    kept = FT.align_features(df, wanted, "intersect")
    assert kept.columns == ["season_Summer", "RFH_LAG1"]


def test_inclusive_features_stay_dealt_out(spark):
    rows = [(d, code, str(i)) for code in "ABCDEFGH" for i, d in enumerate(_dekads(80))]
    table = FT.inclusive_feature_table(_strict(spark, rows))
    assert table.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert table.count() == 8 * 75


def test_split_features_stay_dealt_out(spark):
    rows = [(d, code, str(i)) for code in "ABCDEFGH" for i, d in enumerate(_dekads(80))]
    features = FT.inclusive_feature_table(_strict(spark, rows), keep_position=True)
    split = FT.chronological_split(features, first_position=FT.FIRST_INCLUSIVE_POSITION)
    assert split.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert split.filter("is_test").count() == 8 * 15
