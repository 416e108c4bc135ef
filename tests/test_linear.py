"""Linear models against a direct solution of the same problem in NumPy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelcast.operators import linear as LM
from panelcast.operators import readings as R
from tests.helpers import feed, scorers


def split(spark, factor: float = 1.0):
    """Made-up readings of three districts, each with a level of its own; ``factor``
    changes the latest ones, which are never trained on."""
    rng, rows = random.Random(1), []
    for code, level, years in (("A", 20, 4), ("B", 90, 4), ("C", 50, 3)):
        for t in range(12 * years):
            late = factor if t >= 12 * years - 3 else 1.0
            rows.append((f"{2000 + t // 12}-{t % 12 + 1:02d}-01", code, str((level + 9 * (t % 12) + rng.random()) * late)))
    rows += [("2001-05-11", "A", "-9999"), ("2001-05-11", "D", "4"), ("2001-05-21", "D", "5"), ("2001-05-21", None, "4")]
    return LM.split_rows(R.clean_strict(R.current_readings(feed(spark, rows))))


def direct(x: np.ndarray, y: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Weights, then offsets, of the penalised least-squares problem."""
    both = np.column_stack([x, groups])
    penalty = np.diag([LM.PENALTY] * x.shape[1] + [0.0] * groups.shape[1])
    return np.linalg.solve(both.T @ both / len(y) + penalty, both.T @ y / len(y))


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt((errors ** 2).mean()))


def test_district_offsets_solve_the_one_hot_problem(spark):
    rows = split(spark)
    got = {r.district_code: r for r in LM.district_aware_model(rows)[1].collect()}
    data = rows.toPandas()
    codes = sorted(data[~data.is_test].district_code.unique())
    assert sorted(got) == codes == ["A", "B", "C"]
    train, n = data[~data.is_test], len(LM.SHARED_FEATURES)
    one_hot = np.array([[c == k for k in codes] for c in train.district_code], float)
    x, y = train[LM.SHARED_FEATURES].to_numpy(float), train.rfh.to_numpy()
    aware, plain = direct(x, y, one_hot), direct(x, y, np.ones((len(y), 1)))
    for k, code in enumerate(codes):
        test = data[data.is_test & (data.district_code == code)]
        tx, ty = test[LM.SHARED_FEATURES].to_numpy(float), test.rfh.to_numpy()
        assert got[code].train_rows == (train.district_code == code).sum()
        assert got[code].offset == pytest.approx(aware[n + k], rel=1e-8)
        assert got[code].rmse == pytest.approx(rmse(ty - tx @ aware[:n] - aware[n + k]), rel=1e-8)
        assert got[code].plain_rmse == pytest.approx(rmse(ty - tx @ plain[:n] - plain[n]), rel=1e-8)
    assert got["B"].offset > got["C"].offset > got["A"].offset


def test_refitted_scorers_solve_their_own_problem(spark):
    rows = split(spark)
    old = scorers(spark, [("one", ["RFH_LAG1", "elevation", "season-summer"], [0.5, 3.0, 1.0], 2.0), ("none", [], [], 7.0)])
    new = LM.refit_scorers(rows, old)
    got = {r.model: r for r in new.collect()}
    data = rows.toPandas()
    train, test = data[~data.is_test], data[data.is_test]
    names = ["rfh_lag1", "season_summer"]
    want = direct(train[names].to_numpy(float), train.rfh.to_numpy(), np.ones((len(train), 1)))
    assert got["one"].features == ["RFH_LAG1", "elevation", "season-summer"]
    assert [*got["one"].weights, got["one"].intercept] == pytest.approx([want[0], 0, want[1], want[2]], rel=1e-8)
    assert got["none"].weights == [] and got["none"].intercept == pytest.approx(train.rfh.mean())
    errors = {r.model: r.e for r in LM.scorer_errors(rows, new, "e").collect()}
    assert errors["one"] == pytest.approx(rmse(test.rfh - test[names].to_numpy(float) @ want[:2] - want[2]))
    assert LM.refit_scorers(rows.filter("is_test"), old).count() == 0


def test_test_rows_change_no_weight(spark):
    old = scorers(spark, [("one", ["rfh_lag1", "month_avg_rfh"], [0.5, 3.0], 2.0)])
    first, second = (LM.refit_scorers(split(spark, factor), old).first() for factor in (1.0, 3.0))
    assert first.weights == pytest.approx(second.weights, rel=1e-12)


def test_moments_of_all_rows_are_those_of_one_group(spark):
    columns = ["id * 0.5D as a", "2000D + id % 7 as b", "cast(id % 3 as int) as c", "sin(id) as rfh"]
    rows = spark.range(0, 500, 1, 7).selectExpr(*columns)
    found = LM.overall_moments(rows, ["a", "b", "c"]).first()
    wanted = LM.group_moments(rows, ["a", "b", "c"], []).first()
    assert found.n == wanted.n == 500
    assert found.means == pytest.approx(wanted.means) and found.products == pytest.approx(wanted.products, abs=1e-6)
    assert LM.overall_moments(rows.filter("a < 0"), ["a", "b", "c"]).first().n == 0


def test_moments_of_all_rows_follow_from_those_of_groups(spark):
    rows = spark.range(0, 500, 1, 7).selectExpr("id % 11 as g", "id * 0.5D as a", "2000D + id % 7 as b", "sin(id) as rfh")
    found = LM.joined_moments(LM.group_moments(rows, ["a", "b"], ["g"]), 2).first()
    wanted = LM.group_moments(rows, ["a", "b"], []).first()
    assert found.n == wanted.n == 500
    assert found.means == pytest.approx(wanted.means) and found.products == pytest.approx(wanted.products, abs=1e-6)
    assert LM.joined_moments(LM.group_moments(rows.filter("a < 0"), ["a", "b"], ["g"]), 2).first().n == 0


def test_district_aware_model_reads_its_rows_once_for_both_models(spark, monkeypatch):
    monkeypatch.setattr(LM, "overall_moments", None)  # a second pass over all rows
    assert LM.district_aware_model(split(spark))[1].count() == 3
