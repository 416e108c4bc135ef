"""Similar vectors and whitening against brute-force versions in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from panelcast.llm import similar_vectors
from panelcast.llm.eigen import leading_eigenvectors
from panelcast.llm.similar_vectors import similar_vector_groups
from panelcast.llm.whitening import embedding_components, fit_whitening, identity_error, whiten

FIELDS = "vec_id long, embedding array<float>, n_links string, cell string, whitened string"
ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]


def made_up_vectors(count: int = 400, width: int = 8) -> np.ndarray:
    """Random vectors, tight groups of them, multiples and equal ones."""
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(count, width))
    rows[count // 2:] = rows[rng.integers(0, 12, count - count // 2)] + rng.normal(
        scale=0.12, size=(count - count // 2, width))
    rows[5:9], rows[9] = rows[4], 3 * rows[4]
    return rows.astype(np.float32)


def table(spark, rows, first: int = 0):
    return spark.createDataFrame([(first + k, r, "x", "x", "x") for k, r in enumerate(rows)], FIELDS)


def expected_groups(rows: np.ndarray, cosine: float) -> dict[int, tuple[int, int]]:
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= cosine
    part = np.arange(len(rows))
    while (part != (least := np.where(near, part, len(rows)).min(1))).any():
        part = least
    return {k: (int(near[k].sum()) - 1, int(part[k])) for k in range(len(rows))}


@pytest.mark.parametrize("block", [16_384, 20])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK", block)
    rows = made_up_vectors()
    got = {r.vec_id: r for r in similar_vector_groups(table(spark, rows.tolist())).collect()}
    want = expected_groups(rows, 0.95)
    assert {k: (r.n_links, r.component_id) for k, r in got.items()} == want
    assert all(r.kept == (r.component_id == k) for k, r in got.items())
    assert max(n for n, _ in want.values()) > 5 and len({c for _, c in want.values()}) > 50


def test_unusable_vectors_and_repeated_rows(spark):
    rows = ODD + [[1.0] * 8, [1.0] * 8, [-1.0] * 8]
    data = table(spark, rows).union(table(spark, [[1.0] * 8], first=7))
    data = data.union(spark.createDataFrame([(None, [1.0] * 8, "x", "x", "x")], FIELDS))
    got = sorted(map(tuple, similar_vector_groups(data).collect()), key=str)
    alone = [(k, 0, k, True) for k in (*range(len(ODD)), 9)]
    assert got == sorted([*alone, (7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False),
                          (None, 0, None, True)], key=str)
    assert similar_vector_groups(table(spark, [])).collect() == []
    assert len(similar_vector_groups(table(spark, ODD[:1])).collect()) == 1


@pytest.mark.parametrize("matrix", [
    np.cov(np.random.default_rng(0).normal(size=(90, 40)).T), np.eye(9), np.ones((6, 6)), np.zeros((3, 3)),
    np.diag([5.0, 5, 5, 1, 0]), np.kron(np.eye(4), [[2.0, 1], [1, 2]]), np.array([[7.0]])])
def test_eigenvectors_solve_their_equation(matrix):
    values, vectors = leading_eigenvectors(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)


def test_whitened_vectors_match_direct_computation(spark):
    rows = made_up_vectors()
    data = table(spark, rows.tolist() + ODD[:2] + ODD[3:])
    fitted = fit_whitening(data, 5)
    got = {r.vec_id: r for r in whiten(data, fitted).collect()}
    steps = np.floor(64 * rows.astype(float)).astype(int) + 1_000_000
    away = len(rows) * steps - steps.sum(0)
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = away / len(rows) @ vectors[:, :-6:-1] / np.sqrt(values[:-6:-1])
    white = np.array([got[k].whitened for k in range(len(rows))])
    assert len(got) == len(rows) == fitted.n
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-8)
    assert [got[k].deviation for k in range(len(rows))] == (away ** 2).sum(1).tolist()
    assert identity_error(data, fitted) < 1e-9


def test_components_without_variance_are_null(spark):
    data = table(spark, [[float(k), 1.0, 2.0 * k] for k in range(4)])
    fitted = fit_whitening(data)
    assert all(r.whitened[0] is not None and r.whitened[1:] == [None, None]
               for r in whiten(data, fitted).collect())
    assert identity_error(data, fitted) < 1e-9
    one = table(spark, [[1.0] * 8])
    assert [r.whitened for r in whiten(one, fit_whitening(one)).collect()] == [[None] * 8]
    assert fit_whitening(table(spark, ODD[:1])) is None


def test_component_rows_of_a_table(spark, scratch):
    rows = made_up_vectors(60, 40)
    table(spark, [*rows.tolist(), None]).write.parquet(f"{scratch}/embeddings.parquet")
    got = embedding_components(spark, scratch).toPandas()
    assert len(got) == 60 * 32 and set(got["component"]) == set(range(1, 33)) and set(got["n"]) == {60}
    shares = got.groupby("component")["explained"].first()
    assert shares.is_monotonic_decreasing and 0.5 < shares.sum() <= 1
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-4
