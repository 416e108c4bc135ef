"""Whitening of embeddings: uncorrelated components of variance one.

Sums and the centred covariance are gathered in parallel; one small matrix, as wide
as a vector, goes to the driver, whose leading eigenvectors (``eigen``) go back to
all tasks.  Entries are rounded down to 1/64 steps and held as whole numbers, so
that sums and deviations are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.eigen import leading_eigenvectors
from panelcast.llm.vectors import common_width, complete, matrix, read_embeddings
from panelcast.session import ship_package

#: Steps in a unit, and what makes whole numbers of common entries positive.
STEPS, OFFSET = 64, 1_000_000
#: Components with a smaller share of the largest variance are constant but for
#: rounding and can't be whitened.
LEAST_SHARE = 1e-12


def _whole(column, width: int) -> np.ndarray:
    return np.floor(matrix(column, width) * STEPS).astype(np.int64) + OFFSET


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: entry sums of ``n`` vectors, the variances of the leading
    components, their unit vectors as columns, and the variance in all."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def deviations(self, column) -> np.ndarray:
        """n times the distance of each entry from its mean; exact."""
        return _whole(column, len(self.sums)) * self.n - self.sums

    def project(self, deviations: np.ndarray) -> np.ndarray:
        """Whitened rows; NaN in components without variance."""
        real = self.variances > LEAST_SHARE * self.variances[0]
        scale = np.where(real, np.sqrt(np.where(real, self.variances, 1)), np.nan)
        return deviations / self.n @ self.components / scale


def _products(rows: DataFrame, width: int, centred) -> np.ndarray:
    """The sum of outer products of all rows that ``centred`` makes from a column."""
    import pyarrow as pa

    upper = np.triu_indices(width)

    def run(batches: Iterator) -> Iterator:
        total = np.zeros((width, width))
        for batch in batches:
            found = centred(batch.column(0))
            total += found.T @ found
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "part"])

    cells = rows.mapInArrow(run, "i long, j long, part double").groupBy("i", "j").agg(
        F.sum("part").alias("total")).toPandas()
    out = np.zeros((width, width))
    out[cells["i"], cells["j"]] = out[cells["j"], cells["i"]] = cells["total"]
    return out


def fit_whitening(vectors: DataFrame, count: int = 32, vector: str = "embedding") -> Whitening | None:
    """Fit the ``count`` leading components of all complete vectors of the common
    length; None if there is no such vector."""
    import pyarrow as pa

    ship_package(vectors.sparkSession)
    width = common_width(vectors, vector)
    if not width:
        return None
    used = vectors.where(complete(vector, width)).select(vector)

    def add_up(batches: Iterator) -> Iterator:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            whole = _whole(batch.column(0), width)
            n, total = n + len(whole), total + whole.sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width + 1)), pa.array(np.append(total, n))], names=["i", "part"])

    parts = used.mapInArrow(add_up, "i long, part long").groupBy("i").agg(F.sum("part").alias("total"))
    *sums, n = (r["total"] for r in parts.orderBy("i").collect())
    start = Whitening(n, np.array(sums), np.ones(1), np.eye(width), 0.0)
    covariance = _products(used, width, lambda column: start.deviations(column) / n) / n
    variances, components = leading_eigenvectors(covariance, count)
    return Whitening(n, start.sums, variances, components, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened vectors and the
    identity, measured over all rows; components without variance don't count."""
    width = len(fitted.sums)
    used = vectors.where(complete(vector, width)).select(vector)
    real = np.flatnonzero(np.isfinite(fitted.project(np.zeros((1, width))))[0])
    if not len(real):
        return 0.0
    # rows are centred before they are projected, so their means are zero
    found = _products(used, len(real), lambda column: fitted.project(fitted.deviations(column))[:, real])
    return float(np.abs(found / fitted.n - np.eye(len(real))).max())


def whiten(vectors: DataFrame, fitted: Whitening, row_id: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """Whitened vectors.

    Returns ``row_id``, ``whitened`` (an entry for each component, null where the
    component has no variance) and ``deviation`` (n squared times the squared
    distance from the mean, in whole steps; null beyond the range of a long).
    Vectors that are null, hold null or non-finite entries or have another length
    than the fitted ones give no row.  Repeated rows stay, further columns are
    ignored.
    """
    import pyarrow as pa

    width = len(fitted.sums)

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            away = fitted.deviations(batch.column(1))
            white = fitted.project(away)
            fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 63
            entries = pa.array(white.ravel(), from_pandas=True)
            starts = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(starts, entries),
                 pa.array((away ** 2).sum(1), mask=~fits)], names=["id", "whitened", "deviation"])

    ship_package(vectors.sparkSession)
    return vectors.where(complete(vector, width)).select(F.col(row_id).cast("long"), vector).mapInArrow(
        run, f"`{row_id}` long, whitened array<double>, deviation long")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row for each,
    with the share of all variance that the component explains."""
    vectors = read_embeddings(spark, tables_dir)
    fitted = fit_whitening(vectors)
    if fitted is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    shares = fitted.variances / fitted.total_variance if fitted.total_variance else fitted.variances
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened"))
    return rows.select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"),
        F.array(*map(F.lit, shares.tolist()))[F.col("pos")].alias("explained"),
        F.lit(identity_error(vectors, fitted)).alias("identity_error"))
