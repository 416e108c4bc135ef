"""Linear rainfall models over all districts, solved from grouped sums.

A model is a weighted sum of features plus an offset, for all rows or for each
district, as a one-hot vector of districts gives.  The weights w make the mean squared
error plus ``PENALTY`` times w squared smallest; offsets aren't penalised.  Seen from
each group's own means the offsets drop out, so the weights follow from covariances
within groups, which Spark gathers in one aggregate; the matrix to solve is as small as
the list of features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import features as FT
from panelcast.operators.forecast import score_rows, scorer_terms
from panelcast.session import checkpointed, ship_package, stored

PENALTY = 0.01
LABEL = "rfh"
#: What a district-aware model knows besides the district.
SHARED_FEATURES = ["rfh_lag1", "sin_month", "cos_month", "season_monsoon", "season_post_monsoon",
                   "season_summer", "season_winter"]


def split_rows(strict: DataFrame, features: list[str] = FT.FORECAST_FEATURES) -> DataFrame:
    """Causal feature rows of readings that aren't negative, with ``is_test`` for each
    district's latest fifth.  Only the ``features`` asked for are computed."""
    causal = FT.causal_feature_table(strict.filter(F.col(LABEL) >= 0), keep_counts=True)
    split = FT.chronological_split(causal, first_position=FT.FIRST_CAUSAL_POSITION)
    return stored(split.select(FT.KEY, *features, LABEL, "is_test"))


def group_moments(rows: DataFrame, features: list[str], by: list[str]) -> DataFrame:
    """Per group: ``n``, ``means`` of the features and the label, and ``products``, the
    sums of products of their distances from the means (upper triangle, row by row)."""
    names = [*features, LABEL]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    return rows.groupBy(*by).agg(
        F.count("*").alias("n"), F.array(*(F.avg(c) for c in names)).alias("means"),
        F.array(*(F.covar_pop(F.col(a).cast("double"), F.col(b).cast("double")) * F.count("*")
                  for a, b in pairs)).alias("products"))


def _merged(parts: Iterable[tuple], count: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The moments of all rows from those of parts: number, means, centred products."""
    n, means, products = 0, np.zeros(count), np.zeros((count, count))
    for more, their_means, their_products in parts:
        apart = np.asarray(their_means) - means
        products += np.reshape(their_products, (count, count)) + np.outer(apart, apart) * (n * more / (n + more))
        means += apart * (more / (n + more))
        n += more
    return n, means, products


def _square(upper: np.ndarray, count: int) -> np.ndarray:
    """The symmetric matrix with this upper triangle."""
    out = np.zeros((count, count))
    out[np.triu_indices(count)] = upper
    return np.triu(out) + np.triu(out, 1).T


MOMENTS = "n bigint, means array<double>, products array<double>"


def _one_group(spark: SparkSession, parts: Iterable[tuple], count: int) -> DataFrame:
    """One row of :func:`group_moments` from the moments of parts."""
    n, means, products = _merged(parts, count)
    upper = products[np.triu_indices(count)]
    return spark.createDataFrame([(n, means.tolist() if n else [None] * count, upper.tolist())], MOMENTS)


def joined_moments(groups: DataFrame, count: int) -> DataFrame:
    """:func:`group_moments` of ``count`` features over all rows as one group, from those of
    the groups."""
    ship_package(groups.sparkSession)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        n, means, products = _merged(
            ((r["n"], r["means"], _square(r["products"], count + 1)) for r in rows), count + 1)
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "means": means.tolist(), "products": products.ravel().tolist()}])

    # one short row for each task
    found = groups.select("n", "means", "products").mapInArrow(merged, MOMENTS).collect()
    return _one_group(groups.sparkSession, found, count + 1)


def overall_moments(rows: DataFrame, features: list[str]) -> DataFrame:
    """:func:`group_moments` of all rows as one group, from matrix products of each task's
    rows; none of the columns may hold nulls."""
    spark, names = rows.sparkSession, [*features, LABEL]
    ship_package(spark)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[tuple]:
            for batch in batches:
                if batch.num_rows:
                    x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                    means = x.mean(axis=0)
                    yield len(x), means, (x - means).T @ (x - means)
        n, means, products = _merged(parts(), len(names))
        if n:
            yield pa.RecordBatch.from_pylist([{"n": n, "means": means.tolist(), "products": products.ravel().tolist()}])

    # one short row for each task
    found = rows.select(*(F.col(c).cast("double") for c in names)).mapInArrow(moments, MOMENTS).collect()
    return _one_group(spark, found, len(names))


def within_groups(moments: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean products of ``count`` features with each other and with the label, over all
    groups; zeros without rows."""
    upper = np.triu_indices(count + 1)
    row = moments.agg(F.sum("n"), *(F.sum(F.col("products")[k]) for k in range(len(upper[0])))).first()
    out = _square(np.array(row[1:]) / row[0] if row[0] else 0.0, count + 1)
    return out[:-1, :-1], out[:-1, -1]


def solve(products: np.ndarray, with_label: np.ndarray) -> list[float]:
    """The penalised weights."""
    return np.linalg.solve(products + PENALTY * np.eye(len(products)), with_label).tolist()


def offset(weights: list[float]) -> Column:
    """A group's offset: its mean label less what the weights make of its means."""
    out = F.col("means")[len(weights)]
    for k, w in enumerate(weights):
        out = out - F.lit(w) * F.col("means")[k]
    return out


def district_aware_model(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A model with an offset for each district beside one without.

    ``rows`` come from :func:`split_rows`.  Returns the model, a row for each district
    with training rows (``offset``, ``plain_offset`` and the weights of both models), and
    the comparison on the districts' test rows.
    """
    train = rows.filter("not is_test")
    known = checkpointed(group_moments(train, SHARED_FEATURES, [FT.KEY]))
    every = joined_moments(known, len(SHARED_FEATURES))
    aware, plain = (solve(*within_groups(m, len(SHARED_FEATURES))) for m in (known, every))
    plain_offset = every.select(offset(plain).alias("_o")).first()["_o"]
    model = known.select(FT.KEY, F.col("n").alias("train_rows"), offset(aware).alias("offset"),
                         F.lit(plain_offset).cast("double").alias("plain_offset"),
                         F.array(*map(F.lit, aware)).alias("weights"),
                         F.array(*map(F.lit, plain)).alias("plain_weights"))

    def error(start: str, weights: list[float]) -> Column:
        value = F.col(start)
        for name, w in zip(SHARED_FEATURES, weights):
            value = value + F.lit(w) * F.col(name)
        return F.sqrt(F.avg((F.col(LABEL) - value) ** 2))

    quality = rows.filter("is_test").join(model.select(FT.KEY, "offset", "plain_offset"), FT.KEY).groupBy(FT.KEY).agg(
        error("offset", aware).alias("rmse"), error("plain_offset", plain).alias("plain_rmse"))
    return model, model.select(FT.KEY, "train_rows", "offset").join(quality, FT.KEY, "left")


def refit_scorers(rows: DataFrame, scorers: DataFrame) -> DataFrame:
    """New weights and intercepts for exported scorers, each on its own features.

    ``rows`` come from :func:`split_rows`.  Features that the rows don't have get
    weight 0.  No rows if there is nothing to train on.
    """
    spark, names = rows.sparkSession, FT.FORECAST_FEATURES
    every = overall_moments(rows.filter("not is_test"), names)
    products, with_label = within_groups(every, len(names))
    means = every.first()["means"]
    fitted = []
    if every.first()["n"]:
        for s in scorer_terms(scorers).join(scorers.select("model", "features"), "model").collect():  # a handful
            wanted = [names.index(t["f"]) if t["f"] in names else None for t in s["terms"]]
            used = [k for k in wanted if k is not None]
            weights = iter(solve(products[np.ix_(used, used)], with_label[used]))
            found = [0.0 if k is None else next(weights) for k in wanted]
            intercept = means[-1] - sum(w * means[k] for w, k in zip(found, wanted) if k is not None)
            fitted.append((s["model"], s["features"], found, float(intercept), s["noise_sd"], s["var_amp"]))
    return spark.createDataFrame(fitted, scorers.select(
        "model", "features", "weights", "intercept", "noise_sd", "var_amp").schema)


def scorer_errors(rows: DataFrame, scorers: DataFrame, name: str) -> DataFrame:
    """Root mean squared error of each scorer on all test rows, as column ``name``."""
    scored = score_rows(rows.filter("is_test"), scorers, FT.FORECAST_FEATURES)
    return scored.groupBy("model").agg(F.sqrt(F.avg((F.col(LABEL) - F.col("predicted")) ** 2)).alias(name))
