"""Per-district autoregressive forecasts, all districts in one job.

Each district's monthly series is first aggregated (one row per district and
month, at most a few hundred rows per district whatever the reading volume),
so the per-district windows below work on small groups.  Fits use closed
forms over sums, which Spark computes as grouped aggregates; forecasts are a
fold over the horizon inside one row per district.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.values import let
from panelcast.operators.ordering import range_partitions

KEY = "district_code"


def monthly_means(strict: DataFrame) -> DataFrame:
    """Mean reading per district and month that has readings (gaps skipped)."""
    return (strict.filter(F.col(KEY).isNotNull())
            .groupBy(KEY, F.trunc("date", "month").alias("month"))
            .agg(F.avg("rfh").alias("y")))


def histories(series: DataFrame) -> DataFrame:
    """One row per district with its ``months`` and their values ``y``, both in order.

    The rows are small but take long to fit, so they are dealt out to as many tasks as
    a shuffle has; adaptive execution would put them in one.
    """
    rows = series.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("month", "y"))).alias("_h"))
    return rows.select(KEY, F.col("_h.month").alias("months"), F.col("_h.y").alias("y")).repartition(
        range_partitions(series))


def arima_110(series: DataFrame, horizon: int = 12, min_values: int = 3) -> DataFrame:
    """ARIMA(1,1,0) without constant per district, fitted by least squares.

    d_t = y_t - y_(t-1); phi = sum(d_t * d_(t-1)) / sum(d_(t-1)^2).  Districts
    with fewer than ``min_values`` values or a zero denominator are left out.
    Forecast: d_hat = phi * previous difference, yhat = previous value + d_hat.
    """
    w = Window.partitionBy(KEY).orderBy("month")
    diffs = (series.withColumn("d", F.col("y") - F.lag("y").over(w))
             .withColumn("d_prev", F.lag("d").over(w)))
    both = F.col("d").isNotNull() & F.col("d_prev").isNotNull()
    last = F.struct("month", "y", "d")
    fit = diffs.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(both, F.col("d") * F.col("d_prev"))).alias("num"),
        F.sum(F.when(both, F.col("d_prev") * F.col("d_prev"))).alias("den"),
        F.max_by(last, F.col("month")).alias("last"))
    fitted = (fit.filter((F.col("n") >= min_values) & F.col("den").isNotNull()
                         & (F.col("den") != 0))
              .withColumn("phi", F.col("num") / F.col("den")))

    def step(acc: Column, _: Column) -> Column:
        d = F.col("phi") * acc["d"]
        y = acc["y"] + d
        return F.struct(y.alias("y"), d.alias("d"),
                        F.concat(acc["out"], F.array(y)).alias("out"))

    init = F.struct(F.col("last.y").alias("y"), F.col("last.d").alias("d"),
                    F.array().cast("array<double>").alias("out"))
    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]
    return (fitted.select(KEY, "phi", F.col("last.month").alias("_m"),
                          F.posexplode_outer(path).alias("_i", "yhat"))
            .filter(F.col("_i").isNotNull())
            .select(KEY, (F.col("_i") + 1).cast("int").alias("h"),
                    F.add_months("_m", F.col("_i") + 1).alias("date"), "phi", "yhat"))


def gap_free_monthly(series: DataFrame) -> DataFrame:
    """Each district's months from its first to its last, gaps filled.

    A missing month takes the district's mean for that calendar month (its
    climatology), so seasonal differences stay meaningful; the months are
    generated per district with ``explode`` over its own span.
    """
    span = series.groupBy(KEY).agg(F.min("month").alias("_m0"), F.max("month").alias("_m1"))
    grid = span.select(KEY, F.explode(F.sequence("_m0", "_m1", F.expr("interval 1 month")))
                       .alias("month"))
    clim = (series.groupBy(KEY, F.month("month").alias("_cm"))
            .agg(F.avg("y").alias("_clim")))
    observed = series.select(KEY, "month", F.col("y").alias("_y"))
    return (grid.join(observed, [KEY, "month"], "left")
            .withColumn("_cm", F.month("month"))
            .join(clim, [KEY, "_cm"], "left")
            .select(KEY, "month", F.coalesce("_y", "_clim").alias("y"),
                    F.col("_y").isNull().alias("filled")))


#: Rounds of the seasonal fit; each solves for one coefficient given the other.
SEASONAL_ROUNDS = 60


def _seasonal_fit(m: dict[tuple[int, int], Column]) -> Column:
    """Coefficients (ar, sar) of z_t = ar z_1 + sar z_s - ar sar z_(s+1), from the sums
    ``m`` of products of z_t (0), z_1 (1), z_s (2) and z_(s+1) (3).

    With one coefficient fixed the other is a plain least-squares slope; solving for
    them in turn settles on values that fit best together.
    """
    def slope(other: Column, near: int, far: int) -> Column:
        """Of z_0 - other z_far on z_near - other z_3."""
        cross = m[0, near] - other * (m[0, 3] + m[1, 2]) + other * other * m[far, 3]
        square = m[near, near] - 2 * other * m[near, 3] + other * other * m[3, 3]
        return F.when(square > 0, cross / square)

    def step(acc: Column, _: Column) -> Column:
        return let(slope(acc["sar"], 1, 2), lambda ar: F.struct(
            ar.alias("ar"), slope(ar, 2, 1).alias("sar")))

    start = F.struct(F.lit(0.0).alias("ar"), F.lit(0.0).alias("sar"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(SEASONAL_ROUNDS)), start, step)


def sarima_forecast(series: DataFrame, period: int = 12, horizon: int = 12) -> DataFrame:
    """Seasonal ARIMA (1,0,0)x(1,1,0)_period without constant, per district.

    On the seasonal difference z_t = y_t - y_(t-period), fit the multiplicative model
    (1 - ar B)(1 - sar B^period) z_t = e_t by repeated least squares over grouped
    sums, then forecast recursively and undo the differencing.  Districts whose fit
    has no single solution (a history of little over two periods or less, or one
    without variation) have no forecast.  ``series`` must be gap-free (see
    :func:`gap_free_monthly`).
    """
    w = Window.partitionBy(KEY).orderBy("month")
    z = series.withColumn("z0", F.col("y") - F.lag("y", period).over(w))
    lags = z.withColumns({f"z{i}": F.lag("z0", n).over(w) for i, n in ((1, 1), (2, period), (3, period + 1))})
    pairs = [(i, j) for i in range(4) for j in range(i, 4)]
    complete = F.col("z3").isNotNull()
    # The last values of y, oldest first, from which those of z follow.
    kept = 2 * period + 1
    sums = lags.groupBy(KEY).agg(
        F.count_if(complete).alias("n"),
        *(F.sum(F.when(complete, F.col(f"z{i}") * F.col(f"z{j}"))).alias(f"m{i}{j}") for i, j in pairs),
        F.slice(F.sort_array(F.collect_list(F.struct("month", "y"))), -kept, kept).alias("hist"))
    m = {pair: F.col(f"m{min(pair)}{max(pair)}") for i, j in pairs for pair in ((i, j), (j, i))}
    fitted = sums.filter(F.col("n") > 2).select(KEY, "hist", _seasonal_fit(m).alias("_fit")).filter(
        F.col("_fit.ar").isNotNull() & F.col("_fit.sar").isNotNull()).select(KEY, "hist", "_fit.*")
    ys = F.transform("hist", lambda x: x["y"])
    zs = F.transform(F.sequence(F.lit(period + 1), F.lit(kept)),
                     lambda i: F.element_at(ys, i) - F.element_at(ys, i - period))

    def step(acc: Column, _: Column) -> Column:
        zn = (F.col("ar") * F.element_at(acc["z"], -1) + F.col("sar") * F.element_at(acc["z"], -period)
              - F.col("ar") * F.col("sar") * F.element_at(acc["z"], -period - 1))
        return let(zn, lambda z: let(z + F.element_at(acc["y"], -period), lambda y: F.struct(
            F.slice(F.concat(acc["y"], F.array(y)), 2, period).alias("y"),
            F.slice(F.concat(acc["z"], F.array(z)), 2, period + 1).alias("z"),
            F.concat(acc["out"], F.array(y)).alias("out"))))

    init = F.struct(F.slice(ys, -period, period).alias("y"), zs.alias("z"),
                    F.array().cast("array<double>").alias("out"))
    path = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["out"]
    last_month = F.element_at("hist", -1)["month"]
    return (fitted.select(KEY, "ar", "sar", last_month.alias("_m"),
                          F.posexplode_outer(path).alias("_i", "yhat"))
            .filter(F.col("_i").isNotNull())
            .select(KEY, (F.col("_i") + 1).cast("int").alias("h"),
                    F.add_months("_m", F.col("_i") + 1).alias("date"), "ar", "sar", "yhat"))
