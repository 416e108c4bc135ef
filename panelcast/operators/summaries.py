"""Descriptive summaries of the cleaned readings.

All of these are hash aggregates: partial aggregation runs map-side, so the
shuffle carries one row per group and partition however many readings a
district (such as a dense gauge network) holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import ALL_SEASONS, SEASON_MONTHS, season_of_month
from panelcast.operators.ordering import global_row_number, with_scalars

DEKAD_DAYS = (1, 11, 21)


def _coded(df: DataFrame) -> DataFrame:
    return df.filter(F.col("district_code").isNotNull())


def district_totals(zero_filled: DataFrame) -> DataFrame:
    """Sum and number of zero-filled readings per district."""
    return (_coded(zero_filled).groupBy("district_code")
            .agg(F.sum("rfh").alias("total_rfh"),
                 F.count(F.lit(1)).alias("readings")))


def district_means(value_only: DataFrame) -> DataFrame:
    """Mean reading per district, bad values counted as zero."""
    return (_coded(value_only).groupBy("district_code")
            .agg(F.avg("rfh").alias("mean_rfh")))


def with_season(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns({
        "year": F.year(date_col).cast("int"),
        "season": season_of_month(F.month(date_col)),
    })


def seasonal_means(zero_filled: DataFrame) -> DataFrame:
    """Plain mean of all readings per calendar year and season."""
    return (with_season(zero_filled).groupBy("year", "season")
            .agg(F.avg("rfh").alias("mean_rfh")))


def yearly_totals(zero_filled: DataFrame) -> DataFrame:
    """Sum of all readings per calendar year."""
    return (zero_filled.groupBy(F.year("date").cast("int").alias("year"))
            .agg(F.sum("rfh").alias("total_rfh")))


def year_range(zero_filled: DataFrame) -> DataFrame:
    """First and last calendar year with readings."""
    return zero_filled.agg(F.min(F.year("date")).cast("int").alias("first_year"),
                           F.max(F.year("date")).cast("int").alias("last_year"))


def district_counts(strict: DataFrame) -> DataFrame:
    """Strict readings per district, ranked largest first (ties by code).

    The rank is a window over the per-district counts, one row per district.
    """
    counts = _coded(strict).groupBy("district_code").agg(
        F.count(F.lit(1)).alias("readings"))
    ranked = global_row_number(counts, [F.desc("readings"), F.asc("district_code")], "rank")
    return ranked.select("district_code", "readings", F.col("rank").cast("int"))


def district_climatology(strict: DataFrame) -> DataFrame:
    """Mean reading per district and calendar month."""
    return (_coded(strict)
            .groupBy("district_code", F.month("date").cast("int").alias("month"))
            .agg(F.avg("rfh").alias("month_avg_rfh")))


def month_weights(climatology: DataFrame) -> DataFrame:
    """Each month's mean over the district's largest monthly mean (1.0 if that is 0).

    At most twelve rows per district, so the window over a district is small.
    """
    top = F.max("month_avg_rfh").over(Window.partitionBy("district_code"))
    return climatology.withColumn(
        "month_weight",
        F.when(top == 0, F.lit(1.0)).otherwise(F.col("month_avg_rfh") / top))


def monthly_series(strict: DataFrame) -> DataFrame:
    """One monthly series: mean of all strict readings per month (ds, y)."""
    return (strict.groupBy(F.trunc("date", "month").alias("ds"))
            .agg(F.avg("rfh").alias("y")))


def dekad_index(date_col: str | F.Column) -> F.Column:
    """Ordinal of the dekad containing a date: 36 per year."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    part = F.when(F.dayofmonth(d) >= 21, 2).when(F.dayofmonth(d) >= 11, 1).otherwise(0)
    return F.year(d) * 36 + (F.month(d) - 1) * 3 + part


def district_coverage(strict: DataFrame) -> DataFrame:
    """Span, counts and missing dekad starts per district.

    Missing dekads = dekad starts in [first_date, last_date] minus the distinct
    dekad-start dates with readings.  Dates that are not dekad starts count in
    ``dates`` but never fill a dekad.
    """
    coded = _coded(strict)
    per_date = coded.groupBy("district_code", "date").agg(F.count(F.lit(1)).alias("n"))
    is_start = F.dayofmonth("date").isin(list(DEKAD_DAYS))
    agg = per_date.groupBy("district_code").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("dates"),
        F.count_if(is_start).alias("start_dates"))
    # Dekad starts between the two dates: index of the last start on or before
    # last_date minus that of the first start on or after first_date, plus one.
    first_start_idx = dekad_index("first_date") + F.when(
        F.dayofmonth("first_date").isin(list(DEKAD_DAYS)), 0).otherwise(1)
    last_start_idx = dekad_index("last_date")
    expected = F.greatest(last_start_idx - first_start_idx + 1, F.lit(0))
    return agg.select(
        "district_code", "first_date", "last_date",
        F.col("readings").cast("long").alias("readings"),
        F.col("dates").cast("long").alias("dates"),
        (expected - F.col("start_dates")).cast("long").alias("missing_dekads"))


def approx_district_quantiles(strict: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per district.

    ``percentile_approx`` keeps a mergeable sketch per group, so a district
    with billions of readings still aggregates map-side.  Accuracy 10000 gives
    a rank error of at most n/10000, well inside one percent.
    """
    q = F.percentile_approx("rfh", [0.1, 0.5, 0.9], accuracy)
    return (_coded(strict).groupBy("district_code").agg(q.alias("q"))
            .select("district_code",
                    F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def district_name_list(strict: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct boundary names of districts with strict readings, numbered 1.."""
    codes = _coded(strict).select("district_code").distinct()
    names = (districts.select("district_code", "district_name")
             .join(codes, "district_code", "left_semi")
             .filter(F.col("district_name").isNotNull())
             .select("district_name").distinct())
    # String order in Spark is binary (byte-wise) order.
    numbered = global_row_number(names, [F.asc("district_name")], "position")
    return numbered.select(F.col("position").cast("int"), "district_name")


def default_district(name_list: DataFrame, preferred: str) -> DataFrame:
    """The preferred name if listed, else the name at position 1."""
    pick = name_list.orderBy(
        (F.col("district_name") == F.lit(preferred)).desc(), F.asc("position"))
    return pick.limit(1).select("district_name")


def district_one_hot(strict: DataFrame) -> DataFrame:
    """Alphabetical district index (binary order) and the number of districts."""
    codes = _coded(strict).select("district_code").distinct()
    numbered = global_row_number(codes, [F.asc("district_code")], "_rn")
    # The numbering reads a stored copy, so the count comes from it too.
    n = numbered.agg(F.max("_rn").cast("int").alias("n_districts"))
    return (with_scalars(numbered, n)
            .select("district_code", (F.col("_rn") - 1).cast("int").alias("district_index"),
                    "n_districts"))


def all_seasons() -> list[str]:
    return [ALL_SEASONS, *SEASON_MONTHS.keys()]
