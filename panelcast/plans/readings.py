"""Jobs over the raw feed: ingest, current readings, cleaning, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import readings as R
from panelcast.operators import summaries as S
from panelcast.operators.current_table import merge_lines, read_current
from panelcast.session import new_output_dir, stored
from panelcast.sources import tables
from panelcast.sources.feed_csv import read_feed_csv
from panelcast.sources.stored import append_new_lines, read_stored

#: Session setting with the folder of a stored current-readings table.
CURRENT_TABLE = "spark.panelcast.currentReadings"


def stored_current(spark: SparkSession) -> DataFrame | None:
    """The readings of the table that the session names, if it names one."""
    path = spark.conf.get(CURRENT_TABLE, None)
    if not path:
        return None
    table = read_current(spark, path)
    if table is None:
        raise ValueError(f"{CURRENT_TABLE} names {path}, which holds no current readings")
    return table.select(*R.CURRENT_COLUMNS)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings: the stored ones where the session names their table,
    else merged from the raw feed."""
    table = stored_current(spark)
    return table if table is not None else R.current_readings(tables.observations(spark, tables_dir))


def strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with a valid date and value."""
    return R.clean_strict(current(spark, tables_dir))


def zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current readings with a valid date, bad values as 0."""
    return R.clean_zero_fill(current(spark, tables_dir))


def value_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current reading, bad values as 0."""
    return R.clean_value_only(current(spark, tables_dir))


# --- ingest -------------------------------------------------------------------

def ingest_into(raw: DataFrame, typed_path: str, quarantine_path: str) -> DataFrame:
    """Append the not-yet-ingested lines of ``raw`` to the typed table and the
    quarantine; return the typed table.

    The typed table is partitioned by the year of the reading's date; lines
    without a valid date land in the NULL partition.  Re-running over the same
    files adds no rows.
    """
    spark = raw.sparkSession
    lines = R.distinct_lines(raw)
    typed = lines.select(*R.INGEST_COLUMNS).withColumn("year", F.year("date"))
    append_new_lines(typed, typed_path, partition_by=["year"])
    append_new_lines(R.quarantine_lines(raw), quarantine_path)
    return read_stored(spark, typed_path, typed.schema).select(*R.INGEST_COLUMNS)


def ingest_observations(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None, feed_dir: str | None = None) -> DataFrame:
    """Typed table of every delivered line, plus a quarantine of bad lines.

    Lines come from the headed CSV files in ``feed_dir`` if it is given (see
    :func:`ingest_feed`), else from the observations table.
    """
    if feed_dir:
        return ingest_feed(spark, feed_dir, tables.districts(spark, tables_dir), output_dir)
    out = output_dir or new_output_dir(spark, "ingest")
    return ingest_into(tables.observations(spark, tables_dir), f"{out}/typed", f"{out}/quarantine")


def ingest_feed(spark: SparkSession, feed_dir: str, districts: DataFrame,
                output_dir: str | None = None) -> DataFrame:
    """Typed table and quarantine from a folder of delivered, headed CSV files.

    Columns are found by name in each file's own header.  Lines of files without
    district names get the name of their code's boundary; files with a name column
    keep what they say, missing names too.
    """
    out = output_dir or new_output_dir(spark, "ingest")
    lines = stored(R.with_feed_names(read_feed_csv(spark, feed_dir), districts))
    return ingest_into(lines, f"{out}/typed", f"{out}/quarantine")


def upsert_current(raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge delivered lines into the stored current-readings table at
    ``table_dir`` and return the current readings."""
    merge_lines(raw, table_dir)
    return read_current(raw.sparkSession, table_dir).select(*R.CURRENT_COLUMNS)


def current_readings(spark: SparkSession, tables_dir: str,
                     table_dir: str | None = None) -> DataFrame:
    """Merge every delivery into the stored current-readings table."""
    path = table_dir or new_output_dir(spark, "current_readings")
    return upsert_current(tables.observations(spark, tables_dir), path)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: data lines and lines with each kind of defect."""
    return R.quarantine_report(tables.observations(spark, tables_dir),
                               tables.districts(spark, tables_dir))


def clean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept under the strict policy."""
    return strict(spark, tables_dir)


def clean_zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept under the zero-fill policy."""
    return zero_filled(spark, tables_dir)


def clean_value_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings kept under the value-only policy."""
    return value_only(spark, tables_dir)


def invalid_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings have a bad value, and the first five of them."""
    return R.invalid_value_report(current(spark, tables_dir))


def attach_district_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict readings with their boundary's name (NULL when none)."""
    return R.attach_district_names(strict(spark, tables_dir),
                                   tables.districts(spark, tables_dir))


def unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes with readings but no boundary, and boundaries without readings."""
    return R.unmatched_codes(current(spark, tables_dir), tables.districts(spark, tables_dir))


# --- summaries ----------------------------------------------------------------

def district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and number of zero-filled readings per district."""
    return S.district_totals(zero_filled(spark, tables_dir))


def district_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reading per district, bad values counted as 0."""
    return S.district_means(value_only(spark, tables_dir))


def seasonal_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all zero-filled readings per calendar year and season."""
    return S.seasonal_means(zero_filled(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all zero-filled readings per calendar year."""
    return S.yearly_totals(zero_filled(spark, tables_dir))


def year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last calendar year with readings."""
    return S.year_range(zero_filled(spark, tables_dir))


def district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict readings per district, ranked largest first."""
    return S.district_counts(strict(spark, tables_dir))


def district_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean strict reading per district and calendar month."""
    return S.district_climatology(strict(spark, tables_dir))


def month_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's mean over the district's largest monthly mean."""
    return S.month_weights(S.district_climatology(strict(spark, tables_dir)))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of all strict readings per month, as (ds, y)."""
    return S.monthly_series(strict(spark, tables_dir))


def district_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, counts and missing dekads of each district's strict readings."""
    return S.district_coverage(strict(spark, tables_dir))


def approx_district_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per district."""
    return S.approx_district_quantiles(strict(spark, tables_dir))


def district_name_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct boundary names of districts with readings, numbered in order."""
    return S.district_name_list(strict(spark, tables_dir), tables.districts(spark, tables_dir))


# District name offered first when it is on the list (the capital's district).
PREFERRED_DISTRICT = "Dhaka"


def default_district(spark: SparkSession, tables_dir: str,
                     preferred: str = PREFERRED_DISTRICT) -> DataFrame:
    """The preferred district name if listed, else the first name."""
    return S.default_district(district_name_list(spark, tables_dir), preferred)


def district_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetical index of every district with readings, and their number."""
    return S.district_one_hot(strict(spark, tables_dir))
