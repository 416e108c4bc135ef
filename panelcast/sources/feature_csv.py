"""CSV round trips for feature tables and monthly series.

Files are written with a header and no index column.  Reads declare every
column's type: numbers and dates are read as text and parsed with the same
strict parsers as the feed, and flags accept ``True``/``False`` as well as
``1``/``0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.parsing import parse_date, parse_decimal, parse_integer

LABEL = "rfh"
DATE = "date"

FLAG_COLUMNS = ["season_monsoon", "season_post_monsoon", "season_summer", "season_winter"]
INT_COLUMNS = ["year", "month", "quarter", "is_monsoon"]
LONG_COLUMNS = ["time_idx"]
TEXT_COLUMNS = ["district_code", "station_id"]


class MissingLabelError(ValueError):
    """The feature file has no label column."""


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Write a feature table as headed CSV files (no index column)."""
    (features.write.mode("overwrite").option("header", True)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def _flag(text: F.Column) -> F.Column:
    t = F.lower(F.trim(text))
    return (F.when(t.isin("true", "1"), F.lit(1))
            .when(t.isin("false", "0"), F.lit(0)))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed feature CSV; fail clearly without the label column.

    Predictors are every column but the label and date; flags become 1/0
    integers and ``season_winter`` is added as 0 when absent.
    """
    header = spark.read.option("header", True).csv(path).columns
    if LABEL not in header:
        raise MissingLabelError(f"feature file {path} has no '{LABEL}' column")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = spark.read.option("header", True).schema(schema).csv(path)
    cols = []
    for c in header:
        if c in FLAG_COLUMNS:
            cols.append(_flag(F.col(c)).alias(c))
        elif c in INT_COLUMNS:
            cols.append(parse_integer(c).cast("int").alias(c))
        elif c in LONG_COLUMNS:
            cols.append(parse_integer(c).alias(c))
        elif c == DATE:
            cols.append(parse_date(c).alias(c))
        elif c in TEXT_COLUMNS:
            cols.append(F.col(c))
        else:
            cols.append(parse_decimal(c).alias(c))
    out = raw.select(*cols)
    if "season_winter" not in header:
        out = out.withColumn("season_winter", F.lit(0))
    return out


def predictors(features: DataFrame) -> list[str]:
    """Predictor columns: everything but the label, the date and the keys."""
    return [c for c in features.columns if c not in (LABEL, DATE, *TEXT_COLUMNS)]


SERIES_SCHEMA = T.StructType([T.StructField("ds", T.StringType()),
                              T.StructField("y", T.StringType())])


def write_series_csv(series: DataFrame, path: str) -> None:
    (series.select(F.date_format("ds", "yyyy-MM-dd").alias("ds"), "y")
     .write.mode("overwrite").option("header", True).csv(path))


def read_series_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed ds,y CSV: real dates and finite numbers only."""
    raw = spark.read.option("header", True).schema(SERIES_SCHEMA).csv(path)
    return (raw.select(parse_date("ds").alias("ds"), parse_decimal("y").alias("y"))
            .na.drop("any"))
