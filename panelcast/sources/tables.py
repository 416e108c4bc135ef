"""Declared schemas and readers for the input tables.

Every read declares its schema, so no job infers types from the data and a
changed upstream schema fails loudly at the scan.  Only the columns a job
selects are read from parquet (column pruning), and filters on them are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.session import table_path

POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

OBSERVATIONS = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("date", T.StringType()),
    T.StructField("adm2_pcode", T.StringType()),
    T.StructField("adm2_en", T.StringType()),
    T.StructField("n_pixels", T.StringType()),
    T.StructField("rfh", T.StringType()),
    T.StructField("rfh_avg", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("station_id", T.StringType()),
])

DISTRICTS = T.StructType([
    T.StructField("district_code", T.StringType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("adm1_code", T.StringType()),
    T.StructField("geometry", POLYGONS),
    T.StructField("valid_on", T.DateType()),
    T.StructField("area_km2", T.DoubleType()),
])

PREDICTIONS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("district_code", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("district_name", T.StringType()),
    T.StructField("models", T.ArrayType(T.StringType())),
    T.StructField("start_month", T.StringType()),
    T.StructField("end_month", T.StringType()),
    T.StructField("noise_key", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCORERS = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("noise_sd", T.DoubleType()),
    T.StructField("var_amp", T.DoubleType()),
])

SCHEMAS = {
    "observations": OBSERVATIONS,
    "districts": DISTRICTS,
    "predictions": PREDICTIONS,
    "forecast_requests": FORECAST_REQUESTS,
    "scorers": SCORERS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "districts")


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions")


def forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_requests")


def scorers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scorers")
