"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import new_output_dir, table_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read.  The shuffle files
    behind the table are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def arrow_rows(rows: list[tuple], fields: str):
    """An Arrow batch of ``rows``; ``fields`` lists "name type" pairs.  Integers
    stay exact beside nulls, which they don't in a pandas column."""
    import pyarrow as pa

    kinds = {"long": pa.int64(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "int": pa.int32(), "boolean": pa.bool_()}
    pairs = [f.split() for f in fields.split(", ")]
    columns = zip(*rows) if rows else [()] * len(pairs)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, pairs)],
        names=[name for name, _ in pairs])
