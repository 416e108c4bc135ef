"""Stored tables that jobs update: partitioned parquet folders on any file system.

Two kinds of update, both safe to run again:

* :func:`append_new_lines` adds the lines of a delivery that the table doesn't have
  yet, so a repeated load adds nothing and one after a stop adds the rest;
* :func:`replace_partitions` rewrites the partitions that its rows fall in and leaves
  all others alone (Spark's dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINE = ["file_id", "line_no"]


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``; no rows before its first write."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_new_lines(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append the delivered lines that the table at ``path`` doesn't hold.

    Only lines of files that are delivered again are compared one by one.  The lines of
    a partition are gathered first, or every task would write a file for each of them.
    """
    if path_exists(rows.sparkSession, path):
        stored = read_stored(rows.sparkSession, path, rows.schema)
        known = stored.select(*LINE).join(rows.select("file_id").distinct(), "file_id", "left_semi")
        rows = rows.join(known, LINE, "left_anti")
    if partition_by:  # large partitions are split over tasks and small ones share a task
        rows = rows.hint("rebalance", *map(F.col, partition_by))
    rows.write.mode("append").partitionBy(*partition_by or []).parquet(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Write ``rows`` in place of the partitions that they fall in.

    ``rows`` must not be read from ``path`` itself; checkpoint them first.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
