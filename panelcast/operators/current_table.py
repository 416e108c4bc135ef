"""The stored table of current readings, partitioned by year.

A merge reads and rewrites only the years that its lines fall in.  Merging is a
maximum over the arrival of lines, so repeating a merge, after a stop or because a
stream replays a batch, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import readings as R
from panelcast.session import checkpointed
from panelcast.sources.stored import path_exists, read_stored, replace_partitions
from panelcast.sources.tables import OBSERVATIONS

YEAR = "reading_year"


def _by_year(readings: DataFrame) -> DataFrame:
    return readings.withColumn(YEAR, F.year("date"))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored readings; None before the first merge."""
    if not path_exists(spark, table_dir):
        return None
    no_lines = R.typed_lines(spark.createDataFrame([], OBSERVATIONS))
    return read_stored(spark, table_dir, _by_year(R.current_from_lines(no_lines)).schema)


def merge_lines(raw: DataFrame, table_dir: str) -> None:
    """Merge delivered lines into the table at ``table_dir``.

    The merged years are stored before any file of the table is replaced.  A stop
    while Spark moves the finished files into place can leave a year out; merging
    the feed once more restores it.
    """
    lines = R.typed_lines(raw)
    stored = read_current(raw.sparkSession, table_dir)
    if stored is None:
        merged = _by_year(R.current_from_lines(lines))
    else:
        years = [r[0] for r in lines.select(F.year("date")).distinct().collect()]
        touched = F.col(YEAR).isin([y for y in years if y is not None])
        if None in years:
            touched = F.coalesce(touched, F.lit(True))
        merged = checkpointed(_by_year(R.merge_current(stored.filter(touched), lines)))
    # large years are split over tasks and small ones share a task
    replace_partitions(merged.hint("rebalance", F.col(YEAR)), table_dir, YEAR)
