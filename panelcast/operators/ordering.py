"""Numbering rows in a global order without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  For
tables that grow with the data (one row per district, per request, ...) we
instead range-partition on the ordering, checkpoint so the partition of each
row is fixed even if a task is recomputed, count rows per partition, and add
each partition's offset (a prefix sum over one row per partition) to a
row number computed inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import shared_dir

_PID = "_range_part"


def range_partitions(df: DataFrame, partitions: int | None = None) -> int:
    """How many partitions rows are dealt out to: the shuffle's number, unless given."""
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1.. in ``order`` over the whole table, distributed.

    ``order`` must be a total order (add a unique key as the last tie breaker)
    for the numbering to be repeatable.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(range_partitions(df, partitions), *order)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not the data.
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(_PID).orderBy(*order))
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col("_offset") + local).cast("long"))
            .drop(_PID, "_offset"))


def global_prefix_sum(df: DataFrame, order: Sequence[Column], value: str,
                      name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows strictly before each row."""
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(range_partitions(df, partitions), *order)
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy(_PID).agg(F.sum(value).alias("_s"))
    offsets = sizes.select(
        _PID, (F.sum("_s").over(Window.orderBy(_PID)) - F.col("_s")).alias("_offset"))
    before = F.coalesce(F.sum(value).over(
        Window.partitionBy(_PID).orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ranged.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_offset") + before)
            .drop(_PID, "_offset"))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row result (a global count, a packed list of
    model parameters) on every row of ``df`` as scalar subqueries: computed
    once, shipped to every task as a value, with no join."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})
