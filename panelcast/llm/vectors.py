"""Vectors from a column of number arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import table_path


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def complete(vector: str, width: int | None = None):
    """Whether a vector is there, without null, NaN or infinite entries, and as
    long as ``width`` if that is given."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    long_enough = F.size(vector) > 0 if width is None else F.size(vector) == width
    return F.coalesce(long_enough & real, F.lit(False))


def common_width(vectors: DataFrame, vector: str) -> int:
    """The length that most complete vectors have, the smaller one of a tie; 0
    if there is none."""
    top = (vectors.where(complete(vector)).groupBy(F.size(vector).alias("width")).count()
           .orderBy(F.desc("count"), "width").first())
    return top["width"] if top else 0


def matrix(column, width: int) -> np.ndarray:
    """An Arrow column of complete vectors as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
