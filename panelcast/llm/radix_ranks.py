"""Ranks of all rows of a large table by a distributed radix sort.

Rows are ordered by one digit of their key at a time, the lowest first.  Each pass
is a counting sort: rows are counted by digit and block, running sums over these
counts give every digit of every block its first destination, and rows with one
digit go there in the order that they have.  A block holds a bounded number of rows,
so no key, however common, meets in one task.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import stored

#: Bits of a digit, and rows of a block.
DIGIT_BITS, BLOCK = 11, 1 << 16


def _pass(rows: DataFrame, key: str, least: int, shift: int) -> DataFrame:
    """``rows`` placed anew by the digit of ``key`` that starts at bit ``shift``."""
    rows = rows.withColumns({
        "digit": F.shiftright(F.col(key) - least, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int"),
        "block": F.shiftright("place", BLOCK.bit_length() - 1)})
    counts = stored(rows.groupBy("digit", "block").agg(F.count("*").alias("n")), "digit-counts")
    totals = {r["digit"]: r["n"] for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect()}
    starts = dict(zip(sorted(totals), accumulate((totals[d] for d in sorted(totals)), initial=0)))
    of_digit = F.array(*(F.lit(starts.get(d, 0)).cast("long") for d in range(1 << DIGIT_BITS)))
    before = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("digit", "block", (
        of_digit[F.col("digit")] + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("first"))
    within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
    placed = rows.withColumn("within", within).join(firsts, ["digit", "block"])
    return stored(placed.withColumn("place", F.col("first") + F.col("within") - 1).drop(
        "digit", "block", "first", "within"), "placed-rows")


def with_ranks(rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, in the rising order of integer columns.

    ``keys`` are long columns without nulls, the most important one first.  Rows that
    are equal in all of them follow each other in any order.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "rows-to-rank")
    ranges = rows.agg(*(f(k).alias(f"{name}_{i}") for i, k in enumerate(keys)
                        for name, f in (("low", F.min), ("high", F.max)))).first()
    if ranges["low_0"] is None:
        return rows.withColumn(rank, F.col("place")).drop("place")
    passes = [(key, ranges[f"low_{i}"], shift) for i, key in reversed(list(enumerate(keys)))
              for shift in range(0, max(1, (ranges[f"high_{i}"] - ranges[f"low_{i}"]).bit_length()), DIGIT_BITS)]
    for key, least, shift in passes:
        rows = _pass(rows, key, least, shift)
    return rows.withColumn(rank, F.col("place") + 1).drop("place")
