"""Groups of similar embeddings by an exact metric range join.

Two unit vectors have a cosine of at least c if their distance is at most
sqrt(2 - 2c), the range.  Pivots, far from each other, split the vectors into cells:
a vector is at home in the cell of its nearest pivot.  By the triangle inequality a
vector can only have a partner in another cell if it lies no further from that cell's
pivot than the range and the cell's radius together, and if the plane half-way
between the two pivots is within range.  Vectors visit those cells as well, each pair
of cells in one direction, so that every pair within range meets in exactly one cell.

Cells are joined independently, in blocks of bounded size.  A block returns counts
for each vector and the few links that connect what it has found, never all pairs.
Equal vectors are joined as one.

Where vectors have no clusters, hardly any cell can be ruled out; the work then
grows with the square of the number of different vectors, as for any exact join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.tables import stored
from panelcast.llm.vectors import common_width, complete, matrix, read_embeddings
from panelcast.session import ship_package

#: Different vectors that one side of a comparison holds at most, on average.
BLOCK = 16_384
#: Cells at least, so that small tables are joined in parallel too; there are more
#: with the square root of the number of vectors.
CELLS = 24
#: Vectors from which each pivot is chosen.
CHOICE = 16
#: Rounding of single precision; closer calls are decided in double precision.
NEARLY = 1e-5
#: Added to distances, so that rounding never rules out a cell.
SLACK = 1e-6


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one, also for entries whose squares a double can't hold."""
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(some: np.ndarray, count: int) -> np.ndarray:
    """Rows that lie far from each other: each next one is the furthest from those
    before it."""
    chosen, gap = [0], np.full(len(some), np.inf)
    while len(chosen) < min(count, len(some)):
        gap = np.minimum(gap, 2 - 2 * some @ some[chosen[-1]])
        chosen.append(int(gap.argmax()))
    return some[chosen]


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))


def _cell_sizes(vectors: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """The largest distance of a vector at home in each cell from its pivot."""
    import pyarrow as pa

    def run(batches: Iterator) -> Iterator:
        radius = np.full(len(pivots), -1.0)
        for batch in batches:
            away = _distances(_unit(matrix(batch.column(0), pivots.shape[1])), pivots)
            nearest = away <= away.min(1, keepdims=True) + SLACK
            np.maximum(radius, np.where(nearest, away, -1).max(0), out=radius)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pivots))), pa.array(radius)],
                                         names=["cell", "radius"])

    found = vectors.select("vector").mapInArrow(run, "cell long, radius double").groupBy("cell").agg(
        F.max("radius").alias("radius")).orderBy("cell").toPandas()
    return found["radius"].to_numpy()


def _placed(vectors: DataFrame, pivots: np.ndarray, reach: float) -> DataFrame:
    """``vectors`` with their own cell and the cells that they visit."""
    import pyarrow as pa

    radius, count = _cell_sizes(vectors, pivots), len(pivots)
    between = _distances(pivots, pivots)
    steps = (np.arange(count) - np.arange(count)[:, None]) % count
    # of two cells, vectors of one visit the other; opposite ones go by number
    onward = (steps > 0) & ((2 * steps < count) | ((2 * steps == count) & (np.arange(count) < count // 2)))

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            away = _distances(_unit(matrix(batch.column("vector"), pivots.shape[1])), pivots)
            home = away.argmin(1)
            nearest = away[np.arange(len(home)), home][:, None]
            to_plane = (away ** 2 - nearest ** 2) / np.maximum(2 * between[home], 1e-12)
            visits = onward[home] & (away <= radius + reach) & (to_plane <= reach)
            ends = np.append(0, np.cumsum(visits.sum(1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.nonzero(visits)[1], pa.int32()))],
                names=[*batch.schema.names, "cell", "visits"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return stored(vectors.mapInArrow(run, f"{fields}, cell int, visits array<int>"), "placed-vectors")


def _blocks(placed: DataFrame) -> DataFrame:
    """A row for each vector and comparison that it takes part in: cell, the blocks
    ``low`` and ``high`` that are compared, and ``block``, its own."""
    cells = placed.groupBy("cell").agg(F.count("*").alias("homes")).join(
        placed.select(F.explode("visits").alias("cell")).groupBy("cell").agg(F.count("*").alias("guests")),
        "cell", "left")
    cells = cells.select("cell", F.ceil(F.col("homes") / BLOCK).cast("int").alias("own"),
                         F.ceil(F.coalesce("guests", F.lit(0)) / BLOCK).cast("int").alias("other"))
    spread = F.xxhash64("set_id")
    home = placed.drop("visits").join(cells, "cell").withColumn("block", F.pmod(spread, "own").cast("int"))
    home = home.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("own") + F.col("other") - 1)))
    guest = placed.withColumn("cell", F.explode("visits")).drop("visits").join(cells, "cell").withColumn(
        "block", (F.col("own") + F.pmod(spread, "other")).cast("int"))
    guest = guest.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("own") - 1)))
    return home.unionByName(guest).select(
        "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
        "block", "set_id", "vec_id", "copies", "vector")


def _connect(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray,
             parts: np.ndarray) -> list[tuple[int, int]]:
    """Links of a table that connect all that its links connect.

    ``rows`` and ``columns`` number the vectors of the table; ``parts`` holds the
    part that each vector belongs to so far, and is updated.
    """
    out = []
    for row, found in zip(rows, linked):
        there = columns[found]
        there = there[parts[there] != parts[row]]
        for part, at in zip(*np.unique(parts[there], return_index=True)):
            out.append((row, there[at]))
            parts[parts == part] = parts[row]
    return out


def _compare(cosine: float, step: int = 512):
    """Compares two blocks, or one with itself.

    Returns (set_id, 0, number of vectors linked with it), and (vec_id, vec_id, 0)
    for links that connect all vectors found.
    """
    def run(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        alone = key[1] == key[2]
        members = members.sort_values("block", kind="stable")
        rows = _unit(np.array(members["vector"].tolist(), np.float64))
        single, copies = rows.astype(np.float32), members["copies"].to_numpy(np.float64)
        numbers = np.arange(len(rows))
        cut = len(rows) if alone else int((members["block"] == key[1]).sum())
        columns = numbers if alone else numbers[cut:]
        counts, parts, links = np.zeros(len(rows)), numbers.copy(), []
        for k in range(0, cut, step):
            near = single[k:min(k + step, cut)] @ single[columns[0]:].T if len(columns) else np.zeros((0, 0))
            linked = near >= cosine - NEARLY
            some = np.flatnonzero(linked.any(1))
            linked, near, at = linked[some], near[some], some + k
            i, j = np.nonzero(linked & (near <= cosine + NEARLY))
            for p in range(0, len(i), 50_000):
                a, b = i[p:p + 50_000], j[p:p + 50_000]
                linked[a, b] = np.einsum("ij,ij->i", rows[at[a]], rows[columns[b]]) >= cosine
            if alone:
                linked[np.arange(len(at)), at] = False
            else:
                counts[columns] += copies[at] @ linked
            counts[at] += linked @ copies[columns]
            links += _connect(linked, at, columns, parts)
        ids, has = members["vec_id"].to_numpy(), np.flatnonzero(counts)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pd.DataFrame({
            "a": np.concatenate([members["set_id"].to_numpy()[has], ids[a]]),
            "b": np.concatenate([np.zeros(len(has), np.int64), ids[b]]),
            "n": np.concatenate([counts[has], np.zeros(len(a))]).astype(np.int64)})

    return run


def similar_vector_groups(vectors: DataFrame, cosine: float = 0.95, row_id: str = "vec_id",
                          vector: str = "embedding") -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine`` (above 0).

    Returns a row for each input row: ``row_id``, ``n_links`` (other rows linked
    with it directly), ``component_id`` (the smallest id that links lead to, its own
    included) and ``kept`` (true for that one).

    Vectors that are null, zero, hold null or non-finite entries or have another
    length than most are linked with nothing.  Repeated rows are linked like any
    equal vectors; rows that share an id share a component.  Rows without an id
    have no component, are linked with nothing and are kept.  Further columns are
    ignored; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    width = common_width(vectors, vector)
    all_rows = vectors.select(F.col(row_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    usable = complete("vector", width) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = all_rows.where(usable)
    different = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                       .withColumn("set_id", F.monotonically_increasing_id()), "different-vectors")
    count = max(CELLS, int(different.count() ** 0.5 / 16))
    some = different.select("vector").orderBy(F.xxhash64("vector")).limit(CHOICE * count).toPandas()["vector"]
    alone = all_rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"))
    if len(some):
        pivots = _pivots(_unit(np.array(some.tolist(), np.float64)), count)
        placed = _placed(different, pivots, (2 - 2 * cosine) ** 0.5 + SLACK)
        found = stored(_blocks(placed).groupBy("cell", "low", "high").applyInPandas(
            _compare(cosine), "a long, b long, n long"), "links-in-cells")
        others = found.where("n > 0").groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n"))
        sets = different.join(others, "set_id", "left").select(
            "vector", F.col("vec_id").alias("first"),
            (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"))
        linked = stored(rows.join(sets, "vector").select("vec_id", "first", "n_links"), "linked-vectors")
        components = connected_components(found.where("n = 0").select("a", "b").union(
            linked.select("vec_id", "first")))
        alone = linked.select("vec_id", "n_links").union(alone).join(
            components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
    else:
        alone = alone.withColumn("component", F.lit(None).cast("long"))
    own = F.coalesce("component", "vec_id")
    return alone.select(F.col("vec_id").alias(row_id), "n_links", own.alias("component_id"),
                        F.coalesce(F.col("vec_id") == own, F.lit(True)).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of the embeddings table linked by a cosine of 0.95 or more."""
    return similar_vector_groups(read_embeddings(spark, tables_dir))
