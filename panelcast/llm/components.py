"""Connected components of a link table, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import stored


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node among them and itself.

    With ``larger_only`` the larger neighbours are tied, else the smaller ones
    and the node itself.  ``links`` holds (a, b) with a > b.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    tied = around.join(least, "a")
    if larger_only:
        out = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") > F.col("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of integer nodes, in either order; links to itself
    and repeated ones do no harm.  Returns (node, component) for every node with
    a link to another.  Stars around larger and smaller neighbours alternate
    until nothing changes; each round is a few joins over the links.
    """
    x, y = links.columns
    links = stored(links.where(F.col(x) != F.col(y)).select(
        F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        links = stored(_star(_star(links, True), False), "links")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
