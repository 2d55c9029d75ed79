"""Connected components of a graph given as a table of links.

Every round hangs the neighbours of each node on the smallest of them, first the
larger ones, then the smaller ones, so that each component becomes a star around
its smallest node within a logarithmic number of rounds. Rounds are written to the shared
scratch folder. Minima are pre-aggregated, so a node with very many links does
not gather them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: bigint) to one row per linked node: ``node`` and ``root``, the smallest node it reaches.

    Links of a node with itself and null ends are ignored; nodes without links do not appear.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                   .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = _fingerprint(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.select("node", "root").union(edges.select("root", "node")).toDF("hub", "near")
    least = both.groupBy("hub").agg(F.min("near").alias("low")).select(
        F.col("hub").alias("center"), F.least("hub", "low").alias("low"))
    return (both.where(F.col("near") > F.col("hub")).join(least, F.col("hub") == F.col("center"))
            .select(F.col("near").alias("node"), F.col("low").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("low")).withColumnRenamed("node", "center")
    moved = edges.join(least, F.col("node") == F.col("center")).where(F.col("root") != F.col("low")).select(
        F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(least.select("center", "low")).distinct()
