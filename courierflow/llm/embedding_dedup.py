"""Find near-duplicate embeddings: pairs with the same label and a cosine of at least a threshold.

Spherical k-means splits the unit sphere into cells, and vectors are compared within cells by
blocked matrix products in double precision. A vector near the border of a cell also visits
the neighbouring cells of lower number. With the full margin no pair is missed: if two linked vectors
live in different cells, each is nearer to the plane between these than the two are to each other.

Equal vectors are compared once and counted as often as they occur. Cells of any size are cut into
blocks, and every two blocks meet in one task; only counts and links that connect a block's groups leave it.

The centres are fitted on a bounded sample (``SAMPLE_ROWS``), which affects speed alone. Edge cases: a vector
that is null, zero or has a null or non-finite component, and one without a label, is linked with nothing and stands
for itself; vectors of different lengths are never linked; repeated rows are duplicates of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.components import connected_components
from courierflow.llm.scratch import stored

THRESHOLD = 0.98
SAMPLE_ROWS = 20_000
ROWS_PER_CELL = 8_192
MAX_CELLS = 1_024
BLOCK_ROWS = 1_024
#: Vectors that are placed in cells at a time; each may leave as many copies as it visits cells.
PLACED_ROWS = 1_024


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    # Scaling first keeps squares of very large or small components finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors."""
    rng = np.random.default_rng(0)
    centers = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centers)
    return centers


def distances(centers: np.ndarray) -> np.ndarray:
    """The distance of every two centres."""
    return np.stack([np.linalg.norm(centers - center, axis=1) for center in centers])


def visits(vectors: np.ndarray, centers: np.ndarray, apart: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether the cell is the row's own, for every cell that a vector takes part in.

    ``apart`` holds the distances of the centres."""
    near = vectors @ centers.T
    home = near.argmax(axis=1)
    to_plane = near[np.arange(len(near)), home][:, None] - near
    inside = (to_plane <= margin * apart[home] + 1e-9) & (np.arange(len(centers)) < home[:, None])
    inside[np.arange(len(near)), home] = True
    rows, cells = np.nonzero(inside)
    return rows, cells, cells == home[rows]


def _matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _fit_centers(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each length of vectors."""
    counts = {r["dim"]: r["n"] for r in vectors.groupBy("dim").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    draw = F.pmod("key", F.lit(1_000_000)) / 1_000_000
    sample = vectors.where(draw < SAMPLE_ROWS / max(total, 1)).select("dim", "vector").toArrow()
    centers = {}
    for dim, rows in counts.items():
        own = sample.filter(pc.equal(sample["dim"], dim))["vector"]
        cells = min(MAX_CELLS, -(-rows // ROWS_PER_CELL))
        centers[dim] = spherical_kmeans(unit(_matrix(own, dim)), cells) if len(own) else np.eye(1, dim)
    return centers


def linked_in_block(table: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks of a cell, or one with itself.

    Returns the linked vectors, how many rows each is linked with here, and a vector of its group.
    """
    dim = table["dim"][0].as_py()
    keys, copies = table["key"].to_numpy(), table["copies"].to_numpy()
    own, at_home = table["own"].to_numpy(), table["home"].to_numpy(zero_copy_only=False)
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    vectors = unit(_matrix(table["vector"], dim))
    a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
    near = (vectors[a] @ vectors[b].T >= threshold) & (at_home[a][:, None] | at_home[b][None])
    if low == high:
        near = np.triu(near, 1)
    i, j = np.nonzero(near)
    i, j = a[i], b[j]
    links = np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
    group = np.arange(len(keys))
    while True:
        before = group.copy()
        least = np.minimum(group[i], group[j])
        np.minimum.at(group, i, least)
        np.minimum.at(group, j, least)
        group = group[group]
        if (group == before).all():
            break
    found = np.flatnonzero(links)
    return pa.table({"key": keys[found], "links": links[found].astype(np.int64), "near": keys[group[found]]})


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = THRESHOLD, margin: float | None = None) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` (other rows linked with it) and ``component``, the smallest id it reaches.

    ``margin`` is the distance from a cell's border within which vectors are compared across it;
    by default it is wide enough to miss nothing.
    """
    margin = float(np.sqrt(2 - 2 * threshold)) if margin is None else margin
    usable = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("label", "vector")))
    vectors = stored(rows.where("key IS NOT NULL").groupBy("key").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
        .withColumn("dim", F.size("vector")))
    # At most MAX_CELLS centres for each length of vectors.
    fitted = {dim: (c, distances(c)) for dim, c in _fit_centers(vectors).items()}
    centers = rows.sparkSession.sparkContext.broadcast(fitted)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PLACED_ROWS):
                part = batch.slice(start, PLACED_ROWS)
                dims = part.column("dim").to_numpy()
                for dim in np.unique(dims).tolist():
                    own = part.take(pa.array(np.flatnonzero(dims == dim)))
                    row, cell, home = visits(unit(_matrix(own.column("vector"), dim)), *centers.value[dim], margin)
                    placed = own.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [*placed.columns, pa.array(cell.astype(np.int32)), pa.array(home)],
                        [*placed.schema.names, "cell", "home"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", cell int, home boolean"
    placed = vectors.mapInArrow(place, schema)
    cell = ["label", "dim", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    pairs = placed.join(blocks, cell).withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).select(
        *cell, "key", "vector", "copies", "home", "own", F.explode(F.expr("sequence(0, int(blocks) - 1)")).alias("other"))
    pairs = pairs.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    found = stored(pairs.groupBy(*cell, "low", "high").applyInArrow(
        lambda table: linked_in_block(table, threshold), "key bigint, links bigint, near bigint"))
    groups = connected_components(found.select("key", "near")).toDF("node", "root")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = vectors.select("key", "copies").join(links, "key", "left").join(groups, F.col("key") == F.col("node"), "left")
    known = known.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("root", "key").alias("group"))
    named = rows.select("id", "key").join(known, "key", "left")
    least = named.where("key IS NOT NULL").groupBy("group").agg(F.min("id").alias("component"))
    return named.join(least, "group", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))
