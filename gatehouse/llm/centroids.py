"""Centroid clustering by Lloyd's algorithm, sharded by dimension.

A table of long vectors is cut both ways: into chunks of rows and blocks of columns.  A task
holds one piece and needs only its block's slice of the centroids.  It computes the exact
squared distances within its columns; added up over a chunk's blocks these give the full
distances, and each vector its nearest centroid.  Every block then updates its own slice from
the vectors' new clusters.  All arithmetic is in whole numbers, so results don't depend on how
the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.config import materialize

BLOCK_WIDTH = 32
CHUNK_ROWS = 4_096

#: Vectors with a component of this many steps or more take no part: squared distances
#: between such vectors need not fit into a long.
LARGEST_STEP = 1 << 27


def whole_vector(vector: Column, dimensions: int, steps: int) -> Column:
    """Each component as the whole number of ``1 / steps`` below it; missing for a vector of
    another length, or with a component that is missing, not finite or too large."""
    numbers = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * steps))
    usable = F.forall(vector.cast("array<double>"),
                      lambda x: F.coalesce(F.abs(x * steps) < LARGEST_STEP, F.lit(False)))
    return F.when((F.size(vector) == dimensions) & usable, numbers)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of ``x`` to each centroid, all whole numbers."""
    reach = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0), 1)
    if 4 * x.shape[1] * float(reach) ** 2 < 2**53:  # doubles hold every intermediate value exactly
        x, centroids = x.astype(np.float64), centroids.astype(np.float64)
    squares = np.square(x).sum(axis=1)[:, None] + np.square(centroids).sum(axis=1)
    return (squares - 2 * (x @ centroids.T)).astype(np.int64)


def _one_list(values: pa.Array | np.ndarray) -> pa.Array:
    """A column of one row, the list of ``values``."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _cut(vectors: DataFrame, width: int) -> DataFrame:
    """``vectors`` (``id``, ``v``) as pieces of ``CHUNK_ROWS`` rows by ``width`` columns."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                x = part["v"].flatten().to_numpy().reshape(len(part), -1).astype(np.int32)
                for block in range(0, x.shape[1], width):
                    yield pa.RecordBatch.from_pydict({
                        "chunk": pa.array([chunk], pa.int64()), "block": pa.array([block], pa.int32()),
                        "ids": _one_list(part["id"] if block == 0 else pa.array([], pa.int64())),
                        "x": pa.array([x[:, block:block + width].tobytes()], pa.binary())})
                chunk += 1

    return vectors.mapInArrow(pieces, "chunk bigint, block int, ids array<bigint>, x binary")


def _piece(raw: pa.Scalar, width: int) -> np.ndarray:
    return np.frombuffer(raw.as_py(), np.int32).reshape(-1, width).astype(np.int64)


def nearest_centroids(pieces: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """Per chunk, its vectors' ``cluster`` numbers and squared ``distance``; ties go to the
    smaller number."""
    slices = {block: centroids[:, block:block + width] for block in range(0, centroids.shape[1], width)}
    k = len(centroids)

    @F.arrow_udf("binary")
    def within(block: pa.Array, x: pa.Array) -> pa.Array:
        return pa.array([squared_distances(_piece(raw, slices[number].shape[1]), slices[number]).tobytes()
                         for number, raw in zip(block.to_pylist(), x)], pa.binary())

    def add_blocks(chunk: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), np.int64).reshape(-1, k) for part in chunk["part"])
        cluster = total.argmin(axis=1)
        return pa.table({"chunk": chunk["chunk"][:1], "cluster": _one_list(cluster.astype(np.int32)),
                         "distance": _one_list(total[np.arange(len(total)), cluster])})

    return (pieces.select("chunk", within("block", "x").alias("part")).groupBy("chunk")
            .applyInArrow(add_blocks, "chunk bigint, cluster array<int>, distance array<bigint>"))


def moved_centroids(pieces: DataFrame, nearest: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Each centroid as the componentwise floor of its vectors' mean; one without vectors stays."""
    k, dimensions = centroids.shape

    def add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, raw, labels in zip(batch["block"].to_pylist(), batch["x"], batch["cluster"]):
                x = _piece(raw, min(width, dimensions - block))
                cluster = labels.values.to_numpy()
                sums = np.zeros((k, x.shape[1]), np.int64)
                np.add.at(sums, cluster, x)
                own, column = np.nonzero(sums)
                # The first block also counts the vectors, as one more component.
                sizes = np.bincount(cluster, minlength=k) if block == 0 else np.zeros(k, np.int64)
                filled = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_pydict({
                    "cluster": pa.array(np.concatenate([own, filled]), pa.int32()),
                    "component": pa.array(np.concatenate([column + block, np.full(len(filled), dimensions)]), pa.int32()),
                    "total": pa.array(np.concatenate([sums[own, column], sizes[filled]]))})

    labelled = pieces.join(nearest.select("chunk", "cluster"), "chunk").select("block", "x", "cluster")
    # At most one row per centroid and component comes to the driver.
    sums = np.zeros((k, dimensions + 1), object)
    for cluster, component, total in (
            labelled.mapInArrow(add_rows, "cluster int, component int, total bigint")
            .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect()):
        sums[cluster, component] = int(total)
    moved = centroids.copy()
    filled = np.flatnonzero(sums[:, -1])
    moved[filled] = sums[filled, :-1] // sums[filled, -1:]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, steps: int = 256,
                    seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding",
                    block_width: int = BLOCK_WIDTH) -> DataFrame:
    """Cluster ``vectors`` into ``k`` groups; components count in whole ``1 / steps``.

    The first centroids are the vectors whose ids have the lowest SHA-256 under ``seed``, all
    vectors if there are fewer than ``k``.  After ``rounds`` rounds every vector is assigned once
    more.  Returns per vector its id, ``cluster``, squared ``distance``, the distances' sums
    over its cluster (``cluster_inertia``) and over all (``inertia``), and ``centroid_sha256``.

    Vectors that ``whole_vector`` finds missing take no part.  Repeated rows count each; a row
    without an id is clustered like any other but starts no centroid.  Equal distances go
    to the smaller cluster number.  No vectors give an empty table.
    """
    whole = vectors.select(F.col(id_column).cast("bigint").alias("id"),
                           whole_vector(F.col(vector_column), dimensions, steps).alias("v")).where("v is not null")
    pieces = materialize(_cut(whole, block_width))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = whole.where("id is not null").orderBy(order, "v").limit(k).collect()
    centroids = np.array([row.v for row in first], np.int64).reshape(-1, dimensions)
    if first:
        for _ in range(rounds):
            nearest = materialize(nearest_centroids(pieces, centroids, block_width))
            centroids = moved_centroids(pieces, nearest, centroids, block_width)
        nearest = materialize(nearest_centroids(pieces, centroids, block_width))
    else:
        nearest = pieces.sparkSession.createDataFrame([], "chunk bigint, cluster array<int>, distance array<bigint>")

    found = (pieces.where("block = 0").join(nearest, "chunk")
             .select(F.explode(F.arrays_zip("ids", "cluster", "distance")).alias("found")).select("found.*"))
    # One row per cluster; the sum over all is theirs.
    sizes = {row.cluster: int(row.total) for row in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = pieces.sparkSession.createDataFrame(
        [(cluster, own, sum(sizes.values()),
          hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
         for cluster, own in sizes.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")
            .select(F.col("ids").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia",
                    "centroid_sha256"))
