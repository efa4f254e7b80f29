"""Exact top-k search by inner product, pruned with segment statistics.

A vector is split into segments, and each segment described by its mean and by how
far its components deviate from it.  Two vectors' statistics bound how close they can
be (the segment means contribute exactly, the deviations at most the product of their
lengths), so a few numbers per vector rule out most pairs.  Bounds go from one segment
to many; exact products are computed only for what is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (1, 4, 16)
CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
_STRETCH = 1_024


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component as the whole number of ``1 / steps`` below it.

    Missing for a vector that is missing or holds a missing or non-finite component.
    """
    numbers = vector.cast("array<double>")
    usable = F.forall(numbers, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(numbers, lambda x: F.floor(x * steps).cast("double")))


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A row per vector, shorter ones filled up with zeros."""
    column = vectors.combine_chunks()
    if len(column) and (column.value_lengths().to_numpy() == width).all():
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    out = np.zeros((len(column), width))
    for row, vector in zip(out, column):
        row[:len(vector)] = vector.as_py()
    return out


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Per row: scaled segment means, then the segments' deviations.

    The inner product of two rows' statistics is at least that of the rows.
    """
    parts = np.array_split(x, segments, axis=1)
    means = [part.sum(axis=1) / np.sqrt(part.shape[1]) for part in parts]
    spreads = [np.linalg.norm(part - part.mean(axis=1, keepdims=True), axis=1) for part in parts]
    return np.stack(means + spreads, axis=1)


def _products(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers."""
    reach = np.abs(queries).max(initial=0) * np.abs(x).max(initial=0) * max(x.shape[1], 1)
    if reach < 2.0**53:
        return (queries @ x.T).astype(np.int64)
    return queries.astype(np.int64) @ x.astype(np.int64).T


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of each query's ``k`` best rows of ``x``; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    lowest = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), lowest)
    found = np.full((len(queries), k), -1)
    levels = [n for n in SEGMENTS if 2 * n < x.shape[1]]
    query_levels = [segment_statistics(queries, n) for n in levels]
    for start in range(0, len(x), _STRETCH):
        rows, columns = np.arange(len(queries)), np.arange(start, min(len(x), start + _STRETCH))
        for n, statistics in zip(levels, query_levels):
            least = scores[rows, -1]
            bound = statistics[rows] @ segment_statistics(x[columns], n).T
            # Rounding must not rule out a pair whose bound is tight.
            open_pairs = bound * (1 + 1e-9 * np.sign(bound)) + 1e-6 > least[:, None]
            rows, columns = rows[open_pairs.any(axis=1)], columns[open_pairs.any(axis=0)]
            if not rows.size:
                break
        if not rows.size or not columns.size:
            continue
        exact = _products(queries[rows], x[columns])
        exact[query_ids[rows][:, None] == ids[columns][None, :]] = lowest
        better = exact > scores[rows, -1:]
        rows, exact = rows[better.any(axis=1)], exact[better.any(axis=1)]
        # Earlier rows come first among equals, and ids only grow from here on.
        every = np.concatenate([scores[rows], exact], axis=1)
        names = np.concatenate([found[rows], np.broadcast_to(columns, exact.shape)], axis=1)
        top = np.argsort(~every, axis=1, kind="stable")[:, :k]  # ~n falls as n rises
        scores[rows], found[rows] = np.take_along_axis(every, top, 1), np.take_along_axis(names, top, 1)
    number, place = np.nonzero(scores > lowest)
    return number, ids[found[number, place]], scores[number, place]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows of ``vectors`` with the largest inner product.

    Both tables have an id and a vector; components are compared in whole steps
    (see ``whole_steps``), so scores are exact integers.  Returns ``query_id``,
    ``rank`` from 1, the found row's id and the ``score``; equal scores go to the smaller id.
    A query never finds rows of its own id, and finds all others if they are fewer than ``k``.

    Rows without an id or a usable vector take no part.  Shorter vectors count as
    ending in zeros.  Repeated rows can be found repeatedly; a repeated query is asked
    once.  An empty table on either side gives an empty one.

    Queries and rows are dealt into blocks of bounded size, and every block of queries
    meets every block of rows in a task of its own.
    """
    def usable(table: DataFrame) -> DataFrame:
        return (table.select(F.col(id_column).cast("bigint").alias("id"),
                             whole_steps(F.col(vector_column)).alias("v"))
                .where("id is not null and v is not null"))

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("v").alias("v"))
    row_blocks = max(1, -(-vectors.count() // CANDIDATES_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, (F.monotonically_increasing_id() % blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max([1, *(int(n) for side in (left, right)
                          for n in [np.max(side["v"].combine_chunks().value_lengths().to_numpy(), initial=0)])])
        ids = left["id"].to_numpy()
        number, found, scores = best_of_block(ids, _matrix(left["v"], width), right["id"].to_numpy(),
                                              _matrix(right["v"], width), k)
        return pa.table({"query_id": ids[number], "found": found, "score": scores})

    best = (dealt(asked, "q", query_blocks, "r", row_blocks).groupBy("q", "r")
            .cogroup(dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("q", "r"))
            .applyInArrow(search, "query_id bigint, found bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(id_column), "score"))
