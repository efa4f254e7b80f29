"""Best-fit packing of documents into fixed-length training sequences.

Documents are tokenised once, in the task that scans them, and cut into pieces
of at most the sequence length.  How to fill sequences depends on the pieces'
lengths alone, so the plan is made for the histogram of lengths, whose size is
bounded by the sequence length however many documents there are:

* pieces above a third of the capacity pair at most twice per sequence, each
  with the largest partner that still fits;
* smaller pieces go, largest first, into the fullest sequence that still has
  room for them, and open new sequences only when none has.

A piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import materialize
from gatehouse.llm.texts import once_per_row
from gatehouse.llm.tokens import read_vocabulary, token_ids

END_ID = 2
CAPACITY = 1024


@dataclass(frozen=True)
class Placement:
    """Where the pieces ``first``, ``first + 1``, ... of one length go.

    ``per_sequence`` of them stand side by side from ``offset`` on in each of
    ``sequences`` consecutive sequences, the first of which is ``sequence``.
    """

    length: int
    first: int
    per_sequence: int
    sequences: int
    sequence: int
    offset: int


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Placements for ``histogram[length]`` pieces of each length."""
    left = {n: count for n, count in histogram.items() if count > 0}
    taken = dict.fromkeys(left, 0)
    placements: list[Placement] = []
    open_runs: list[tuple[int, int, int]] = []  # (room, first sequence, how many), sorted
    total = 0

    def place(length: int, per_sequence: int, sequences: int, sequence: int, offset: int) -> None:
        placements.append(Placement(length, taken[length], per_sequence, sequences, sequence, offset))
        taken[length] += per_sequence * sequences
        left[length] -= per_sequence * sequences

    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    for length in large:
        for partner in large:
            if partner > length or partner + length > capacity or not left[partner]:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                if partner == length:
                    place(length, 2, pairs, total, 0)
                else:
                    place(length, 1, pairs, total, 0)
                    place(partner, 1, pairs, total, length)
                insort(open_runs, (capacity - length - partner, total, pairs))
                total += pairs
            if not left[length]:
                break
        if alone := left[length]:
            place(length, 1, alone, total, 0)
            insort(open_runs, (capacity - length, total, alone))
            total += alone

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while count := left[length]:
            at = bisect_left(open_runs, (length,))
            if at == len(open_runs):
                fit = capacity // length
                room, first, sequences = capacity, total, -(-count // fit)
                total += sequences
            else:
                room, first, sequences = open_runs.pop(at)
            fit = min(room // length, count)
            used = min(sequences, count // fit)
            place(length, fit, used, first, capacity - room)
            if room > fit * length:
                insort(open_runs, (room - fit * length, first, used))
            if used < sequences:
                insort(open_runs, (room, first + used, sequences - used))
    return placements


def _cut(total: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; the first one takes the remainder."""
    first = total % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, total, capacity))]


def _pieces_of(vocabulary: bytes, capacity: int, keep_ids: bool):
    """Column function: a text's pieces, each with its token ids' checksum."""
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kept = [("ids", pa.binary())] if keep_ids else []
    kind = "array<struct<start:bigint,length:bigint,ids_crc32:bigint" + (
        ",ids:binary>>" if keep_ids else ">>")

    @once_per_row(kind)
    def pieces(text: pa.Array) -> pa.Array:
        rows = []
        for value in text:
            ids = np.append(token_ids(value.as_py() or "", vocabulary), END_ID).astype("<u4").tobytes()
            row = []
            for start, length in _cut(len(ids) // 4, capacity):
                own = ids[4 * start:4 * (start + length)]
                piece = {"start": start, "length": length, "ids_crc32": zlib.crc32(own)}
                row.append(piece | {"ids": own} if keep_ids else piece)
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct(fields + kept)))

    return pieces


def _places(placements: Iterable[Placement]):
    """Column function: (length, rank) of a piece to its sequence and offset."""
    table = np.array([[p.length, p.first, p.per_sequence, p.sequence, p.offset]
                      for p in sorted(placements, key=lambda p: (p.length, p.first))],
                     np.int64).reshape(-1, 5)

    @once_per_row("struct<sequence_id:bigint,offset:bigint>")
    def places(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = np.asarray(length, np.int64), np.asarray(rank, np.int64)
        sequence, offset = np.zeros_like(ranks), np.zeros_like(ranks)
        for n in np.unique(lengths):
            own = table[np.searchsorted(table[:, 0], n):np.searchsorted(table[:, 0], n, "right")]
            rows = np.flatnonzero(lengths == n)
            _, first, each, start, at = own[np.searchsorted(own[:, 1], ranks[rows], "right") - 1].T
            nth = ranks[rows] - first
            sequence[rows], offset[rows] = start + nth // each, at + nth % each * n
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)],
                                          ["sequence_id", "offset"])

    return places


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text",
                   keep_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``capacity`` tokens as best fit finds.

    Each text's ids end with ``END_ID``.  Returns a row per piece: the id, the
    piece's number, its ``start`` among the document's ids, its ``length``, the
    CRC-32 of its ids, and its ``sequence_id`` and ``offset`` there; with
    ``keep_ids`` also the ids as little-endian unsigned 32-bit integers.
    Sequences are filled without gaps from offset 0.

    A missing or empty text is the end id alone.  Repeated rows are packed as
    often as they occur, missing ids stay missing.  An empty table gives an
    empty one.  Pieces are ranked per input partition first and the partitions'
    counts are summed up per length, so no length, however common, meets in one
    task.
    """
    pieces = _pieces_of(read_vocabulary(tokenizer_dir), capacity, keep_ids)
    stored = materialize(
        docs.select(F.col(id_column).alias("id"),
                    pieces(F.col(text_column).cast("string")).alias("pieces"))
        .select("id", F.spark_partition_id().alias("part"), F.posexplode("pieces").alias("piece", "p"))
        .select("id", "part", "piece", "p.*", F.monotonically_increasing_id().alias("row")))

    counts = materialize(stored.groupBy("length", "part").agg(F.count("*").alias("pieces")))
    histogram = {n: count for n, count in
                 counts.groupBy("length").agg(F.sum("pieces")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part", "length").orderBy("row")
    ranked = (stored.withColumn("nth", F.row_number().over(within) - 1)
              .join(bases, ["part", "length"])
              .withColumn("rank", F.col("base") + F.col("nth")))
    placed = ranked.withColumn("place", _places(plan_sequences(histogram, capacity))("length", "rank"))
    return placed.select(
        F.col("id").alias(id_column), F.col("piece").cast("int").alias("piece"), "start", "length",
        "ids_crc32", "place.sequence_id", "place.offset", *(["ids"] if keep_ids else []))
