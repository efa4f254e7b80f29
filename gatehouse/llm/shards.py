"""Token shards in training order.

A training run reads its sequences in a random order, and many times, so the
order is made once, on disk: a keyed permutation gives every sequence its slot,
and consecutive slots stand one after the other in files of a fixed record
size.  A reader then streams files from front to back, and one that was
interrupted finds slot ``n`` by division.

The permutation is a Feistel network over the smallest even number of bits that
holds the number of sequences; results beyond that number are permuted again
until they fall inside (cycle walking).  It needs no table and no sort key: any
task can compute any sequence's slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.tokens import read_vocabulary, token_ids

ROUNDS = 6
RECORD_END = "\0\0"


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slot of each index: a permutation of 0 .. ``size`` - 1 chosen by ``key``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & low
        for number in range(ROUNDS):
            salt = np.uint64((key * 0x9E3779B97F4A7C15 + number * 0xD1B54A32D192ED03) % 2**64)
            mixed = (right ^ salt) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & low)
        return (left << half) | right

    slots = once(index.astype(np.uint64))
    while (outside := np.flatnonzero(slots >= np.uint64(size))).size:
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


def _cut(batches: Iterator[pa.RecordBatch], vocabulary: bytes, length: int,
         end_id: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Join a partition's texts and cut them: (number, tokens, ids) of each sequence."""
    number, rest = 0, np.zeros(0, "<u2")
    for batch in batches:
        parts = [rest]
        for text in batch.column(0):
            parts += [token_ids(text.as_py() or "", vocabulary).astype("<u2"), np.array([end_id], "<u2")]
        joined = np.concatenate(parts)
        whole = len(joined) // length * length
        rest = joined[whole:].copy()
        for ids in joined[:whole].reshape(-1, length):
            yield number, length, ids
            number += 1
    if len(rest):
        yield number, len(rest), np.pad(rest, (0, length - len(rest)), constant_values=end_id)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1024)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*part), schema.types)], schema=schema)


@dataclass(frozen=True)
class Part:
    """What an input partition was cut into when its sequences were counted."""

    first: int
    sequences: int
    checksum: int


@dataclass(frozen=True)
class ShardSet:
    """Written shards: their folder, record length in tokens, and records per shard."""

    folder: str
    length: int
    per_shard: int

    @property
    def stride(self) -> int:
        """Bytes from one record to the next: the ids and a two-byte end mark."""
        return 2 * self.length + len(RECORD_END)

    def read(self, spark: SparkSession, first: int = 0, last: int | None = None) -> DataFrame:
        """``slot`` and ``ids`` of the slots from ``first`` to before ``last``.

        Only the shards that hold them are opened.
        """
        shards = spark.read.format("binaryFile").load(self.folder)
        wanted = F.col("shard") >= first // self.per_shard
        if last is not None:
            wanted &= F.col("shard") <= max(last - 1, 0) // self.per_shard
        records = shards.where(wanted).select(
            "shard", "content", F.explode(F.sequence(
                F.lit(0), (F.length("content") / self.stride).cast("int") - 1)).alias("nth"))
        slots = records.select(
            (F.col("shard").cast("long") * self.per_shard + F.col("nth")).alias("slot"),
            F.substring("content", F.col("nth") * self.stride + 1, F.lit(2 * self.length)).alias("ids"))
        kept = slots.where(F.col("slot") >= first)
        return kept if last is None else kept.where(F.col("slot") < last)


def write_training_order(docs: DataFrame, folder: str, tokenizer_dir: str, length: int = 1024,
                         per_shard: int = 4096, key: int = 1, end_id: int = 50256,
                         text_column: str = "text") -> tuple[ShardSet, DataFrame]:
    """Tokenise all texts and write them as fixed-length records in training order.

    Texts, each ended by ``end_id``, are joined within an input partition and
    cut into ``length`` ids; a partition's last sequence is filled up with
    ``end_id``.  ``folder`` must be new: below it, ``sequences`` describes them and
    ``shards`` holds ``per_shard`` records in each ``shard=N``.  Ids are little-endian
    unsigned 16-bit integers.

    The permutation needs the number of sequences first, so texts are tokenised
    twice, which costs less than keeping all ids in between.  ``docs`` has to give each
    task the same rows both times, as tables that are read from files do; a task that
    sees others fails instead of writing them.

    Each of the session's shuffle partitions writes a range of shards, one after the other.

    Returns the shards and a manifest with a row per sequence: ``sequence_id``,
    ``slot``, ``shard``, ``byte_offset`` in it, ``n_tokens`` without filling and
    ``ids_crc32`` of the record's ids.  A missing text counts as empty and gives
    its end id; repeated rows are written as often as they occur; an empty table
    gives no shards and an empty manifest.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(tokenizer_dir)
    texts = docs.select(F.col(text_column).cast("string"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        yield from _in_batches(
            ((part, number, tokens, zlib.crc32(ids)) for number, tokens, ids in
             _cut(batches, vocabulary, length, end_id)),
            pa.schema({"part": pa.int32(), "number": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()}))

    (texts.mapInArrow(describe, "part int, number bigint, n_tokens bigint, ids_crc32 bigint")
     .write.parquet(f"{folder}/sequences"))
    described = spark.read.parquet(f"{folder}/sequences")
    # One row per input partition, as many as Spark's own scheduler holds.
    parts: dict[int, Part] = {}
    total = 0
    for part, sequences, checksum in (described.groupBy("part").agg(
            F.count("*"), F.sum((F.col("ids_crc32") * (F.col("number") + 1)).cast("decimal(38,0)")))
            .orderBy("part").collect()):
        parts[part] = Part(total, sequences, int(checksum))
        total += sequences

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = parts.get(TaskContext.get().partitionId(), Part(0, 0, 0))
        slots = permute(np.arange(known.first, known.first + known.sequences), total, key)

        def placed() -> Iterator[tuple]:
            sequences = checksum = 0
            for number, _, ids in _cut(batches, vocabulary, length, end_id):
                sequences, checksum = sequences + 1, checksum + zlib.crc32(ids) * (number + 1)
                if sequences <= known.sequences:
                    slot = int(slots[number])
                    yield slot // per_shard, slot, ids.tobytes()
            if (sequences, checksum) != (known.sequences, known.checksum):
                raise RuntimeError("the documents changed, or came in another order, while they were written")

        yield from _in_batches(placed(), pa.schema({"shard": pa.int32(), "slot": pa.int64(), "ids": pa.binary()}))

    shards = ShardSet(f"{folder}/shards", length, per_shard)
    if total:
        count = -(-total // per_shard)
        tasks = min(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
        (texts.mapInArrow(place, "shard int, slot bigint, ids binary")
         .repartitionById(tasks, F.floor(F.col("shard").cast("long") * tasks / count).cast("int"))
         .sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string").alias("ids"))
         .write.partitionBy("shard").option("lineSep", RECORD_END).text(shards.folder))

    @F.arrow_udf(T.LongType())
    def slot_of(index: pa.Array) -> pa.Array:
        return pa.array(permute(np.asarray(index, np.int64), total, key))

    firsts = spark.createDataFrame([(part, known.first) for part, known in parts.items()], "part int, first bigint")
    manifest = (described.join(F.broadcast(firsts), "part")
                .withColumn("sequence_id", F.col("first") + F.col("number"))
                .withColumn("slot", slot_of("sequence_id")))
    return shards, manifest.select(
        "sequence_id", "slot", F.floor(F.col("slot") / per_shard).cast("int").alias("shard"),
        (F.col("slot") % per_shard * shards.stride).alias("byte_offset"), "n_tokens", "ids_crc32")
