"""Importance resampling: draw the documents that look most like a target corpus.

Words and runs of words are hashed into buckets and counted in all documents and in all
target texts.  A bucket's gain says how much more common it is in the target; a document's
weight is the sum of gains over its features.  Adding Gumbel noise to the weights and taking
the highest scores draws without replacement in proportion to the weights' exponentials.

The lowest drawn score is found by counting: the interval that holds it is halved until one
value is left, ten halvings per pass over the stored scores.  Documents are never sorted as a
whole; only the drawn ones are, to rank them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import materialize
from gatehouse.llm.texts import each_text, once_per_row

BUCKETS = 10_000
MIN_WORDS = 20

#: Gains, weights and scores are whole thousandths of a natural logarithm.
UNIT = 1_000

#: Parts that one counting pass cuts the interval into: ten halvings.
_PARTS = 1 << 10

# Letters A-Z become lower case; everything in ASCII but letters and digits separates words.
_PLAIN = bytes(code if code > 127 or chr(code).isalnum() else 32 for code in bytes(range(256)).lower())


def features(raw: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a whole text in UTF-8, and the bucket of each run of one to three words."""
    words = raw.translate(_PLAIN).split()
    n = len(words)
    spaced = [b" " + word for word in words]
    # A checksum can be carried on, so a longer run costs only its last word.
    single = list(map(crc32, words))
    double = list(map(crc32, spaced[1:], single))
    triple = list(map(crc32, spaced[2:], double))
    return n, np.array(single + double + triple, np.int64) % BUCKETS


def bucket_counts(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each bucket occurs in all ``texts``, repeated features and rows included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for raw in each_text(batch.column(0)):
                total += np.bincount(features(raw)[1], minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int32()), "n": pa.array(total[filled])})

    found = (texts.select(F.col(text_column).cast("string")).mapInArrow(count, "bucket int, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its smoothed share in the target over that in the source."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(UNIT * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(row_id: int, seed: int) -> int:
    """Gumbel noise that depends on nothing but the seed and the id."""
    h = int(hashlib.sha256(f"{seed}:{row_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((h + 0.5) / 2**32)))


def highest_values(rows: DataFrame, value: Column, k: int) -> tuple[int, int] | None:
    """The ``k``-th highest ``value`` of ``rows``, and how many rows lie above it.

    None if there are fewer than ``k`` rows with a value, or none are asked for.
    """
    values = rows.select(value.cast("decimal(38,0)").alias("value")).where("value is not null")
    low, high, n = values.agg(F.min("value"), F.max("value"), F.count("*")).first()
    if not 0 < k <= n:
        return None
    low, high, above = int(low), int(high), 0
    while low < high:
        width = -(-(high - low + 1) // _PARTS)
        part = F.expr(f"int((value - {low}BD) div {width}BD)")
        counts = dict(values.where(F.col("value").between(low, high)).groupBy(part).count().collect())
        for number in sorted(counts, reverse=True):
            if above + counts[number] >= k:
                break
            above += counts[number]
        low, high = low + number * width, min(high, low + (number + 1) * width - 1)
    return low, above


def _ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their ``rank`` from 1 in ``order``; each task sorts one range of them."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)
    # One row per task; the ids within a task count up from the task's number times 2^33.
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task")) - F.col("n")
    return (placed.withColumn("task", task).join(F.broadcast(sizes.select("task", before.alias("before"))), "task")
            .withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1)
            .drop("task", "place", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
             min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` percent of ``docs``, preferring those that resemble ``target``.

    Returns for every row its id, ``n_features``, ``weight``, ``score`` and, if it is drawn,
    its ``rank`` from 1 by falling score; ties go to the smaller id.  Only documents of at
    least ``min_words`` words can be drawn, and ``percent`` is of their number, rounded down.

    A missing text is an empty one: it has weight 0.  A row without an id has no score and
    is never drawn.  Repeated rows count each and are drawn each, in any order among
    themselves.  Without target texts, rare words weigh more than common ones.
    """
    per_bucket = gains(bucket_counts(docs, text_column), bucket_counts(target, text_column))

    @once_per_row("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pa.Array) -> pa.Array:
        found = [(n, len(buckets), per_bucket[buckets].sum()) for n, buckets in map(features, each_text(texts))]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(column) for column in columns],
                                          ["n_words", "n_features", "weight"])

    @F.arrow_udf("bigint")
    def noise_of(ids: pa.Array) -> pa.Array:
        return pa.array([None if i is None else noise(i, seed) for i in ids.to_pylist()], pa.int64())

    scored = materialize(
        docs.select(F.col(id_column).cast("bigint").alias("id"), weigh(F.col(text_column).cast("string")).alias("found"))
        .select("id", "found.*", (F.col("found.weight") + noise_of("id")).alias("score")))
    eligible = scored.where((F.col("n_words") >= min_words) & F.col("id").isNotNull())
    n_drawn = eligible.count() * percent // 100
    drawn = F.lit(False)
    cutoff = highest_values(eligible, F.col("score"), n_drawn)
    if cutoff:
        score, above = cutoff
        tied = F.col("score") == score
        last_id, _ = highest_values(eligible.where(tied), -F.col("id").cast("decimal(38,0)"), n_drawn - above)
        drawn = ((F.col("n_words") >= min_words) & F.col("id").isNotNull()
                 & ((F.col("score") > score) | (tied & (F.col("id") <= -last_id))))
    ranked = _ranked(scored.where(drawn), [F.desc("score"), F.asc("id")])
    # Rows that repeat the last drawn one may lie beyond the number to draw.
    every = (ranked.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
             .unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("bigint"))))
    return every.select(F.col("id").alias(id_column), "n_features", "weight", "score", "rank")
