"""Near copies by SimHash fingerprints and a covering code.

Two fingerprints link when they differ in few bits.  To find such pairs without
comparing all of them, fingerprints meet at anchors: the words of the Hamming
code over bits 1 to 63 (bit 0 plays no part in it).  That code covers its space
with radius 1, and whatever lies halfway between two fingerprints that differ in
``d`` bits is within half of ``d`` of both.  The anchor next to that midpoint is
therefore within ``1 + d / 2`` bits of both, so each fingerprint is sent to every
anchor within that radius (32 of them for two bits) and compared only with those
it meets there.

An anchor has only so many words around it (about 4,000 for two bits), so the
number of distinct fingerprints that meet at one is bounded however many copies
a text has.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import materialize
from gatehouse.llm.components import connected_components
from gatehouse.llm.texts import each_text, once_per_row

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

#: Shingles whose bits are counted at once; bounds the memory for long texts.
_BLOCK = 1 << 16


def simhash(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text's word shingles, repeats included.

    Words are what ASCII white space separates, with A-Z in lower case.  A bit is
    set if it is set in the XXH64 of more than half the shingles.  A text of
    fewer words has one shingle, a text without words the fingerprint 0.
    """
    words = raw.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *[end + 1 for end in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[start:end], SEED)
                       for start, end in zip(starts, ends[shingle_words - 1:])]
                      or [digest(line, SEED)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _anchor_steps(spark: SparkSession, max_bits: int) -> DataFrame:
    """For each syndrome, the bit patterns that lead to an anchor in reach.

    The syndrome is the XOR of the numbers of the set bits; anchors have 0.
    """
    reach = 1 + (max_bits + 1) // 2
    rows = [(reduce(xor, bits, 0), _signed(sum(1 << bit for bit in bits)))
            for size in range(reach + 1) for bits in combinations(range(1, 64), size)]
    return spark.createDataFrame(rows, "syndrome int, step bigint")


def _syndrome(fingerprint: Column) -> Column:
    parts = []
    for bit in range(6):
        members = _signed(sum(1 << n for n in range(1, 64) if n >> bit & 1))
        parts.append((F.bit_count(fingerprint.bitwiseAND(F.lit(members))) % 2) * (1 << bit))
    return reduce(lambda a, b: a + b, parts).cast("int")


def _links_within(max_bits: int):
    """Column function: links that connect a group's close fingerprints.

    The links form a tree per connected part of the group, so a cluster of
    near copies gives as many links as it has members, not as many as it has pairs.
    """
    @once_per_row(T.ArrayType(T.StructType([T.StructField("a", T.LongType()),
                                           T.StructField("b", T.LongType())])))
    def links(groups: pa.Array) -> pa.Array:
        rows = []
        for group in groups:
            left = np.sort(np.asarray(group.values, np.int64))
            row = []
            while left.size:
                reached, left = [left[0]], left[1:]
                while reached and left.size:
                    at = reached.pop()
                    near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
                    found = left[near].tolist()
                    row += [{"a": int(at), "b": other} for other in found]
                    reached += found
                    left = left[~near]
            rows.append(row)
        return pa.array(rows, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``fingerprints`` has one column of distinct 64-bit integers.  Not every
    close pair is named, but every close pair is connected.
    """
    column = F.col(fingerprints.columns[0])
    steps = _anchor_steps(fingerprints.sparkSession, max_bits)
    met = (fingerprints.select(column.alias("f"), _syndrome(column).alias("syndrome"))
           .join(F.broadcast(steps), "syndrome")
           .groupBy(F.col("f").bitwiseAND(F.lit(-2)).bitwiseXOR(F.col("step")).alias("anchor"))
           .agg(F.collect_list("f").alias("group")).where(F.size("group") > 1))
    return met.select(_links_within(max_bits)("group").alias("links")).select(F.explode("links").alias("link")).select("link.*").distinct()


def near_copies(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    the component id is the smallest id that can be reached over such links, the
    document's own included.  The fingerprint is given as a 64-bit integer.

    A missing text counts as empty; all texts without words share fingerprint 0
    and are linked.  A missing id stays missing and is nobody's component id,
    unless all ids of a component are missing.  Repeated rows are kept.  An empty table gives an empty one.
    """
    @F.arrow_udf(T.LongType())
    def fingerprint(text: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(raw, shingle_words) for raw in each_text(text)],
                                 np.uint64).view(np.int64))

    marked = materialize(docs.select(
        F.col(id_column).alias("id"), fingerprint(F.col(text_column).cast("string")).alias("fingerprint")))
    # Copies share a fingerprint: from here on each one counts once.
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    parts = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
