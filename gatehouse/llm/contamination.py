"""Benchmark passages inside training documents, edited ones included.

A passage counts as leaked when a stretch of a document is within a few edits of
it.  Windows of each document are compared with benchmark items in three steps:

1. **Windows.**  With at most one edit per ``SEED`` bytes, some run of ``SEED``
   bytes survives unchanged (pigeonhole), so only windows that share such a run
   with an item, at the place the run has in it, can match.  No match is lost here.
2. **Locality-sensitive hashing.**  The CGK random walk reads a string and, at each
   step, stays or moves on depending on the step and the byte it sees.  Two strings
   within few edits fall back into step after each one, so their walks agree in
   most places: edit distance becomes Hamming distance.  A window passes if its walk
   and the item's agree on all ``SAMPLES`` sampled places in any of ``REPEATS``
   independent walks.
3. **Verification.**  The exact edit distance between the item and the best
   stretch at the window decides.

Letters A-Z count as lower case and all ASCII white space as a blank.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import materialize
from gatehouse.llm.texts import once_per_row, text_bytes

SEED = 16
SAMPLES = 3
REPEATS = 24

#: Bytes of benchmark text compared in one pass over the documents.
BLOCK_BYTES = 8 << 20

_PLAIN = np.array([32 if code in b"\t\n\v\f\r" else ord(chr(code).lower()) if code < 128 else code
                   for code in range(256)], np.uint8)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_MAP_BITS = 22
_STRETCH = 1 << 20


def allowed_edits(length: int) -> int:
    """Edits within which an item of ``length`` bytes still counts as leaked."""
    return (length - SEED) // SEED


def _run_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED`` bytes from each position on."""
    n = len(data) - SEED + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    eights = np.empty(n + 8, np.uint64)
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    for shift in range(8):
        count = len(eights[shift::8])
        eights[shift::8] = np.frombuffer(padded, "<u8", count, shift)
    mixed = (eights[:n] ^ (eights[:n] >> np.uint64(31))) * _FACTORS[0]
    return (mixed ^ eights[8:]) * _FACTORS[1]


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, prepared for the comparison in each task."""

    texts: list[bytes]

    @cached_property
    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs in order, with their item and place in it."""
        hashes = [_run_hashes(np.frombuffer(text, np.uint8)) for text in self.texts]
        sizes = [len(h) for h in hashes]
        joined = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        return (joined[order], np.repeat(np.arange(len(sizes)), sizes)[order],
                np.concatenate([*map(np.arange, sizes), np.zeros(0, np.int64)]).astype(np.int64)[order])

    @cached_property
    def known(self) -> np.ndarray:
        """Whether any run's hash begins with these ``_MAP_BITS`` bits."""
        table = np.zeros(1 << _MAP_BITS, bool)
        table[self.runs[0] >> np.uint64(64 - _MAP_BITS)] = True
        return table

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.texts), default=0)

    @cached_property
    def moves(self) -> np.ndarray:
        """For each step of each walk and each byte, whether the walk moves on."""
        return np.random.default_rng(7).integers(0, 2, (3 * self.longest, REPEATS, 256), np.uint8)

    @cached_property
    def places(self) -> np.ndarray:
        """Sampled places of each walk, as shares of its length."""
        return np.random.default_rng(11).random((REPEATS, SAMPLES))


def _sampled_walks(strings: np.ndarray, lengths: np.ndarray, items: Items) -> np.ndarray:
    """What the walks over each string see at their sampled places.

    ``strings`` has a row per string, filled up with zeros; a walk over ``n``
    bytes has ``3 n`` steps and sees zero beyond the end.
    """
    rows, walks = np.arange(len(strings))[:, None], np.arange(REPEATS)[None, :]
    wanted = (items.places[None] * (3 * lengths)[:, None, None]).astype(np.int32)
    seen = np.zeros(wanted.shape, np.uint8)
    at = np.zeros((len(strings), REPEATS), np.int64)
    for step in range(int(3 * lengths.max(initial=0))):
        byte = strings[rows, at]
        chosen = wanted == step
        if chosen.any():
            seen[chosen] = np.broadcast_to(byte[:, :, None], seen.shape)[chosen]
        at += items.moves[step][walks, byte]
        np.minimum(at, lengths[:, None], out=at)
    return seen


def _passing(windows: list[bytes], of: np.ndarray, items: Items) -> np.ndarray:
    """Whether each window agrees with its item in any of the sampled walks."""
    passed = np.zeros(len(windows), bool)
    distinct, own = np.unique(of, return_inverse=True)

    def matrix(strings: list[bytes]) -> np.ndarray:
        width = items.longest + 1
        return np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)

    lengths = np.array([len(items.texts[i]) for i in distinct])
    expected = _sampled_walks(matrix([items.texts[i] for i in distinct]), lengths, items)
    for start in range(0, len(windows), 4096):
        part = slice(start, start + 4096)
        seen = _sampled_walks(matrix(windows[part]), lengths[own[part]], items)
        passed[part] = (seen == expected[own[part]]).all(axis=2).any(axis=1)
    return passed


def best_stretch(item: bytes, text: bytes) -> tuple[int, int]:
    """Smallest edit distance between ``item`` and a stretch of ``text``, and its end.

    Columns of the distance table are kept as bit vectors of the differences
    between neighbouring cells, one step per byte of text.
    """
    n = len(item)
    where: dict[int, int] = {}
    for i, byte in enumerate(item):
        where[byte] = where.get(byte, 0) | 1 << i
    full, last = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = full, 0, n
    best = (n, 0)
    for end, byte in enumerate(text, 1):
        same = where.get(byte, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(level | up)), up & level
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(level | rise)), rise & level
        if distance < best[0]:
            best = (distance, end)
    return best


def _candidates(data: np.ndarray, bounds: np.ndarray, items: Items) -> np.ndarray:
    """Distinct (document, item, window start) that share a run, as rows."""
    hashes, item_of, place_of = items.runs
    found = []
    for start in range(0, len(data), _STRETCH):
        own = _run_hashes(data[start:start + _STRETCH + SEED - 1])
        maybe = np.flatnonzero(items.known[own >> np.uint64(64 - _MAP_BITS)])
        low = np.searchsorted(hashes, own[maybe])
        count = np.searchsorted(hashes, own[maybe], "right") - low
        position = np.repeat(maybe + start, count)
        run = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
        doc = np.searchsorted(bounds, position, "right") - 1
        inside = position + SEED <= bounds[doc + 1]
        begin = np.maximum(position - place_of[run], bounds[doc])
        found.append(np.unique(np.stack([doc, item_of[run], begin], axis=1)[inside], axis=0))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def find_leaks(data: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, item, start, end, distance) of the closest stretch for each
    leaked item of each document; positions are code points of the document."""
    plain = _PLAIN[data]
    candidates = _candidates(plain, bounds, items)
    if not len(candidates):
        return
    ends = np.minimum(candidates[:, 2] + [len(items.texts[i]) for i in candidates[:, 1]],
                      bounds[candidates[:, 0] + 1])
    windows = [plain[a:b].tobytes() for a, b in zip(candidates[:, 2], ends)]
    kept = candidates[_passing(windows, candidates[:, 1], items)]
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for doc, number, begin in kept.tolist():
        item, known = items.texts[number], best.get((doc, number))
        slack = allowed_edits(len(item))
        if known and (known[0] == 0 or known[1] <= begin < known[2]):
            continue
        low = max(int(bounds[doc]), begin - slack)
        region = plain[low:min(int(bounds[doc + 1]), begin + len(item) + slack)].tobytes()
        distance, end = best_stretch(item, region)
        if distance <= slack and (not known or distance < known[0]):
            _, back = best_stretch(item[::-1], region[:end][::-1])
            best[doc, number] = (distance, low + end - back, low + end)
    for (doc, number), (distance, begin, end) in best.items():
        before = int(np.count_nonzero((data[bounds[doc]:begin] & 0xC0) != 0x80))
        inside = int(np.count_nonzero((data[begin:end] & 0xC0) != 0x80))
        yield doc, number, before, before + inside, distance


_LEAK = [("item", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("distance", pa.int32())]


def _leaks_in(items: Items):
    @once_per_row(T.ArrayType(T.StructType([
        T.StructField("item", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()), T.StructField("distance", T.IntegerType())])))
    def leaks(text: pa.Array) -> pa.Array:
        rows: list[list[dict]] = [[] for _ in range(len(text))]
        for doc, item, start, end, distance in find_leaks(*text_bytes(text), items):
            rows[doc].append({"item": item, "start": start, "end": end, "distance": distance})
        return pa.array(rows, pa.list_(pa.struct(_LEAK)))

    return leaks


def leaked_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", item_column: str = "item_id",
                    item_text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each benchmark item that a document contains, with the closest stretch.

    Returns the document's id, the item's id, ``start`` and ``end`` of the
    stretch (code points, end exclusive) and its edit ``distance`` in bytes.

    The benchmark is compared in blocks of ``block_bytes``, each in one pass over
    the documents, so what the tasks hold stays small however long it is.  Missing
    texts contain nothing and are contained nowhere, nor are items of fewer than
    ``SEED`` bytes, too short to tell a leak from chance.  Repeated items and
    documents are reported as often as they occur.  An empty table on either side gives an empty one.
    """
    item_type = benchmark.schema[item_column].dataType
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def compared(ids: list, block: list[bytes]) -> DataFrame:
        names = docs.sparkSession.createDataFrame(
            list(enumerate(ids)), T.StructType([T.StructField("item", T.IntegerType()),
                                                T.StructField("item_id", item_type)]))
        return (texts.select("id", _leaks_in(Items(block))("text").alias("leaks"))
                .select("id", F.explode("leaks").alias("leak"))
                .select("id", "leak.*").join(F.broadcast(names), "item")
                .select(F.col("id").alias(id_column), F.col("item_id").alias(item_column),
                        "start", "end", "distance"))

    done: DataFrame | None = None
    ids: list = []
    block: list[bytes] = []
    for row in (benchmark.select(item_column, F.col(item_text_column).cast("string"))
                .where(F.octet_length(item_text_column) >= SEED).toLocalIterator()):
        if block and sum(map(len, block)) + len(row[1]) > block_bytes:
            part = materialize(compared(ids, block))
            done = part if done is None else done.unionByName(part)
            ids, block = [], []
        ids.append(row[0])
        block.append(_PLAIN[np.frombuffer(row[1].encode(), np.uint8)].tobytes())
    last = compared(ids, block)
    return last if done is None else done.unionByName(last)
