"""Secret scan with corpus-wide ownership frequency.

Every whole text is searched for credential assignments, access key ids and
long hexadecimal strings, and for opaque high-entropy strings that no such
pattern names.  A string's shape alone does not tell a live credential from the
sample key of a tutorial, so the hashes of all candidates are counted over the
whole corpus by distinct repositories and owners: a string that many owners
carry is a copied example, one that a single owner carries looks live.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import materialize
from gatehouse.llm.texts import each_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Kinds in the order that breaks ties between spans starting together.
KINDS = ("assign", "access", "hex", "opaque")

#: Words one of which every assignment holds, in lower case.
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

#: Bits of entropy per character an opaque string must have at least.
MIN_ENTROPY = 3.0

#: A string carried by more owners than this is a copied example.
MAX_LIVE_OWNERS = 2

FOUND_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.LongType()), T.StructField("rank", T.IntegerType()),
    T.StructField("end", T.LongType()), T.StructField("secret", T.StringType())]))


def _marks(alphabet: bytes) -> bytes:
    """Translation table that turns the bytes of ``alphabet`` into x."""
    return bytes(120 if code in alphabet else 32 for code in range(256))


_HEX_MARKS = _marks(b"0123456789abcdef")
_OPAQUE_MARKS = _marks(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")


def _entropy(value: str) -> float:
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts)


def _looks_opaque(value: str) -> bool:
    return (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            and _entropy(value) >= MIN_ENTROPY)


def find_candidates(raw: bytes) -> list[tuple[int, int, int, str]]:
    """(start, kind rank, end, secret value) of every candidate in a text.

    Positions are code points, ends exclusive.  Matches of one kind do not
    overlap; opaque strings are those outside all other kinds' spans.  Cheap
    byte tests come first, so that the patterns run only on texts that can
    hold a match.
    """
    lowered = raw.lower()
    assigned = any(word in lowered for word in ASSIGN_WORDS)
    access = b"AKIA" in raw
    hexed = b"x" * 24 in raw.translate(_HEX_MARKS)
    opaque = b"x" * 20 in raw.translate(_OPAQUE_MARKS)
    if not (assigned or access or hexed or opaque):
        return []
    text = raw.decode("utf-8", "replace")
    found = []
    if assigned:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if access:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if hexed:
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    if opaque:
        found.sort()
        extra, at, reach = [], 0, 0
        for m in OPAQUE.finditer(text):
            while at < len(found) and found[at][0] < m.end():
                reach = max(reach, found[at][2])
                at += 1
            if reach <= m.start() and _looks_opaque(m[0]):
                extra.append((m.start(), 3, m.end(), m[0]))
        found += extra
    return sorted(found)


def _digest(secret: str) -> str:
    return hashlib.sha256(secret.encode()).hexdigest()


@F.arrow_udf(FOUND_TYPE)
def _scan(text: pa.Array) -> pa.Array:
    rows = [[{"start": start, "rank": rank, "end": end,
              "secret": _digest(value)}
             for start, rank, end, value in find_candidates(raw)] for raw in each_text(text)]
    return pa.array(rows, pa.list_(pa.struct([
        ("start", pa.int64()), ("rank", pa.int32()), ("end", pa.int64()), ("secret", pa.string())])))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column,
                 id_column: str = "doc_id", text_column: str = "text",
                 max_live_owners: int = MAX_LIVE_OWNERS) -> DataFrame:
    """One row per row of ``docs``: its id and an array ``found``.

    ``found`` holds, ordered by start and kind, each candidate's ``start``,
    ``end`` (code points, exclusive), ``kind``, the ``secret``'s SHA-256, the
    number of distinct ``repositories`` and ``owners`` that carry the same
    string, and ``live``: whether at most ``max_live_owners`` owners do.  Opaque strings that are
    widely copied are left out; named patterns always stay.

    A missing text holds nothing.  A missing repository or owner is not counted, so a
    string without any known owner counts as live.  Repeated rows each get
    their result and count once per owner.  An empty table gives an empty one.
    """
    scanned = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
        repository.cast("string").alias("repository"), owner.cast("string").alias("owner"),
        _scan(F.col(text_column).cast("string")).alias("candidates")))
    spans = (scanned.where(F.size("candidates") > 0)
             .select("row", "repository", "owner", F.explode("candidates").alias("c"))
             .select("row", "repository", "owner", "c.*"))
    carried = spans.groupBy("secret").agg(
        F.count_distinct("repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"))
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    judged = (spans.select("row", "start", "rank", "end", "secret").join(carried, "secret")
              .withColumn("live", F.col("owners") <= max_live_owners)
              .where((F.col("rank") < KINDS.index("opaque")) | F.col("live"))
              .groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "start", "rank", "end", F.element_at(kinds, F.col("rank") + 1).alias("kind"),
                  "secret", "repositories", "owners", "live"))).alias("found")))
    return (scanned.select("row", "id").join(judged, "row", "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce("found", F.array().cast(judged.schema["found"].dataType)).alias("found")))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_digest(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document the number of spans by kind, a digest of the spans of the
    named patterns, all spans as text, and how many of them look live."""
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    named = F.filter("found", lambda s: s["kind"] != "opaque")
    return found.select(
        id_column, count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(span_list(named), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))


MASK = "[secret]"


@F.arrow_udf(T.StringType())
def _mask(text: pa.Array, secrets: pa.Array) -> pa.Array:
    out = []
    for value, known in zip(text.to_pylist(), secrets.to_pylist()):
        if value is not None and known:
            parts, at = [], 0
            for start, _, end, secret in find_candidates(value.encode("utf-8", "replace")):
                if _digest(secret) in known and end > at:
                    if start >= at:
                        parts += [value[at:start], MASK]
                    at = end
            value = "".join(parts) + value[at:]
        out.append(value)
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, found: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``docs`` with every string reported in ``found`` replaced by ``[secret]``.

    A document loses the strings reported for its id, wherever they stand in
    its text; overlapping spans are replaced once.  Everything else, missing
    texts and all other columns included, stays as it is.
    """
    reported = (found.where(F.size("found") > 0)
                .select(F.col(id_column).alias("id"), F.explode("found.secret").alias("secret"))
                .groupBy("id").agg(F.collect_set("secret").alias("secrets")))
    joined = docs.select(F.struct("*").alias("doc")).join(
        reported, F.col(f"doc.{id_column}").eqNullSafe(F.col("id")), "left")
    masked = _mask(F.col(f"doc.{text_column}"), F.col("secrets"))
    return joined.select(*[
        masked.alias(name) if name == text_column else F.col("doc").getField(name).alias(name)
        for name in docs.columns])
