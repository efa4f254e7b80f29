"""Which requests have been applied: a set of ``seq`` values, 64 to a row.

Requests can arrive late, below ``seq`` values that have long been applied, and a stream may have
gaps for good; a high-water mark can't tell the two apart.  One row holds 64 consecutive values as
the bits of a number.  So the set has no more rows than there are requests, however wide the gaps
between them, and can be joined like any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPLIED = "stream int, word bigint, bits bigint"
# Values in a row of the earlier layout, which kept them as 4 KB bitmaps.
_BITMAP = 1 << 15


def _word() -> Column:
    return F.shiftright("seq", 6)


def _position() -> Column:
    return F.col("seq").bitwiseAND(F.lit(63)).cast("int")


def with_applied(applied: DataFrame, requests: DataFrame) -> DataFrame:
    """``applied`` with the ``requests`` (``stream``, ``seq``) added."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _position())
    new = requests.where("seq is not null").select("stream", _word().alias("word"), bit.alias("bits"))
    return applied.unionByName(new).groupBy("stream", "word").agg(F.bit_or("bits").alias("bits"))


def not_applied(requests: DataFrame, applied: DataFrame, stream: int) -> DataFrame:
    """The ``requests`` of a stream whose ``seq`` is not in ``applied``."""
    known = applied.where(F.col("stream") == stream).select("word", "bits")
    return requests.join(known, (_word() == F.col("word")) & (F.getbit("bits", _position()) == 1), "left_anti")


def in_words(stored: DataFrame) -> DataFrame:
    """A ``stored`` set as it is used here; sets written as bitmaps are converted."""
    if "bucket" not in stored.columns:
        return stored
    position = F.col("position")
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    # Bitmaps number positive values from 1 and the others downwards from 0.
    seq = F.when(F.col("bucket") > 0, (F.col("bucket") - 1) * _BITMAP + position + 1).otherwise(
        F.col("bucket") * _BITMAP - position)
    held = (stored.withColumn("position", F.explode(F.sequence(F.lit(0), F.lit(_BITMAP - 1))))
            .where(F.getbit(byte, (position % 8).cast("int")) == 1).select("stream", seq.alias("seq")))
    return with_applied(stored.sparkSession.createDataFrame([], APPLIED), held)
