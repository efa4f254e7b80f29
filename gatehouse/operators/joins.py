"""Join helpers.

Dimensions (roles, permissions, the dashboard catalogue and its file listing)
keep their size as the service grows, so joining against them should not
shuffle the large side.  ``bounded_broadcast`` counts a dimension's rows
and measures it before it broadcasts and falls back to an ordinary shuffle join
beyond the bounds, so a dimension that turns out large never lands whole on every
executor.  The count is remembered per plan and table size, so a job that joins
the same dimension many times counts it once, and one that has changed is
counted again.

Large-to-large joins are left to the optimizer, with adaptive execution
splitting skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000
# Largest table (in bytes as stored) that is.
MAX_BROADCAST_BYTES = 64 << 20
_UNKNOWN_BYTES = 1 << 60

_COUNTED: dict[tuple[int, int, int], bool] = {}


def _stored_bytes(df: DataFrame) -> int:
    """Size of the files behind ``df``, as the optimizer estimates it; beyond
    ``_UNKNOWN_BYTES`` for rows that come from no file."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit+1)."""
    key = (df.semanticHash(), _stored_bytes(df), limit)
    if key not in _COUNTED:
        _COUNTED[key] = df.limit(limit + 1).count() <= limit
    return _COUNTED[key]


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows and
    ``MAX_BROADCAST_BYTES``.

    Call it on the table as read, before projecting, so every use of one
    dimension shares one count."""
    size = _stored_bytes(df)
    fits = size <= MAX_BROADCAST_BYTES or size >= _UNKNOWN_BYTES
    return F.broadcast(df) if fits and row_count_at_most(df, max_rows) else df


# A key seen HOT_MIN_SAMPLED times in a HOT_SAMPLE_FRACTION sample holds
# about a hundred thousand rows: more than a task should take on alone.
HOT_SAMPLE_FRACTION = 0.001
HOT_MIN_SAMPLED = 100
MAX_HOT_KEYS = 1000


def hot_keys(keys: DataFrame, fraction: float = HOT_SAMPLE_FRACTION,
             min_sampled: int = HOT_MIN_SAMPLED, limit: int = MAX_HOT_KEYS,
             seed: int = 17) -> list:
    """Keys holding a large share of the rows of ``keys`` (a one-column
    DataFrame, best a narrow projection of a scan), from a sample.

    At most ``limit`` keys, the heaviest first; a key left off the list only
    takes the ordinary join path, so the list never affects the result."""
    column = keys.columns[0]
    sampled = (keys.sample(withReplacement=False, fraction=fraction, seed=seed)
               .where(F.col(column).isNotNull())
               .groupBy(column).count()
               .where(F.col("count") >= min_sampled)
               .orderBy(F.col("count").desc()).limit(limit))
    return [row[0] for row in sampled.collect()]


# Parts over which the rows of a hot key, and those without a key, are spread.
SALTS = 64


def split_hot_join(left: DataFrame, right: DataFrame, key: str, how: str,
                   hot: list, within: Column | None = None) -> DataFrame:
    """``left.join(right, key, how)`` with hot and missing keys spread out; rows
    match only where ``within`` holds, if given.

    Rows of ``left`` with a ``hot`` key are dealt into ``SALTS`` parts, each of
    which meets a copy of that key's rows of ``right``.  Rows without a key match
    nothing; they are dealt out too, instead of all hashing to one task.  It is one
    join over one pass of either side, whatever the keys hold."""
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    part = F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int")
    dealt = left.withColumn("_salt", F.when(F.col(key).isNull() | is_hot, part).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    copied = right.withColumn("_salt", F.explode(copies))
    if within is None:
        return dealt.join(copied, [key, "_salt"], how).drop("_salt")
    copied = copied.withColumnsRenamed({key: "_right_key", "_salt": "_right_salt"})
    same = (F.col(key) == F.col("_right_key")) & (F.col("_salt") == F.col("_right_salt"))
    return dealt.join(copied, same & within, how).drop("_salt", "_right_key", "_right_salt")
