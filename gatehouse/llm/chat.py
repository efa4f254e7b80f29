"""Chat conversations as budgeted training windows.

A conversation longer than a training sequence becomes several windows, cut between
turns.  Where to cut follows from prefix sums of the turns' tokens, which are computed
in parallel even for a single huge conversation.  Each window starts with the
conversation's system turn and repeats a limited stretch of what came before; repeated
assistant turns carry no loss, so each answer is learned exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.config import materialize
from gatehouse.llm.texts import once_per_row
from gatehouse.llm.tokens import read_vocabulary, token_ids

START, END = "<|im_start|>", "<|im_end|>"
TARGET_ROLE = "assistant"
SYSTEM_ROLE = "system"


def escape(text: str) -> str:
    """``text`` without control strings: each ``<|`` gets a backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_window(turns: list[tuple[str, str, bool]]) -> tuple[str, list[tuple[int, int]]]:
    """Text of a window of (role, text, repeated) turns, and its loss spans.

    The spans (code points, end exclusive) cover the assistant texts that aren't repeated.
    """
    parts, spans, at = [], [], 0
    for role, text, repeated in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        parts += [head, body, END, "\n"]
        if role == TARGET_ROLE and not repeated:
            spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse_window(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that a window was made from."""
    for turn in text.split(START)[1:]:
        role, _, body = turn.partition("\n")
        yield _unescape_role(role), unescape(body[:body.rindex(END)])


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


@once_per_row(T.StructType([T.StructField("text", T.StringType()), T.StructField("loss", _SPANS)]))
def _format(windows: pa.Array) -> pa.Array:
    rows = []
    for turns in windows.to_pylist():
        text, spans = format_window([(t["role"], t["text"], t["repeated"]) for t in turns])
        rows.append({"text": text, "loss": [{"start": a, "end": b} for a, b in spans]})
    return pa.array(rows, pa.struct([("text", pa.string()), ("loss", pa.list_(
        pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))


def _turn_tokens(vocabulary: bytes):
    """Tokens of a turn as it stands in a window, marks included.

    A window's text is split between turns in any case, so its turns' tokens add up to its own."""
    @F.arrow_udf(T.LongType())
    def tokens(role: pa.Array, text: pa.Array) -> pa.Array:
        return pa.array([len(token_ids(format_window([(who.as_py(), said.as_py(), True)])[0], vocabulary))
                         for who, said in zip(role, text)], pa.int64())

    return tokens


def _with_prefix(turns: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add each turn's ``tokens``, those of the turns ``before`` it, ``nth``, and the tokens of
    the conversation's opening ``system`` turn, 0 if it has none.

    Turns are spread by conversation and order, so a long conversation spans several
    partitions; sums are taken within each, then carried over from one to the next.
    """
    spread = materialize(
        turns.repartitionByRange(F.col("conv"), F.col("turn"), F.col("role"), F.col("text"), F.col("row"))
        .withColumn("part", F.spark_partition_id())
        .withColumn("tokens", _turn_tokens(vocabulary)("role", "text")))
    within = (Window.partitionBy("part", "conv").orderBy("turn", "role", "text", "row")
              .rowsBetween(Window.unboundedPreceding, -1))
    by_part = Window.partitionBy("conv").orderBy("part")
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    summed = (spread.withColumn("own_s", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
              .withColumn("own_n", F.count("*").over(within)))
    carried = summed.groupBy("part", "conv").agg(
        F.sum("tokens").alias("s"), F.count("*").alias("n"),
        F.max(F.when((F.col("own_n") == 0) & (F.col("role") == SYSTEM_ROLE), F.col("tokens"))).alias("system")).select(
        "part", "conv", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("s"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"),
        F.coalesce(F.first("system").over(by_part), F.lit(0)).alias("system"))
    return (summed.join(carried, ["part", "conv"])
            .select("conv", "role", "text", "tokens", "system", (F.col("s") + F.col("own_s")).alias("before"),
                    (F.col("n") + F.col("own_n")).alias("nth")))


def _window_of(before: Column, tokens: Column, room: Column) -> Column:
    """Number of the window that a turn is new in.

    Turns that lie within one stretch of ``room`` tokens share a window; a turn that
    crosses into the next stretch has its own.  So no window's new turns exceed the room
    unless a single turn does.
    """
    stretch = F.floor(before / room)
    return 2 * stretch + (F.floor((before + tokens - 1) / room) > stretch).cast("long")


def training_windows(turns: DataFrame, tokenizer_dir: str, budget: int = 2048, history: int = 512,
                     conversation_column: str = "conv_id", turn_column: str = "turn",
                     role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Formatted windows of all conversations.

    ``budget`` bounds the tokens of a whole window, marks included: the system turn, up to
    ``history`` tokens of earlier turns repeated, and the new turns.  Only a window with a single
    new turn that doesn't fit beside the system turn is longer.  A system turn that takes
    more than half of what history leaves isn't repeated.  Returns per window the conversation, the ``window`` number (growing, with gaps), the ``text``, its
    ``loss`` spans (code points, end exclusive) and how many ``repeated`` turns come first.

    A missing text or role is empty, a missing turn number comes first; turns of equal
    number are ordered by role and text, and repeated rows are repeated turns.  Rows
    without a conversation id form one conversation.  An empty table gives no windows.
    """
    # As a struct the id also joins where it is missing.
    rows = turns.select(
        F.struct(F.col(conversation_column).alias("id")).alias("conv"), F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("row"))
    kept_system = F.when(F.col("system") <= (budget - history) // 2, F.col("system")).otherwise(0)
    placed = materialize(
        _with_prefix(rows, read_vocabulary(tokenizer_dir)).withColumn("system", kept_system)
        .withColumn("window", _window_of(F.col("before"), F.col("tokens"), budget - history - F.col("system"))))

    def member(repeated: bool) -> Column:
        return F.struct("nth", "role", "text", F.lit(repeated).alias("repeated")).alias("member")

    # What the new turns and the system turn leave is for history.
    starts = (placed.groupBy("conv", "window").agg(
        F.min("before").alias("start"), F.first("system").alias("system"),
        F.least(F.lit(history), budget - F.first("system") - F.sum("tokens")).alias("spare"))
              .withColumn("stretch", F.floor(F.col("start") / budget)))
    # A turn is history for windows that start after it, within reach of its own start.
    reach = F.sequence(F.floor(F.col("before") / budget), F.floor((F.col("before") + history) / budget))
    past = (placed.withColumnRenamed("window", "own").where(F.col("tokens") <= history)
            .withColumn("stretch", F.explode(reach)).drop("system").join(starts, ["conv", "stretch"])
            .where((F.col("window") > F.col("own")) & (F.col("start") - F.col("before") <= F.col("spare"))))
    opening = placed.where((F.col("nth") == 0) & (F.col("role") == SYSTEM_ROLE)).select("conv", member(True))
    later = starts.where((F.col("start") > 0) & (F.col("system") > 0)).select("conv", "window")
    system = later.join(opening, "conv")
    members = (placed.select("conv", "window", member(False))
               .unionByName(past.where((F.col("nth") > 0) | (F.col("role") != SYSTEM_ROLE))
                            .select("conv", "window", member(True)))
               .unionByName(system.select("conv", "window", "member")))
    return (members.groupBy("conv", "window").agg(F.sort_array(F.collect_list("member")).alias("turns"))
            .select("conv", "window", _format("turns").alias("formatted"),
                    F.size(F.filter("turns", lambda t: t["repeated"])).alias("repeated"))
            .select(F.col("conv.id").alias(conversation_column), "window", "formatted.*", "repeated"))
