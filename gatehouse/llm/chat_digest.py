"""What a set of chat windows says, read back from their text alone."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.chat import parse_window, unescape


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conversation):
        self.conversation = conversation
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, loss: list[dict], repeated: int) -> None:
        self.formatted_chars += len(text)
        for role, said in list(parse_window(text))[repeated:]:
            self.n_turns += 1
            self.turns.update(f"{role}\n{said}\n".encode())
        for span in loss:
            learned = unescape(text[span["start"]:span["end"]])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())

    def row(self) -> tuple:
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.formatted_chars)


def conversation_digests(windows: DataFrame, conversation_column: str = "conv_id") -> DataFrame:
    """Per conversation: its turns and learned text, as counts and SHA-256 digests.

    A digest has to see its conversation in order, so windows are sorted and streamed;
    a task holds one window at a time, however long the conversation.
    """
    id_type = windows.schema[conversation_column].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current: _Digest | None = None
        for batch in batches:
            done = []
            ids, texts, losses, repeats = batch.columns
            for at in range(len(batch)):
                conversation = ids[at].as_py()
                if current is None or current.conversation != conversation:
                    if current:
                        done.append(current.row())
                    current = _Digest(conversation)
                current.add(texts[at].as_py(), losses[at].as_py(), repeats[at].as_py())
            if done:
                yield _batch(done, names, ids.type)
        if current:
            yield _batch([current.row()], names, ids.type)

    return (windows.repartition(F.col(conversation_column)).sortWithinPartitions(conversation_column, "window")
            .select(conversation_column, "text", "loss", "repeated")
            .mapInArrow(digests, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, "
                                 "loss_chars bigint, loss_sha256 string, formatted_chars bigint")
            .withColumnRenamed("conv_id", conversation_column))


def _batch(rows: list[tuple], names: list[str], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
