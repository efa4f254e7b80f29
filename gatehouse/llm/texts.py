"""Access to text columns inside Arrow-batched functions."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T


def once_per_row(kind: T.DataType | str) -> Callable:
    """An Arrow function whose result is computed once, whatever reads it.

    The optimizer repeats a deterministic function for each field that is taken
    from its result; over whole texts that costs far more than it saves.
    """
    return lambda function: F.arrow_udf(function, kind).asNondeterministic()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column as one array, and each row's bounds.

    Row ``i`` is ``data[bounds[i]:bounds[i + 1]]``; a missing text is empty.
    The arrays view the batch, nothing is copied.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32,
                           len(column) + 1, column.offset * (8 if wide else 4))
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = int(bounds[0])
    return raw[start:int(bounds[-1])], bounds.astype(np.int64) - start


def each_text(column: pa.Array) -> Iterator[bytes]:
    """Each row's UTF-8 bytes; a missing text is empty."""
    data, bounds = text_bytes(column)
    view = memoryview(data)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield bytes(view[start:end])


#: What holds no text of the page's own, and the tags that end a line.
_ASIDE = re.compile(r"<!--.*?-->|<(script|style|head|nav|header|footer|aside)\b.*?</\1\s*>", re.I | re.S)
_BREAK = re.compile(r"</?(?:p|br|div|li|h[1-6]|tr|article|section|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-z!][^>]*>", re.I)
_BLANK_LINES = re.compile(r"\s*\n\s*")


def readable_text(page: str) -> str:
    """The text of an HTML page without menus, scripts and tags, a line per block."""
    text = _TAG.sub("", _BREAK.sub("\n", _ASIDE.sub("", page)))
    return _BLANK_LINES.sub("\n", html.unescape(text)).strip()


@once_per_row(T.StringType())
def page_text(pages: pa.Array) -> pa.Array:
    """Each page's readable text; missing for a missing page or one without any."""
    return pa.array([readable_text(page) or None if page else None for page in pages.to_pylist()], pa.string())
