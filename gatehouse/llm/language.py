"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text is reduced to its letters, lower-cased, with one space between words, and all
runs of one to three of these characters are hashed into buckets.  A model holds the
logarithm of each bucket's share per language; a text's score for a language is the
sum over its n-grams.  The matrix is small enough to go along with every task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.texts import once_per_row

#: Buckets that n-grams are hashed into.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
LONGEST_RUN = 3

#: About how many documents of each language are learned from; all, where there are fewer.
MAX_DOCUMENTS_PER_LANGUAGE = 5_000

#: Added to every bucket's count, so that an unseen n-gram doesn't rule a language out.
SMOOTHING = 0.5

#: What a text without letters is said to be written in.
UNDETERMINED = "und"

_CHARACTERS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 256
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a whole text's n-grams and how often each occurs.

    Nothing for a text without letters.  Long texts are counted piece by piece.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    if not is_letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The first of several characters between two words stands for all of them.
    kept = is_letter.copy()
    kept[1:] |= is_letter[:-1]
    letters = np.concatenate([[_SPACE], np.where(is_letter, codes, _SPACE)[kept], [_SPACE]]).astype(np.uint64)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(letters), _CHARACTERS_AT_ONCE):
        runs = np.zeros(min(_CHARACTERS_AT_ONCE, len(letters) - start), np.uint64)
        for length in range(1, LONGEST_RUN + 1):
            more = letters[start + length - 1:start + length - 1 + len(runs)]
            runs = runs[:len(more)] * np.uint64(0x110000) + more + np.uint64(1)
            mixed = runs * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages in alphabetical order, their log shares, and per bucket and
    language the n-gram's log probability."""

    languages: list[str]
    priors: np.ndarray
    log_shares: np.ndarray

    def identify(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Each text's most probable language and its probability; equals go to the first."""
        counted = [ngram_counts(text or "") for text in texts]
        sizes = np.array([len(buckets) for buckets, _ in counted])
        scores = np.tile(self.priors, (len(texts), 1))
        filled = np.flatnonzero(sizes)
        if len(filled) and self.languages:
            # All texts' entries below each other, summed up text by text.
            buckets, counts = (np.concatenate(column) for column in zip(*counted))
            starts = (np.cumsum(sizes) - sizes)[filled]
            scores[filled] += np.add.reduceat(counts[:, None] * self.log_shares[buckets], starts, axis=0)
        for size, row in zip(sizes, scores):
            if size and self.languages:
                best = int(row.argmax())
                yield self.languages[best], float(1 / np.exp(row - row[best]).sum())
            else:
                yield UNDETERMINED, 0.0


def fit_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  language_column: str = "lang",
                  max_documents: int = MAX_DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn every language that ``docs`` name.

    Rows without an id or language are left out, texts without letters only count for how
    common their language is.  Of a language with more than ``max_documents`` rows about so
    many are read, those with the lowest hash of their id.  No rows give a model that
    knows no language and finds none.

    The model takes 128 KB per language; only it comes to the driver.
    """
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.col(language_column).cast("string").alias("lang")).where("id is not null and lang is not null")
    sizes = {row.lang: row["count"] for row in named.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0)))
    shares = docs.sparkSession.createDataFrame(
        [(place, lang, min(1.0, max_documents / sizes[lang])) for place, lang in enumerate(languages)],
        "place int, lang string, share double")
    chosen = (named.join(F.broadcast(shares), "lang")
              .where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("place", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, text in zip(batch["place"].to_pylist(), batch["text"]):
                buckets, counts = ngram_counts(text.as_py() or "")
                sums.setdefault(place, np.zeros(BUCKETS, np.int64))[buckets] += counts
        for place, total in sums.items():
            buckets = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(np.full(len(buckets), place), pa.int32()),
                "bucket": pa.array(buckets, pa.int32()), "n": pa.array(total[buckets], pa.int64())})

    found = (chosen.mapInArrow(count, "place int, bucket int, n bigint")
             .groupBy("place", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[found["bucket"].to_numpy(), found["place"].to_numpy()] += found["n"].to_numpy()
    total = sum(sizes.values())
    return LanguageModel(languages, np.log([sizes[lang] / total for lang in languages]),
                         np.log(counts / counts.sum(axis=0)))


def identified_language(text: Column, model: LanguageModel) -> Column:
    """Column with the ``language`` of a whole text and its ``score``, the probability
    from 0 to 1 that the model gives it.

    A text that is missing or has no letters is ``und`` with score 0, as is every text where
    the model knows no language.
    """
    @once_per_row("language string, score double")
    def identify(column: pa.Array) -> pa.Array:
        languages, scores = [], []
        for start in range(0, len(column), _TEXTS_AT_ONCE):
            for language, score in model.identify(column[start:start + _TEXTS_AT_ONCE].to_pylist()):
                languages.append(language)
                scores.append(score)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          ["language", "score"])

    return identify(text.cast("string"))
