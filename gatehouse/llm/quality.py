"""Quality classifier: a regularised quadratic discriminant over text statistics.

Junk and prose differ both in the typical values of simple statistics (symbols,
capitals, repetition) and in how these vary together, so each class gets a mean
and a covariance of its own.  The covariances are shrunk towards the pooled one
and towards a multiple of the identity, which keeps them invertible however few
labelled rows a class has.  A text's score is the probability of the good class,
from the difference of the two classes' Gaussian log densities; the densities use
the classes' Cholesky factors, computed once.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.texts import each_text

#: Labelled rows that are used to fit a model at most, those with the lowest
#: hash of their id; statistics of a dozen numbers settle long before this.
MAX_TRAINING_ROWS = 20_000

#: Weight of the pooled covariance, and of the identity, in a class covariance.
POOLED_WEIGHT, IDENTITY_WEIGHT = 0.1, 0.02

_UPPER, _LOWER, _DIGIT, _SPACE, _MARK, _SYMBOL, _OTHER = range(7)
_CLASS_OF_BYTE = np.full(256, _OTHER, np.uint8)
_CLASS_OF_BYTE[:128] = _SYMBOL
for _codes, _kind in ((range(65, 91), _UPPER), (range(97, 123), _LOWER), (range(48, 58), _DIGIT),
                      (b" \t\r\n\v\f", _SPACE), (b".,;:'\"-()?", _MARK)):
    _CLASS_OF_BYTE[list(_codes)] = _kind


#: Characters added to a text's length where shares are taken.
SMOOTHING = 30


def text_statistics(raw: bytes) -> list[float]:
    """Transformed statistics of a whole text, each of the order of one.

    Shares go through a square root, which spreads out the small ones; counts
    go through a logarithm.  Shares of characters are taken as if the text had
    ``SMOOTHING`` more, so that one capital doesn't make a short text stand
    out.  An empty text gives zeros.
    """
    words = raw.split()
    if not words:
        return [0.0] * N_STATISTICS
    n = len(raw)
    kinds = np.bincount(_CLASS_OF_BYTE[np.frombuffer(raw, np.uint8)], minlength=7) / (n + SMOOTHING)
    again = sum(map(operator.eq, words, islice(words, 1, None)))
    lines = raw.split(b"\n")
    shares = [kinds[_UPPER], kinds[_DIGIT], kinds[_MARK], kinds[_SYMBOL],
              again / len(words), 1 - len(set(lines)) / len(lines)]
    return [*np.sqrt(shares).tolist(), np.log1p(len(words)) / 5, np.log1p((n - len(words)) / len(words)),
            np.log1p(len(words) / len(lines)) / 5]


N_STATISTICS = 9


@dataclass(frozen=True)
class QualityModel:
    """Per class (bad, good): mean, inverse Cholesky factor, and log weight."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        bad, good = (weight - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
                     for mean, factor, weight in zip(self.means, self.factors, self.weights))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_discriminant(x: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the two classes' Gaussians.

    A class without any row gets the pooled Gaussian, so that only the class
    sizes speak; no rows at all give a score of one half everywhere.
    """
    n, d = x.shape
    means, covariances, sizes = [], [], []
    pooled = np.cov(x, rowvar=False, bias=True).reshape(d, d) if n else np.eye(d)
    for kind in (False, True):
        own = x[good == kind]
        sizes.append(len(own))
        means.append(own.mean(axis=0) if len(own) else x.mean(axis=0) if n else np.zeros(d))
        covariances.append(np.cov(own, rowvar=False, bias=True).reshape(d, d) if len(own) > 1 else pooled)
    factors, weights = [], []
    for covariance, size in zip(covariances, sizes):
        spread = max(np.trace(pooled) / d, 1e-6)
        shrunk = ((1 - POOLED_WEIGHT - IDENTITY_WEIGHT) * covariance + POOLED_WEIGHT * pooled
                  + IDENTITY_WEIGHT * spread * np.eye(d))
        factor = np.linalg.cholesky(shrunk)
        factors.append(np.linalg.inv(factor))
        weights.append(np.log((size + 1) / (n + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(weights))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(text: pa.Array) -> pa.Array:
    return pa.array([text_statistics(raw) for raw in each_text(text)], pa.list_(pa.float64()))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit a model on the labelled documents, at most ``max_rows`` of them.

    Rows without an id or label are left out; of a repeated label row one
    counts.  The bound keeps both the broadcast ids and the collected
    statistics small.
    """
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
              .groupBy(F.col(id_column).alias("id")).agg((F.max(label_column) == 1).alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id")
            .select("id", "good", _statistics("text").alias("statistics"))
            .dropDuplicates(["id"]).collect())
    return fit_discriminant(np.array([row.statistics for row in rows]).reshape(-1, N_STATISTICS),
                            np.array([row.good for row in rows], bool))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score column, 0 to 1, higher for texts like those labelled good.

    A missing text scores like an empty one.
    """
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = np.array([text_statistics(raw) for raw in each_text(column)]).reshape(-1, N_STATISTICS)
        return pa.array(model.scores(x))

    return score(text.cast("string"))


def held_out(id_column: Column) -> Column:
    """Whether a document belongs to the fifth that no model is fitted on."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))
