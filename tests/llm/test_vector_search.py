import math
import random

import numpy as np
from gatehouse.llm import vector_search
from gatehouse.llm.vector_search import nearest_vectors, segment_statistics
from pyspark.sql import functions as F
from tests.llm.support import clashing

VECTORS = "vec_id long, embedding array<float>, label int"


def expected(rows, k):
    """The definition, pair by pair."""
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for query in sorted(i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))


def searched(df, k=20):
    return sorted(tuple(r) for r in nearest_vectors(df, df.where(F.col("vec_id") % 20 == 0), k).collect())


def test_results_match_every_pair(spark, monkeypatch):
    rng = random.Random(6)
    common = [rng.uniform(-1, 1) for _ in range(48)]
    rows = [(i, common if i % 3 == 0 else [rng.uniform(-1, 1) for _ in range(48)], 0) for i in range(500)]
    rows += [(600, None, 0), (601, [None] * 48, 0), (620, [float("nan")] * 48, 0), (621, [float("inf")] * 48, 0),
             (None, common, 0)]
    df = clashing(spark.createDataFrame(rows, VECTORS))
    assert searched(df) == list(expected(rows, 20))
    monkeypatch.setattr(vector_search, "CANDIDATES_PER_BLOCK", 90)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 7)
    monkeypatch.setattr(vector_search, "_STRETCH", 16)
    assert searched(df, 5) == list(expected(rows, 5))


def test_few_short_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0], 0), (1, [1.0], 0), (2, [], 0), (20, [-1.0, 1.0, 5.0], 0)]
    df = spark.createDataFrame(rows, VECTORS)
    assert searched(df) == list(expected(rows, 20))
    assert searched(df.limit(0)) == []


def test_statistics_bound_products():
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(50, 37)), rng.normal(size=(60, 37))
    tightest = None
    for segments in (1, 4, 16):
        bound = segment_statistics(a, segments) @ segment_statistics(b, segments).T
        assert (bound >= a @ b.T - 1e-9).all()
        assert tightest is None or bound.mean() < tightest
        tightest = bound.mean()
