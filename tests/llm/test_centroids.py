import hashlib
import math
import random

import numpy as np
from gatehouse.llm import centroids
from gatehouse.llm.centroids import cluster_vectors, squared_distances
from tests.llm.support import clashing

VECTORS = "vec_id long, embedding array<float>, label int"


def expected(rows, k, rounds, size):
    """The definition, vector by vector."""
    kept = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middles = [v for _, v in order[:k]]

    def assigned():
        for i, v in kept:
            yield i, v, *min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles))

    for _ in range(rounds):
        members = {}
        for _, v, _, c in assigned():
            members.setdefault(c, []).append(v)
        middles = [[sum(column) // len(members[c]) for column in zip(*members[c])] if c in members else m
                   for c, m in enumerate(middles)]
    last = list(assigned())
    inertia = {c: sum(d for _, _, d, own in last if own == c) for _, _, _, c in last}
    return sorted((str(i), c, d, inertia[c], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest()) for i, _, d, c in last)


def clustered(df, **settings):
    return sorted((str(r[0]), *r[1:]) for r in cluster_vectors(df, **settings).collect())


def test_results_match_every_distance(spark, monkeypatch):
    rng = random.Random(4)
    common = [0.25] * 7
    rows = [(i, common if i % 3 == 0 else [rng.gauss(i % 5, 0.4) for _ in range(7)]) for i in range(200)]
    # Ties, repeated rows, and vectors that can't take part.
    rows += [(5, rows[5][1]), (5, rows[5][1]), (300, [-1.0] * 7), (None, common), (301, None), (302, [1.0] * 6),
             (303, []), (304, [None] + [1.0] * 6), (305, [float("nan")] * 7), (306, [float("-inf")] * 7)]
    df = clashing(spark.createDataFrame([(*row, 0) for row in rows], VECTORS))
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 16)
    found = clustered(df, k=9, rounds=3, dimensions=7, block_width=3)
    assert found == expected(rows, 9, 3, 7)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-5.0, 0.5])]
    df = spark.createDataFrame([(*row, 0) for row in rows], VECTORS)
    assert clustered(df, dimensions=2) == expected(rows, 40, 5, 2)
    assert clustered(df.limit(0)) == clustered(df) == []


def test_distances_of_large_numbers_are_exact():
    x = np.array([[2**26, -(2**26) + 1], [3, 4]])
    assert squared_distances(x, x).tolist() == [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, q)) for q in x] for p in x]
