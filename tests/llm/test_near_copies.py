import random

import numpy as np
import xxhash
from gatehouse.llm.components import connected_components
from gatehouse.llm.near_copies import near_copies, near_fingerprints, simhash
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents


def smallest_reachable(nodes, links):
    best = dict(zip(nodes, nodes))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text)
             .translate({c: " " for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition():
    for text in ["", " \n", "One", "one TWO", "A b c", "É b\x0bc d\x85e  f a b c a b c", "w " * 70_000]:
        assert simhash(text.encode()) == plain_simhash(text)


def test_close_fingerprints_are_connected(spark):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    for value in values[:40]:
        for _ in range(rng.randrange(4)):
            for bit in rng.sample(range(64), rng.randrange(1, 4)):
                value ^= 1 << bit
            values.append(value)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in [*values, 0, 1, 3, 7, 1 << 62]})
    for most in (0, 1, 2, 3):
        links = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= most]
        found = [tuple(r) for r in near_fingerprints(spark.createDataFrame([(v,) for v in values], "f long"), most).collect()]
        assert set(map(tuple, map(sorted, found))) <= set(links)
        assert smallest_reachable(values, found) == smallest_reachable(values, links)


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(4)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *[(7, n) for n in range(20, 40)], (7, 7), (1, 2), (2, 1), (1, 2)]
    rows = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    nodes = sorted({n for a, b in links for n in (a, b)})
    assert sorted(map(tuple, rows)) == sorted(smallest_reachable(nodes, links).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_share_the_smallest_id_of_their_copies(spark):
    body = " ".join(f"word{i}" for i in range(400))
    texts = ["something else entirely said here", body, body + " end", None, "", body.upper(), " \n "]
    docs = clashing(documents(spark, texts))
    rows = {r.doc_id: r for r in near_copies(docs).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 1, 1, 3, 3, 1, 3]
    assert np.uint64(np.int64(rows[1].fingerprint) & np.int64(-1)) == np.uint64(simhash(body.encode()))
    unnamed = near_copies(docs.withColumn("doc_id", F.when(F.col("doc_id") > 1, F.col("doc_id"))))
    assert unnamed.count() == 7
    assert near_copies(docs.limit(0)).count() == 0
