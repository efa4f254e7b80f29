import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from gatehouse.llm import resampling
from gatehouse.llm.resampling import highest_values, resample
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def expected(rows, target):
    """The definition, feature by feature."""
    source = [bucket for _, text in rows for bucket in features(text)[1]]
    wanted = [bucket for text in target for bucket in features(text)[1]]
    s, t = ([counted[bucket] for bucket in range(10_000)] for counted in (Counter(source), Counter(wanted)))
    gain = [math.floor(1000 * math.log((b + 1) * (len(source) + 10_000) / ((a + 1) * (len(wanted) + 10_000))))
            for a, b in zip(s, t)]
    scored = []
    for i, text in rows:
        n, own = features(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket] for bucket in own)
        scored.append((n, i, len(own), weight,
                       None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((-score, i) for n, i, _, _, score in scored if n >= 20 and i is not None)
    ranks = {i: rank for rank, (_, i) in enumerate(able[:5 * len(able) // 100], 1)}
    return sorted(((i, n, weight, score, ranks.get(i)) for _, i, n, weight, score in scored), key=str)


def test_results_match_the_definition(spark, monkeypatch):
    # Invented words, with capitals, accents, digits and marks between them.
    rng = random.Random(8)
    words = ["Haus", "ÉTÉ", "été", "x1", "42", "naïve", "İ", "the", "of", "[a]", "b-c", "日本"]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "?!", "word " * 50_000]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame([(1, "the Haus of été, the Haus"), (2, None)], "item_id long, text string")
    rows = list(enumerate(texts)) + [(None, "the Haus of " * 30)]
    df = clashing(docs.unionByName(spark.createDataFrame([(None, rows[-1][1], "en", "a", 0)], docs.schema)))
    monkeypatch.setattr(resampling, "_PARTS", 4)
    found = sorted((tuple(r) for r in resample(df, benchmark).collect()), key=str)
    assert found == expected(rows, [benchmark_row.text for benchmark_row in benchmark.collect()])


def test_repeated_rows_are_drawn_no_more_often_than_asked(spark):
    docs = documents(spark, ["same words again and " * 10] * 40).withColumn("doc_id", F.lit(7))
    ranks = [r.rank for r in resample(docs, docs, percent=25).collect()]
    assert sorted(rank for rank in ranks if rank) == list(range(1, 11)) and len(ranks) == 40


def test_empty_tables(spark):
    docs = documents(spark, ["a few words of text " * 9] * 30)
    assert resample(docs.limit(0), docs).collect() == []
    assert sum(r.rank is not None for r in resample(docs, docs.limit(0), percent=10).collect()) == 3


@pytest.mark.parametrize("values", [[5], [3, 3, 3, 3], [-(2**62), 2**62, 0, 1, 1, None], list(range(-50, 4000, 3))])
def test_cutoff_is_found_by_counting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    falling = sorted((v for v in values if v is not None), reverse=True)
    for k in {1, 2, len(falling) // 2, len(falling)} - {0}:
        expected_cutoff = (falling[k - 1], sum(v > falling[k - 1] for v in falling)) if k <= len(falling) else None
        assert highest_values(df, F.col("v"), k) == expected_cutoff
