import random

from gatehouse.llm.contamination import SEED, allowed_edits, best_stretch, leaked_passages
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents

ITEM = "item_id long, text string"


def plain_best(item, text):
    """Smallest edit distance to any stretch, by the full table."""
    row = list(range(len(item) + 1))
    best = row[-1]
    for byte in text:
        new = [0]
        for i, own in enumerate(item):
            new.append(min(row[i] + (own != byte), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
    return "".join(letters)


def test_best_stretch_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(200):
        item = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 80)))
        text = bytes(rng.choice(b"abc") for _ in range(rng.randrange(0, 90)))
        distance, end = best_stretch(item, text)
        assert distance == plain_best(item, text)
        assert distance == len(item) or plain_best(item, text[:end]) == distance


def test_edited_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(8)
    items = [words(rng, rng.randrange(12, 60)) for _ in range(30)]
    planted, texts = [], []
    for n in range(150):
        item = rng.randrange(30)
        hidden = edited(rng, items[item], rng.randrange(allowed_edits(len(items[item])) + 1))
        planted.append(item if n % 3 else None)
        texts.append(" ".join(["é " + words(rng, 40), *([hidden] if n % 3 else []), words(rng, rng.randrange(50))]))
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM)
    found = {(r.doc_id, r.item_id): r for r in leaked_passages(clashing(documents(spark, texts)), benchmark).collect()}
    expected = {(n, item) for n, item in enumerate(planted) if item is not None}
    assert set(found) <= expected and len(found) >= 0.97 * len(expected)
    for (doc, item), r in found.items():
        stretch = texts[doc][r.start:r.end].encode()
        assert plain_best(items[item].encode(), stretch) == r.distance <= allowed_edits(len(items[item]))


def test_case_breaks_blocks_and_odd_rows(spark):
    passage = "The quick brown fox jumps over the lazy dog twice a day."
    docs = documents(spark, [passage.upper().replace(" ", "\n"), None, "", passage[:30], passage, passage, "x" * 100_000])
    items = [(1, passage), (1, passage), (None, passage), (3, None), (4, ""), (5, "x" * (SEED - 1)), (6, "y" * 40)]
    benchmark = spark.createDataFrame(items, ITEM)
    for block in (10, 1 << 20):
        rows = leaked_passages(docs, benchmark, block_bytes=block).collect()
        assert sorted((r.doc_id, r.item_id or 0, r.start, r.end, r.distance) for r in rows) == sorted(
            (doc, item, 0, len(passage), 0) for doc in (0, 4, 5) for item in (1, 1, 0))
    assert leaked_passages(docs, benchmark.limit(0)).count() == 0
    assert leaked_passages(docs.limit(0), benchmark).count() == 0
    assert leaked_passages(docs.withColumn("doc_id", F.lit(None).cast("long")), benchmark).count() == 9
