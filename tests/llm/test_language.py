import os
from collections import Counter

import numpy as np
from gatehouse.llm import language
from gatehouse.llm.jobs import document_languages
from gatehouse.llm.language import SMOOTHING, fit_languages, identified_language, ngram_counts
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    sure = [r for r in rows if r.lang]
    assert np.mean([r.lang_pred == r.lang for r in sure]) > 0.97


def test_counts_match_a_plain_count(monkeypatch):
    text = "Où est l'été?  42 Straße…\nİ" * 20
    whole = ngram_counts(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert all((a == b).all() for a, b in zip(ngram_counts(text), whole))
    # Runs that differ only in marks, digits and capitals are the same; others hardly ever meet.
    assert all((a == b).all() for a, b in zip(ngram_counts("AB, 7 cd"), ngram_counts("ab cd")))
    plain = " ab cd "
    runs = Counter(plain[i:i + n] for n in (1, 2, 3) for i in range(len(plain) - n + 1))
    assert sorted(ngram_counts("ab cd")[1]) == sorted(runs.values())


def test_probabilities_follow_bayes(spark):
    # Made-up two-word languages.
    docs = documents(spark, ["aaa bb", "aaa", "ccc dd"]).withColumn(
        "lang", F.when(F.col("doc_id") < 2, "x").otherwise("y"))
    model = fit_languages(docs)
    joint = []
    for share, texts in ((2 / 3, ["aaa bb", "aaa"]), (1 / 3, ["ccc dd"])):
        counts = np.full(language.BUCKETS, SMOOTHING)
        for text in texts:
            buckets, n = ngram_counts(text)
            counts[buckets] += n
        buckets, n = ngram_counts("b d")
        joint.append(share * np.prod((counts[buckets] / counts.sum()) ** n))
    (name, probability), = model.identify(["b d"])
    assert name == ("x" if joint[0] > joint[1] else "y") and np.isclose(probability, max(joint) / sum(joint))


def test_odd_rows_have_a_language_or_none(spark):
    docs = clashing(documents(spark, ["good words", "mots bons", None, "", "42 !?", "x" * 600_000, "été " * 9]))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") == 0, "en").when(F.col("doc_id") == 1, "fr"))
    found = docs.select(identified_language(F.col("text"), fit_languages(docs)).alias("f")).select("f.*").collect()
    assert [r.language for r in found[:5]] == ["en", "fr", "und", "und", "und"]
    assert {r.language for r in found[5:]} <= {"en", "fr"}
    unlearned = docs.select(identified_language(F.col("text"), fit_languages(docs.limit(0))).alias("f"))
    assert {tuple(r.f) for r in unlearned.collect()} == {("und", 0.0)}


def test_common_languages_are_learned_from_part_of_their_documents(spark):
    docs = documents(spark, ["the same text"] * 400)
    some, every = fit_languages(docs, max_documents=50), fit_languages(docs)
    assert some.languages == every.languages and not np.allclose(some.log_shares, every.log_shares)
