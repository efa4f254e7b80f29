import os

import numpy as np
from gatehouse.llm.jobs import document_quality
from gatehouse.llm.quality import fit_discriminant, fit_quality, quality_score
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_densities_match_the_textbook_formula():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(0, 1, (300, 2)), rng.normal(2, 0.5, (100, 2))])
    model = fit_discriminant(x, np.arange(400) >= 300)
    densities = []
    for mean, factor, size in zip(model.means, model.factors, (300, 100)):
        covariance = np.linalg.inv(factor.T @ factor)
        gaps = x - mean
        densities.append(np.exp(-0.5 * np.einsum("ij,jk,ik->i", gaps, np.linalg.inv(covariance), gaps))
                         / np.sqrt(np.linalg.det(covariance)) * (size + 1))
    assert np.allclose(model.scores(x), densities[1] / (densities[0] + densities[1]))


def test_odd_rows_get_a_score(spark):
    docs = clashing(documents(spark, [None, "", "!!!! #### $$$$", "Some plain words here.", "x" * 100_000]))
    for labelled in ([], [(3, 1)], [(2, 0), (3, 1), (3, 1), (None, 1), (0, None)]):
        labels = spark.createDataFrame(labelled, "doc_id long, quality int")
        scores = [r[0] for r in docs.select(quality_score(F.col("text"), fit_quality(docs, labels))).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
