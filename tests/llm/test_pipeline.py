import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.support import clashing, documents

PASSAGE = "Which of these many numbered planets is the third one from the sun, counting outwards?"


def test_each_stage_decides_and_the_rest_is_kept(spark, tmp_path):
    junk = ["$$$ ### !!! &&& %%% *** " * (5 + n) for n in range(12)]
    prose = [f"Paragraph {n} tells of event {n * 7} in the town, and of what people {n * 3} said about it.\n" * 1
             + " ".join(f"word{n}x{k}" for k in range(60)) for n in range(20)]
    # A made-up credential.
    texts = junk + prose + [prose[0] + " again", prose[1] + " " + PASSAGE, prose[2][:40] + " password=hunter22x", None]
    docs = clashing(documents(spark, texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i >= 12)) for i in range(32)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = docs
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id for r in kept.collect()}
    assert not seen["quality"] & set(range(12)) and seen["quality"] >= set(range(12, 32))
    assert seen["quality"] - seen["near copies"] <= {32, 33}
    assert 33 not in seen["benchmarks"] and seen["near copies"] - seen["benchmarks"] <= {33}
    assert seen["secrets"] == seen["benchmarks"]
    masked = kept.where("doc_id = 34").first()
    assert masked is None or masked.text.endswith("[secret]") and masked.n_chars == len(masked.text)

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == seen["secrets"]
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 1024


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(f"{kind}{n}" for n in range(50)) for kind in ("apple", "pear", "plum")]
    rows = [(7, texts[0]), (7, texts[0]), (9, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]),
            (3, texts[2]), (None, texts[2])]
    docs = clashing(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(texts[0], 7), (texts[1], None), (texts[2], 3)]


def test_leaked_rows_go_and_others_of_their_id_stay(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, "Quiz. " + PASSAGE), (None, "clean"), (4, PASSAGE + " Well?"), (4, "clean too"), (5, None)]
    docs = clashing(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean"), (4, "clean too"), (5, None)}


def test_rows_lose_their_own_secrets_whatever_their_ids(spark):
    # Made-up credentials; the second row quotes the first one's without reporting it as an assignment.
    rows = [(None, "a password=hunter22x b"), (None, "only hunter22x here"), (None, None), (5, "token=abcdef123"), (5, "x")]
    docs = clashing(spark.createDataFrame([(*row, "en", f"s{n}", 0) for n, row in enumerate(rows)],
                                          "doc_id long, text string, lang string, source string, n_chars long"))
    kept = corpus_pipeline.without_secrets(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.orderBy("source").collect()]
    assert [t and "[secret]" in t for t in texts] == [True, False, None, True, False] and texts[1] == rows[1][1]
