"""From crawled documents to packed training sequences.

Each stage takes the documents its predecessor kept and a folder with the other
tables; ``run`` applies them in order.  Every stage but the last returns documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import materialize, work_dir
from gatehouse.llm import jobs
from gatehouse.llm.contamination import leaked_passages
from gatehouse.llm.near_copies import near_copies
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.quality import fit_quality, held_out, quality_score
from gatehouse.llm.secrets import mask_secrets


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = jobs.table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= jobs.QUALITY_THRESHOLD)


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``row`` number of its own; ids may repeat or be missing."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: of those with the smallest id, the first."""
    rows = _numbered(docs)
    key = F.struct(F.col("doc.doc_id").isNull().alias("missing"), F.col("doc.doc_id").alias("id"), "row")
    copies = (near_copies(rows.select(key.alias("doc_id"), "doc.text"))
              .where(F.col("doc_id.row") != F.col("component_id.row")).select("doc_id.row"))
    return rows.join(copies, "row", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text holds no benchmark passage, whatever their ids."""
    rows = _numbered(docs)
    leaks = leaked_passages(rows.select("row", "doc.text"), jobs.table(spark, sf_dir, "benchmark"),
                            id_column="row").select("row")
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked.

    A text is its own key, as ids may repeat or be missing."""
    key = "hash of the text"
    keyed = docs.withColumn(key, F.xxhash64("text"))
    return (mask_secrets(keyed, jobs.secrets_of(keyed, key), key).drop(key)
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in training sequences."""
    return pack_documents(docs, jobs.tokenizer_dir())


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, each one's result written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark, 'corpus_pipeline', sf_dir)}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
