"""The operators applied to a folder of tables, each as a function of ``(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import work_dir
from gatehouse.llm.centroids import cluster_vectors
from gatehouse.llm.contamination import leaked_passages
from gatehouse.llm.language import fit_languages, identified_language
from gatehouse.llm.near_copies import near_copies
from gatehouse.llm.packing import pack_documents
from gatehouse.llm.quality import fit_quality, held_out, quality_score
from gatehouse.llm.resampling import resample
from gatehouse.llm.secrets import scan_secrets, secret_digest
from gatehouse.llm.shards import write_training_order
from gatehouse.llm.texts import page_text
from gatehouse.llm.url_filter import Rule, judge_urls
from gatehouse.llm.vector_search import nearest_vectors
from gatehouse.sources.tables import table_path

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]

#: Scores from here on count as good.
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_dir() -> str:
    """The folder of public vocabularies named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def secrets_of(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Secrets in ``docs``; a source owns a repository for each of its languages."""
    return scan_secrets(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"),
                        id_column=id_column)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, spans, and how many look live."""
    return secret_digest(secrets_of(table(spark, base_dir, "documents")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces and their places in packed training sequences."""
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_dir())


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token shards in training order; returns the manifest."""
    folder = f"{work_dir(spark, 'training_order', base_dir)}/{uuid.uuid4().hex}"
    return write_training_order(table(spark, base_dir, "documents"), folder, tokenizer_dir())[1]


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, from a model fitted on four fifths of the labels."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near copies."""
    found = near_copies(table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL verdict, by rule or else by its host's path templates.

    A page whose text the quality classifier turns down speaks against its template,
    any other text for it; pages without text say nothing.
    """
    model = fit_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    pages = table(spark, base_dir, "pages").withColumn("text", page_text("html"))
    unwanted = F.when(F.col("text").isNotNull(), quality_score(F.col("text"), model) < QUALITY_THRESHOLD)
    return judge_urls(pages, URL_RULES, unwanted)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in documents, with place and edit distance."""
    return leaked_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster and its distance from the cluster's centroid."""
    return cluster_vectors(table(spark, base_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; a twentieth is drawn and ranked by it."""
    return resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language, from a model that never sees a quarter of the documents."""
    docs = table(spark, base_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 4
    model = fit_languages(docs.where(remainder != 2))
    return (docs.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"),
                        identified_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
