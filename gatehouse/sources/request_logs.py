"""Ingestion of the raw sign-in and HTTP request logs.

Each log is read with its declared schema.  Rows without ``seq`` or ``ts``
cannot be placed and go to a quarantine folder.  The rest are de-duplicated
on ``seq`` (a repeated delivery is an exact copy) and written into a table
partitioned by the UTC date of each row's own ``ts``, so late rows land in
the day they happened.  A run reads the whole log and replaces the whole
table, so a rerun or a restart after a failure writes the same tables, and a
day that has left the log leaves the table too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.timefn import utc_day
from gatehouse.schemas import TABLES
from gatehouse.sources.tables import read_table

REQUEST_LOGS = ("login_attempts", "http_requests")


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: rows with both ``seq`` and ``ts``, and the others."""
    placed = F.col("seq").isNotNull() & F.col("ts").isNotNull()
    return raw.where(placed), raw.where(~placed)


def dedupe_by_day(good: DataFrame) -> DataFrame:
    """One row per ``seq`` with its UTC ``day``, laid out for a write
    partitioned by day.

    A repeated delivery is an exact copy, so the distinct rows are one per
    ``seq``; the de-duplication combines copies map-side, so even a request
    delivered a huge number of times never gathers in one task.  The rows are
    then rebalanced on ``day``: adaptive execution cuts each day into
    partitions of the advisory size, so a write task holds one slice of one
    day and writes one file, however many days the log spans.
    """
    with_day = good.withColumn("day", utc_day(F.col("ts")))
    return with_day.distinct().hint("rebalance", "day")


def ingest_log(spark: SparkSession, base: str, name: str, out: str) -> DataFrame:
    """Ingest log ``name`` from ``base`` into ``out``; returns the per-day
    summary ``(table_name, day, kept, repeats)`` of the written table."""
    raw = read_table(spark, base, name)
    good, bad = split_bad_rows(raw)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
    (dedupe_by_day(good).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("day").parquet(f"{out}/tables/{name}"))

    # With its schema given, a table without rows can be read too.
    schema = T.StructType([*TABLES[name].fields, T.StructField("day", T.DateType())])
    written = spark.read.schema(schema).parquet(f"{out}/tables/{name}")
    kept = written.groupBy("day").agg(F.count(F.lit(1)).alias("kept"))
    delivered = (good.select(utc_day(F.col("ts")).alias("day"))
                 .groupBy("day").agg(F.count(F.lit(1)).alias("delivered")))
    return (kept.join(delivered, "day", "left")
            .select(F.lit(name).alias("table_name"), "day", "kept",
                    (F.coalesce(F.col("delivered"), F.col("kept")) - F.col("kept"))
                    .alias("repeats")))


def ingest_request_logs(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Ingest both request logs; one summary row per (table, day)."""
    summaries = [ingest_log(spark, base, name, out) for name in REQUEST_LOGS]
    return summaries[0].unionByName(summaries[1])
