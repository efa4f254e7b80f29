"""Log ingestion job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.config import work_dir
from gatehouse.sources.request_logs import ingest_request_logs as ingest


def ingest_request_logs(spark: SparkSession, base: str) -> DataFrame:
    """Load both request logs, quarantine unplaceable rows, drop repeated
    deliveries and write day-partitioned tables; returns the per-day counts."""
    return ingest(spark, base, work_dir(spark, "ingest_request_logs", base))
