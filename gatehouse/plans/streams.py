"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.config import work_dir
from gatehouse.sources.tables import is_folder, table_identity, table_path
from gatehouse.streaming.request_volume import read_request_stream, run_request_volume

# Version of the streaming query's state layout: a query whose logic changes
# gets a new number, so it never resumes state written by an older one.
STATE_VERSION = 2


def request_volume_windows_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly request volume and distinct tokens, maintained by a streaming
    query over the HTTP request log.  The query runs until the log is
    consumed; its state and result live in the work folder, so a second run
    resumes instead of recounting.  A log that was replaced as a whole is a new
    stream and is counted anew."""
    root = work_dir(spark, f"request_volume_windows_stream/v{STATE_VERSION}",
                    table_identity(spark, base, "http_requests"))
    return request_volume_into(spark, base, root)


def request_volume_into(spark: SparkSession, base: str, root: str) -> DataFrame:
    """Run the hourly request-volume stream over ``base``'s HTTP request log
    with its state and result under ``root``; returns the result table."""
    # The log is one Parquet file beside the other tables, or a folder of them.
    if is_folder(spark, base, "http_requests"):
        stream = read_request_stream(spark, table_path(base, "http_requests"))
    else:
        stream = read_request_stream(spark, base, file_name="http_requests.parquet")
    query = run_request_volume(stream, f"{root}/result", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/result")
