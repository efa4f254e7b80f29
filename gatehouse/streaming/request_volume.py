"""Hourly request volume over the HTTP request stream.

For each UTC hour: how many distinct requests arrived, how many distinct
tokens were presented and how many requests asked for a dashboard.  Rows may
arrive up to 48 hours late and still count in the hour they happened.

Design: every request row yields up to two keys, ``(hour, request seq)`` and
``(hour, token)``.  A watermarked streaming de-duplication keeps each key
once; its state for an hour is dropped 49 hours after the hour.  The
per-hour counts are an ordinary streaming aggregation over the surviving
keys, emitted in complete mode: the result holds one row per hour seen,
which grows with the time span, not with the traffic.  Splitting work by
hour also spreads a token that polls all day over many tasks.

State lives in the checkpoint folder, so a restarted query resumes where it
stopped instead of counting again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.paths import DASHBOARD_ROUTE
from gatehouse.functions.timefn import utc_hour_start
from gatehouse.functions.tokens import bearer_token
from gatehouse.schemas import HTTP_REQUESTS

# Rows may be 48 hours late; the watermarked column is cut to the hour, which
# can make a row look up to one hour later than it is.
LATENESS = "49 hours"
REQUEST, TOKEN = 0, 1


def read_request_stream(spark: SparkSession, folder: str, file_name: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the HTTP request log: every Parquet file in ``folder``, or only
    those named ``file_name`` when the folder holds other tables too."""
    reader = spark.readStream.schema(HTTP_REQUESTS)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def hourly_keys(requests: DataFrame) -> DataFrame:
    """``(window_start, kind, key, dashboard)``: one request key per row and
    one token key per row that presents a token."""
    token = bearer_token(F.col("auth_header"), F.col("query_token"))
    keys = F.array(
        F.struct(F.lit(REQUEST).alias("kind"), F.col("seq").cast("string").alias("key"),
                 F.col("path").startswith(DASHBOARD_ROUTE).alias("dashboard")),
        F.struct(F.lit(TOKEN).alias("kind"), token.alias("key"),
                 F.lit(False).alias("dashboard")))
    return (requests.select(utc_hour_start(F.col("ts")).alias("window_start"),
                            F.explode(keys).alias("k"))
            .select("window_start", "k.*")
            .where(F.col("key").isNotNull()))


def request_volume(requests: DataFrame) -> DataFrame:
    """Per-hour ``(window_start, requests, tokens, dashboard_requests)`` over a
    stream (or a static table) of HTTP requests."""
    distinct_keys = (hourly_keys(requests)
                     .withWatermark("window_start", LATENESS)
                     .dropDuplicates(["window_start", "kind", "key"]))
    is_request = F.col("kind") == REQUEST
    return distinct_keys.groupBy("window_start").agg(
        F.count_if(is_request).alias("requests"),
        F.count_if(F.col("kind") == TOKEN).alias("tokens"),
        F.count_if(is_request & F.col("dashboard")).alias("dashboard_requests"))


def run_request_volume(requests_stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None):
    """Start the query; each micro-batch rewrites the whole per-hour result at
    ``result_path`` (it is small), so a replayed batch writes the same rows.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps running on ``processing_time`` triggers."""
    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (request_volume(requests_stream).writeStream
              .outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()
