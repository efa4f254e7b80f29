"""Listing of the dashboard folders on a file system or object store.

The service serves each dashboard from ``<base>/<dashboard>/<file>``.  This
reader turns such a tree into the ``dashboard_files`` table
``(dashboard, file_name, size_bytes)``.  Empty files are listed too: they
exist, and the service would serve them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.paths import percent_decode


def list_dashboard_folders(spark: SparkSession, base: str) -> DataFrame:
    """``(dashboard, file_name, size_bytes)`` of every file one level below
    the dashboard folders under ``base``.

    Sizes come from a ``binaryFile`` scan that never reads file contents; the
    scan leaves out empty files, so the file list itself comes from the scan's
    input listing, which includes them."""
    scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(base).select("path", "length"))
    scheme = r"^[A-Za-z0-9+.-]+:(//[^/]*)?"
    root = re.sub(scheme, "", base).rstrip("/")
    listed = spark.createDataFrame([(p,) for p in scan.inputFiles()],
                                   T.StructType([T.StructField("path", T.StringType())]))

    def relative(df: DataFrame) -> DataFrame:
        # The two listings spell paths differently (scheme, escaping); the
        # decoded "<folder>/<file>" tail is what they share.
        path = percent_decode(F.regexp_replace("path", scheme, ""))
        return (df.withColumn("_tail", F.regexp_extract(path, r"([^/]+/[^/]+)$", 1))
                # Files in the base folder itself or deeper down belong to no dashboard.
                .where(path == F.concat(F.lit(f"{root}/"), F.col("_tail"))).drop("path"))

    with_sizes = relative(listed).join(relative(scan), "_tail", "left")
    return with_sizes.select(
        F.regexp_extract(F.col("_tail"), r"^([^/]+)/", 1).alias("dashboard"),
        F.regexp_extract(F.col("_tail"), r"/([^/]+)$", 1).alias("file_name"),
        F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("size_bytes"))
