"""Dashboard file resolution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import dashboards
from gatehouse.sources.tables import read_table


def scan_dashboard_files(spark: SparkSession, base: str) -> DataFrame:
    """Recognised entry files in each dashboard folder, with their try order."""
    return dashboards.entry_files(read_table(spark, base, "dashboard_files"))


def resolve_dashboard_files(spark: SparkSession, base: str) -> DataFrame:
    """For every dashboard name requested, the file served or none (404)."""
    return dashboards.resolve_dashboard_files(read_table(spark, base, "http_requests"),
                                              read_table(spark, base, "dashboard_files"))
