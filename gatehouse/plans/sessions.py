"""Session-audit jobs over the HTTP request log and the issued tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.config import allow_duplicate_json_keys
from gatehouse.operators import sessions
from gatehouse.sources.tables import read_table


def extract_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Bearer token of every logged request, from its header or query string."""
    return sessions.extract_tokens(read_table(spark, base, "http_requests"))


def check_claims(spark: SparkSession, base: str) -> DataFrame:
    """Token verdict of every logged request: missing, invalid, no_subject or ok."""
    allow_duplicate_json_keys(spark)
    return sessions.check_claims(read_table(spark, base, "http_requests"),
                                 read_table(spark, base, "tokens"))


def expired_token_use(spark: SparkSession, base: str) -> DataFrame:
    """Signed tokens presented after they expired, with how often and how late."""
    allow_duplicate_json_keys(spark)
    return sessions.expired_token_use(read_table(spark, base, "http_requests"),
                                      read_table(spark, base, "tokens"))


def top_request_tokens(spark: SparkSession, base: str) -> DataFrame:
    """The 20 tokens behind the most requests: kiosks, scripts, leaked tokens."""
    return sessions.top_request_tokens(read_table(spark, base, "http_requests"), 20)
