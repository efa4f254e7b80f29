"""Access-decision jobs over the request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import allow_duplicate_json_keys
from gatehouse.functions.paths import DASHBOARD_ROUTE, dashboard_name
from gatehouse.operators import access, history, reports, sessions
from gatehouse.operators.replay import replay_requests
from gatehouse.sources.tables import State, read_state, read_table

ADMIN_ACTIONS = ("approve", "update", "create", "delete", "promote")
PROFILE_ROUTE = "/api/users/me"


def login_decisions(spark: SparkSession, base: str) -> DataFrame:
    """What the service answers to each sign-in attempt, and the token expiry."""
    return access.login_decisions(read_state(spark, base),
                                  read_table(spark, base, "login_attempts"))


def admin_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether each administrative account request passes the admin check:
    ``(seq, action, actor_id, code)``."""
    requests = (read_table(spark, base, "account_requests")
                .where(F.col("action").isin(*ADMIN_ACTIONS)))
    return access.admin_gate(read_state(spark, base), requests).select(
        "seq", "action", "actor_id", "code")


def _dashboard_sessions(spark: SparkSession, base: str) -> tuple[DataFrame, list]:
    """Dashboard requests with their caller's email (valid tokens only), and
    the folded emails behind the hot tokens."""
    allow_duplicate_json_keys(spark)
    requests = read_table(spark, base, "http_requests")
    tokens = read_table(spark, base, "tokens")
    views = (requests.where(F.col("path").startswith(DASHBOARD_ROUTE))
             .withColumn("dashboard", dashboard_name(F.col("path"))))
    verdicts = sessions.check_claims(views, tokens, keep=("ts", "dashboard"))
    hot = sessions.hot_subjects(tokens, sessions.hot_tokens(views))
    return verdicts.withColumn("email", F.when(F.col("verdict") == "ok", F.col("sub"))), hot


def dashboard_access_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Every dashboard request with the service's answer: 401 (no valid
    token or account), 403 (not entitled), 404 (no entry file) or 200 with
    the file served.  ``(seq, dashboard, user_id, code, file_name)``."""
    state = read_state(spark, base)
    requests, hot = _dashboard_sessions(spark, base)
    decided = access.access_decisions(state, requests, hot_emails=hot)
    return _served(spark, base, decided)


def _served(spark: SparkSession, base: str, decided: DataFrame) -> DataFrame:
    served = access.serve_dashboards(decided, read_table(spark, base, "dashboard_files"))
    return served.select("seq", "dashboard", "user_id", "code", "file_name")


def visible_dashboards(spark: SparkSession, base: str) -> DataFrame:
    """The entitlement matrix: catalogue dashboards each account may open."""
    return access.visible_dashboards(read_state(spark, base),
                                     read_table(spark, base, "dashboards"))


def landing_views(spark: SparkSession, base: str) -> DataFrame:
    """Where the page sends each profile request: login, forced password
    reset, or the dashboard list (with the admin panel for administrators)."""
    verdicts, hot = _profile_sessions(spark, base)
    return access.landing_views(read_state(spark, base), verdicts, hot_emails=hot)


def _profile_sessions(spark: SparkSession, base: str, *keep: str) -> tuple[DataFrame, list]:
    """Profile requests with their token's verdict, and the folded emails behind the hot tokens."""
    allow_duplicate_json_keys(spark)
    tokens = read_table(spark, base, "tokens")
    profile = read_table(spark, base, "http_requests").where(F.col("path") == PROFILE_ROUTE)
    hot = sessions.hot_subjects(tokens, sessions.hot_tokens(profile))
    return sessions.check_claims(profile, tokens, keep=keep), hot


def _history(spark: SparkSession, base: str) -> tuple[State, DataFrame]:
    """The stored state and every account over time: as stored, then as the sign-ups and
    account requests changed it."""
    allow_duplicate_json_keys(spark)
    state = read_state(spark, base)
    replayed = replay_requests(state, read_table(spark, base, "registrations"),
                               read_table(spark, base, "account_requests"))
    return state, history.account_history(state, replayed.versions)


def login_decisions_at_the_time(spark: SparkSession, base: str) -> DataFrame:
    """:func:`login_decisions`, but with each account as it was at the time of the attempt."""
    _, accounts = _history(spark, base)
    return history.login_decisions_at_the_time(accounts, read_table(spark, base, "login_attempts"))


def dashboard_access_at_the_time(spark: SparkSession, base: str) -> DataFrame:
    """:func:`dashboard_access_decisions`, but with the caller's role and grants at the time of the request."""
    state, accounts = _history(spark, base)
    requests, hot = _dashboard_sessions(spark, base)
    return _served(spark, base, history.access_decisions_at_the_time(state, accounts, requests, hot_emails=hot))


def landing_views_at_the_time(spark: SparkSession, base: str) -> DataFrame:
    """:func:`landing_views`, but with the caller's role and reset flag at the time of the request."""
    state, accounts = _history(spark, base)
    verdicts, hot = _profile_sessions(spark, base, "ts")
    return history.landing_views_at_the_time(state, accounts, verdicts, hot_emails=hot)


def dashboard_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day, dashboard and answer code: requests and distinct accounts."""
    state = read_state(spark, base)
    requests, hot = _dashboard_sessions(spark, base)
    decided = access.access_decisions(state, requests, hot_emails=hot)
    served = access.serve_dashboards(decided, read_table(spark, base, "dashboard_files"))
    return reports.dashboard_daily_usage(served)


def login_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per account: sign-in attempts by outcome and the last successful one."""
    return reports.login_activity(read_state(spark, base),
                                  read_table(spark, base, "login_attempts"))
