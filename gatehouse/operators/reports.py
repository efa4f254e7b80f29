"""Usage reports built from the access decisions.

* ``dashboard_daily_usage``: per UTC day, dashboard and answer code, how many
  requests and how many distinct accounts;
* ``login_activity``: per account, its sign-in attempts split by outcome and
  its last successful sign-in, to spot guessed passwords, blocked accounts
  and accounts nobody uses.

Both are aggregations that combine map-side, so a kiosk account or a
dashboard polled all day never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.text import fold_key
from gatehouse.functions.timefn import utc_day
from gatehouse.operators.access import accounts_by_email
from gatehouse.sources.tables import State


def dashboard_daily_usage(decisions: DataFrame) -> DataFrame:
    """``(day, dashboard, code, requests, users)`` from per-request decisions
    carrying ``ts``, ``dashboard``, ``code`` and ``user_id``."""
    return (decisions.groupBy(utc_day(F.col("ts")).alias("day"), "dashboard", "code")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("user_id").alias("users")))


def login_activity(state: State, attempts: DataFrame) -> DataFrame:
    """``(user_id, attempts, succeeded, wrong_password, refused_status,
    last_success)`` for every account someone tried to sign in as.

    An attempt succeeds when the password is verified and the account is
    active; a verified password on any other status is refused."""
    accounts = accounts_by_email(state.users).select("email_key", F.col("id").alias("user_id"),
                                                     "status")
    tried = (attempts.select("seq", "ts", "username", "password_ok").distinct()
             .withColumn("email_key", fold_key(F.col("username"))))
    verified = F.coalesce(F.col("password_ok"), F.lit(False))
    # Counted before the join, so a busy account is one row in it.
    counted = tried.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(verified).alias("verified"),
        F.max(F.when(verified, F.col("ts"))).alias("last_verified"))
    active = F.coalesce(F.col("status") == "active", F.lit(False))
    return counted.join(accounts, "email_key").select(
        "user_id", "attempts", F.when(active, F.col("verified")).otherwise(0).alias("succeeded"),
        (F.col("attempts") - F.col("verified")).alias("wrong_password"),
        F.when(active, 0).otherwise(F.col("verified")).alias("refused_status"),
        F.when(active, F.col("last_verified")).alias("last_success"))
