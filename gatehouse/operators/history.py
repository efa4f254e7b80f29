"""Access decisions with the accounts as they were when each request came.

A request is answered by the accounts of that moment: a grant revoked at noon still opens the
dashboard at 11:59.  Replaying the account requests gives every account its versions; a request
log is then joined with the version that held its email at its time, and decided by the same
rules as in :mod:`gatehouse.operators.access`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.text import fold_key
from gatehouse.operators.access import TOKEN_MINUTES, dashboard_answers, landing_answers, sign_in_answers
from gatehouse.operators.joins import bounded_broadcast, hot_keys, split_hot_join
from gatehouse.operators.replay import merged_versions, with_permissions
from gatehouse.sources.tables import State

# The time before the first version that is known of an account, and after the last.
_ALWAYS = ("0001-01-01", "9999-12-31")


def account_history(state: State, versions: DataFrame) -> DataFrame:
    """Every account over time: the columns of a decision, valid ``since`` a moment and before
    ``until`` another.

    ``state`` is the stored one, ``versions`` what a replay of later requests made of the accounts
    that these were about.  What is known first of an account holds for the time before as well.
    """
    untouched = (with_permissions(state.users.join(versions.select("id"), "id", "left_anti"), state.grants)
                 .withColumns({"since": F.lit(None).cast("timestamp"), "until": F.lit(None).cast("timestamp")}))
    columns = ["email", "role_id", "status", "must_change_password", "permission_ids"]
    changing = (merged_versions(versions.withColumn("permission_ids", F.sort_array("permission_ids")), columns)
                .withColumns({"since": F.col("since.ts"), "until": F.col("until.ts")}))
    every = untouched.select("id", "since", "until", *columns).unionByName(changing)
    first, last = (F.to_timestamp(F.lit(day)) for day in _ALWAYS)
    return (every.withColumns({"since": F.coalesce("since", first), "until": F.coalesce("until", last)})
            .where("since < until"))


def holders_over_time(history: DataFrame) -> DataFrame:
    """``history`` by ``email_key`` with one account per email at any moment: the lowest id.

    Only emails that several accounts have held are cut at every change and decided part by
    part, so that a large table of requests can join the result without a second look."""
    keyed = history.withColumn("email_key", fold_key(F.col("email")))
    shared = (keyed.groupBy("email_key").agg(F.min("id").alias("_a"), F.max("id").alias("_b"))
              .where("_a < _b").select("email_key"))
    several = keyed.join(shared, "email_key", "left_semi")
    cuts = several.select("email_key", F.explode(F.array("since", "until")).alias("_from")).distinct()
    parts = cuts.withColumn("_to", F.lead("_from").over(Window.partitionBy("email_key").orderBy("_from")))
    first = (parts.join(several, "email_key").where("since <= _from and _from < until")
             .groupBy("email_key", "_from", "_to")
             .agg(F.min_by(F.struct(*[name for name in history.columns if name not in ("since", "until")]), "id")
                  .alias("_first"))
             .select("email_key", F.col("_from").alias("since"), F.col("_to").alias("until"), "_first.*"))
    return keyed.join(shared, "email_key", "left_anti").unionByName(first)


def _at_the_time(history: DataFrame, requests: DataFrame, hot: list) -> DataFrame:
    """``requests`` (``email_key``, ``ts``) with the account that held the email at that time."""
    then = (F.col("since") <= F.col("ts")) & (F.col("ts") < F.col("until"))
    return split_hot_join(requests, holders_over_time(history), "email_key", "left", hot, then)


def _callers_over_time(state: State, history: DataFrame) -> DataFrame:
    """Accounts with a known role over time, with their ``role``."""
    roles = bounded_broadcast(state.roles).select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    return history.join(roles, "role_id")


def login_decisions_at_the_time(history: DataFrame, attempts: DataFrame,
                                ttl_minutes: int = TOKEN_MINUTES) -> DataFrame:
    """:func:`~gatehouse.operators.access.login_decisions` with each account as it was at the attempt's ``ts``."""
    tried = (attempts.select("seq", "ts", "username", "password_ok").distinct()
             .withColumn("email_key", fold_key(F.col("username"))))
    hot = hot_keys(attempts.select(fold_key(F.col("username"))))
    accounts = history.select("id", "since", "until", "email", "status")
    return sign_in_answers(_at_the_time(accounts, tried, hot), ttl_minutes)


def access_decisions_at_the_time(state: State, history: DataFrame, requests: DataFrame, email_col: str = "email",
                                 dashboard_col: str = "dashboard", hot_emails: list | None = None) -> DataFrame:
    """:func:`~gatehouse.operators.access.access_decisions` with each caller's role and grants as they were at the request's ``ts``."""
    names = (bounded_broadcast(state.permissions)
             .select(F.col("id").alias("permission_id"), fold_key(F.col("name")).alias("permission_key")))
    caller = _callers_over_time(state, history).select("id", "since", "until", "email", "role", "permission_ids")
    keys = (caller.select("id", "since", F.explode("permission_ids").alias("permission_id")).join(names, "permission_id")
            .groupBy("id", "since").agg(F.collect_set("permission_key").alias("permission_keys")))
    caller = (caller.drop("permission_ids").join(keys, ["id", "since"], "left")
              .withColumn("permission_keys", F.coalesce("permission_keys", F.array().cast("array<string>"))))
    keyed = requests.withColumn("email_key", fold_key(F.col(email_col))).withColumnRenamed(email_col, "_said")
    joined = _at_the_time(caller, keyed, hot_emails or []).drop("email_key", "email", "since", "until")
    return dashboard_answers(joined.withColumnsRenamed({"id": "user_id", "_said": email_col}), dashboard_col)


def landing_views_at_the_time(state: State, history: DataFrame, sessions: DataFrame,
                              hot_emails: list | None = None) -> DataFrame:
    """:func:`~gatehouse.operators.access.landing_views` with each caller's role and reset flag as they were at the session's ``ts``."""
    caller = _callers_over_time(state, history).select("id", "since", "until", "email", "role", "must_change_password")
    keyed = sessions.withColumn("email_key", F.when(F.col("verdict") == "ok", fold_key(F.col("sub"))))
    return landing_answers(_at_the_time(caller, keyed, hot_emails or []).withColumnRenamed("id", "user_id"))
