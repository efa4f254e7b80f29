"""Access decisions: who the caller is and what the service answers.

The service resolves a caller from the email in its token to an account and
role (an account without a known role cannot be resolved), lets anyone with
the ``Admin`` role administer accounts, and opens a dashboard for a caller
holding ``view_`` + the lower-cased dashboard name, or for any
administrator.  The account status is checked only at sign-in, so a
suspended account keeps working with a token it already holds.  Decisions
carry the HTTP status the service would answer.

Emails and permission names match ignoring accents and case (the database
collation); the ``Admin`` test, folder names and file names are exact.
When two accounts share an email under that matching, the lowest id wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.text import fold_key
from gatehouse.functions.timefn import epoch_seconds
from gatehouse.operators.dashboards import served_files
from gatehouse.operators.directory import ADMIN_ROLE
from gatehouse.operators.integrity import first_per_key
from gatehouse.operators.joins import bounded_broadcast, hot_keys, split_hot_join
from gatehouse.sources.tables import State

# Lifetime of an issued token, in minutes.
TOKEN_MINUTES = 480
PERMISSION_PREFIX = "view_"


def accounts_by_email(users: DataFrame, *more: str) -> DataFrame:
    """One account per email key (the lowest id), keyed by ``email_key``, with
    the columns of ``users`` named in ``more``.

    Only the columns a caller lookup needs travel through the shuffle; the
    password hash never does."""
    slim = users.select("id", "email", "full_name", "role_id", "status", "must_change_password",
                        *more)
    return (first_per_key(slim, fold_key(F.col("email")), order_col="id")
            .withColumn("email_key", fold_key(F.col("email"))))


def callers(state: State) -> DataFrame:
    """Resolvable callers: ``(email_key, user_id, email, full_name, role_id,
    role, status, must_change_password)``; an account without a known role is
    not one, so an email that two accounts share resolves to the first that has a role."""
    roles = bounded_broadcast(state.roles).select(F.col("id").alias("role_id"),
                                                 F.col("name").alias("role"))
    return (accounts_by_email(state.users.join(roles, "role_id"), "role")
            .withColumnRenamed("id", "user_id")
            .select("email_key", "user_id", "email", "full_name", "role_id", "role", "status",
                    "must_change_password"))


def principals(state: State) -> DataFrame:
    """:func:`callers` with ``permission_keys``, the folded names of the
    caller's grants (empty when none), bounded by the number of permissions."""
    names = bounded_broadcast(state.permissions).select(
        F.col("id").alias("permission_id"), fold_key(F.col("name")).alias("permission_key"))
    keys = (state.grants.join(names, "permission_id")
            .groupBy(F.col("user_id"))
            .agg(F.collect_set("permission_key").alias("permission_keys")))
    return (callers(state).join(keys, "user_id", "left")
            .withColumn("permission_keys",
                        F.coalesce(F.col("permission_keys"), F.array().cast("array<string>"))))


def resolve_principals(state: State, requests: DataFrame, email_col: str = "email") -> DataFrame:
    """``requests`` with the caller's account columns; NULL when the email
    resolves to no account with a known role."""
    caller = callers(state).drop("email").withColumnRenamed("full_name", "caller_name")
    return (requests.withColumn("email_key", fold_key(F.col(email_col)))
            .join(caller, "email_key", "left").drop("email_key"))


def login_decisions(state: State, attempts: DataFrame,
                    ttl_minutes: int = TOKEN_MINUTES) -> DataFrame:
    """Sign-in outcome per attempt ``seq``: ``(seq, code, status, sub, exp)``.

    401 for an unknown username or a password not verified (NULL counts as
    not verified); 403 with the account's status when it is not ``active``;
    otherwise 200 with the stored email as ``sub`` and the expiry ``exp`` in
    epoch seconds.  Role and reset flag play no part.
    """
    accounts = accounts_by_email(state.users).select("email_key", "email", "status")
    # Repeated deliveries of an attempt are exact copies.
    tried = (attempts.select("seq", "ts", "username", "password_ok").distinct()
             .withColumn("email_key", fold_key(F.col("username"))))
    # A kiosk account signs in all day: split it off the shuffle join.
    hot = hot_keys(attempts.select(fold_key(F.col("username"))))
    return sign_in_answers(split_hot_join(tried, accounts, "email_key", "left", hot), ttl_minutes)


def sign_in_answers(joined: DataFrame, ttl_minutes: int) -> DataFrame:
    """Sign-in outcomes of attempts that carry their account's ``email`` and ``status``."""
    known = F.col("email").isNotNull() & F.coalesce(F.col("password_ok"), F.lit(False))
    code = (F.when(~known, 401)
             .when(F.col("status").isNull() | (F.col("status") != "active"), 403)
             .otherwise(200))
    decided = joined.withColumn("code", code)
    ok = F.col("code") == 200
    return decided.select(
        "seq", "code",
        F.when(F.col("code") == 403, F.col("status")).alias("status"),
        F.when(ok, F.col("email")).alias("sub"),
        F.when(ok, epoch_seconds(F.col("ts")) + F.lit(60 * ttl_minutes)).alias("exp"))


def admin_gate(state: State, requests: DataFrame, actor_col: str = "actor_email") -> DataFrame:
    """``requests`` plus ``actor_id`` and ``code``: 401 when the actor cannot
    be resolved, 403 when its role is not exactly ``Admin``, else 200."""
    actors = callers(state).select("email_key", F.col("user_id").alias("actor_id"),
                                   F.col("role").alias("_actor_role"))
    # One administrator may make a large share of the requests.
    hot = hot_keys(requests.select(fold_key(F.col(actor_col))))
    joined = split_hot_join(requests.withColumn("email_key", fold_key(F.col(actor_col))),
                            actors, "email_key", "left", hot).drop("email_key")
    code = (F.when(F.col("actor_id").isNull(), 401)
             .when(F.col("_actor_role") != ADMIN_ROLE, 403)
             .otherwise(200))
    return joined.withColumn("code", code).drop("_actor_role")


def access_decisions(state: State, requests: DataFrame, email_col: str = "email",
                     dashboard_col: str = "dashboard", hot_emails: list | None = None
                     ) -> DataFrame:
    """Dashboard decision per request: ``requests`` plus ``user_id`` and
    ``code`` (401 unresolved caller, 403 not allowed, 200 allowed).

    ``hot_emails`` lists folded emails behind a large share of the requests
    (see :func:`gatehouse.operators.sessions.hot_subjects`); their rows join
    a broadcast of their accounts instead of the shuffle."""
    caller = principals(state).select("email_key", "user_id", "role", "permission_keys")
    joined = split_hot_join(requests.withColumn("email_key", fold_key(F.col(email_col))),
                            caller, "email_key", "left", hot_emails or []).drop("email_key")
    return dashboard_answers(joined, dashboard_col)


def dashboard_answers(joined: DataFrame, dashboard_col: str) -> DataFrame:
    """Dashboard decisions on requests that carry their caller's ``user_id``, ``role`` and
    ``permission_keys``."""
    wanted = fold_key(F.concat(F.lit(PERMISSION_PREFIX), F.lower(F.col(dashboard_col))))
    allowed = (F.col("role") == ADMIN_ROLE) | F.array_contains(F.col("permission_keys"), wanted)
    code = (F.when(F.col("user_id").isNull(), 401)
             .when(allowed, 200)
             .otherwise(403))
    return joined.withColumn("code", code).drop("role", "permission_keys")


def serve_dashboards(decisions: DataFrame, files: DataFrame,
                     dashboard_col: str = "dashboard") -> DataFrame:
    """Add the file served to allowed decisions; an allowed request for a
    folder without an entry file becomes 404.  401 and 403 stand."""
    served = bounded_broadcast(served_files(files).withColumnRenamed("dashboard", "_folder"))
    joined = decisions.join(served, F.col(dashboard_col) == F.col("_folder"), "left").drop("_folder")
    allowed = F.col("code") == 200
    return (joined
            .withColumn("file_name", F.when(allowed, F.col("file_name")))
            .withColumn("code", F.when(allowed & F.col("file_name").isNull(), 404)
                        .otherwise(F.col("code"))))


def visible_dashboards(state: State, catalogue: DataFrame) -> DataFrame:
    """The entitlement matrix ``(user_id, ord, dashboard)``: catalogue entries
    each account with a known role may open, by the rule of
    :func:`access_decisions` except that the page compares permission names
    exactly.  Accounts that may open none have no rows."""
    roles = bounded_broadcast(state.roles).select(F.col("id").alias("role_id"),
                                                 F.col("name").alias("role"))
    accounts = state.users.join(roles, "role_id").select(F.col("id").alias("user_id"), "role")
    dashboards = bounded_broadcast(catalogue).select(
        "ord", "dashboard",
        F.concat(F.lit(PERMISSION_PREFIX), F.lower(F.col("dashboard"))).alias("permission"))
    perms = bounded_broadcast(state.permissions).select(F.col("id").alias("permission_id"),
                                                       F.col("name").alias("permission"))
    granted = (state.grants.join(perms, "permission_id")
               .join(dashboards, "permission")
               .join(accounts.select("user_id"), "user_id", "left_semi")
               .select("user_id", "ord", "dashboard"))
    # Administrators see the whole catalogue, which opens to their role.
    open_to = dashboards.withColumn("role", F.when(F.col("dashboard").isNotNull(), ADMIN_ROLE))
    admins = accounts.join(open_to, "role").select("user_id", "ord", "dashboard")
    return granted.unionByName(admins).distinct()


def landing_views(state: State, sessions: DataFrame, hot_emails: list | None = None
                  ) -> DataFrame:
    """Where the page sends each session: ``(seq, view, show_admin)``.

    ``sessions`` carries ``seq``, ``verdict`` and ``sub`` (see
    :func:`gatehouse.operators.sessions.check_claims`).  No valid token or no
    resolvable account: ``login``; the reset flag set: ``force-reset``, even
    for administrators; otherwise ``user-dashboard``, with the admin panel
    for administrators.  ``hot_emails`` as for :func:`access_decisions`.
    """
    caller = callers(state).select("email_key", "user_id", "role", "must_change_password")
    keyed = sessions.withColumn("email_key", F.when(F.col("verdict") == "ok",
                                                    fold_key(F.col("sub"))))
    return landing_answers(split_hot_join(keyed, caller, "email_key", "left", hot_emails or []))


def landing_answers(joined: DataFrame) -> DataFrame:
    """Landing views of sessions that carry their caller's ``user_id``, ``role`` and
    ``must_change_password``."""
    view = (F.when(F.col("user_id").isNull(), "login")
             .when(F.coalesce(F.col("must_change_password"), F.lit(False)), "force-reset")
             .otherwise("user-dashboard"))
    return joined.select("seq", view.alias("view"),
                         ((view == "user-dashboard") & (F.col("role") == ADMIN_ROLE))
                         .alias("show_admin"))
