"""Account-change jobs over the sign-up and account request tables.

The outcome reports judge every request against the stored state, one request kind at
a time (see :mod:`gatehouse.operators.accounts`); applying a batch follows the order of
arrival (see :mod:`gatehouse.operators.replay`).
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import allow_duplicate_json_keys, materialize, work_dir
from gatehouse.operators import accounts
from gatehouse.operators.applied import APPLIED, in_words, not_applied, with_applied
from gatehouse.operators.integrity import check_constraints, recheck_constraints
from gatehouse.operators.replay import replay_requests, revised_grants, revised_users
from gatehouse.schemas import GRANTS, USERS
from gatehouse.sources.bodies import parse_registrations
from gatehouse.sources.snapshots import (Revised, Snapshot, VersionTaken, changed_rows, newest_version,
                                         write_snapshot)
from gatehouse.sources.tables import read_state, read_table, table_identity

# Request kinds and the job applying a batch of one kind.
CHANGES = {
    "approve": accounts.approve_users,
    "create": accounts.create_users,
    "update": accounts.update_users,
    "delete": accounts.delete_users,
    "change_password": accounts.change_passwords,
    "promote": accounts.promote_users,
}
# Request kinds and the assessor deciding each against the stored state.
ASSESSORS = {
    "approve": accounts.assess_approvals,
    "create": accounts.assess_creations,
    "update": accounts.assess_updates,
    "delete": accounts.assess_deletions,
    "change_password": accounts.assess_password_changes,
    "promote": accounts.assess_promotions,
}
# What later runs go on from, stored beside the accounts.
MARKS = "name string, value long"


def registration_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every sign-up: applied, or rejected with the reason."""
    allow_duplicate_json_keys(spark)
    assessed = accounts.assess_registrations(read_state(spark, base),
                                          read_table(spark, base, "registrations"))
    return accounts.outcomes(assessed)


def first_administrators(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of setting up every signed-up person as an administrator: applied,
    or noop for an email that already has an account."""
    allow_duplicate_json_keys(spark)
    parsed = parse_registrations(read_table(spark, base, "registrations")).records
    return accounts.bootstrap_admins(read_state(spark, base), parsed.where(~F.col("malformed"))).outcomes


def account_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every account request, each kind assessed against the stored
    state: ``(seq, action, outcome, reason)``.  Bodies are parsed and callers
    looked up once for all kinds."""
    allow_duplicate_json_keys(spark)
    state = read_state(spark, base)
    gated = materialize(accounts.gate_requests(state, read_table(spark, base, "account_requests")))
    parts = []
    for action, assess in ASSESSORS.items():
        batch = gated.where(F.col("action") == action)
        parts.append(accounts.outcomes(assess(state, batch)).withColumn("action", F.lit(action)))
    return reduce(DataFrame.unionByName, parts).select("seq", "action", "outcome", "reason")


def apply_account_requests(spark: SparkSession, base: str) -> DataFrame:
    """Apply the sign-ups and account requests that have arrived since the last
    run, in their order of arrival, and return the accounts as they are then.

    The first run starts from the stored tables, later ones from the version the
    last one committed.  Other account tables are the start of another history."""
    root = work_dir(spark, "accounts", table_identity(spark, base, "portal_users"))
    return apply_requests_into(spark, base, root)


def account_faults(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking a rule of the schema after all account requests that have arrived are applied."""
    source = table_identity(spark, base, "portal_users")
    apply_account_requests(spark, base)
    return report_faults_into(spark, base, work_dir(spark, "accounts", source), work_dir(spark, "account_faults", source))


def report_faults_into(spark: SparkSession, base: str, root: str, reports: str) -> DataFrame:
    """The constraint report on the newest accounts under ``root``, kept under ``reports``.

    The first report checks every row.  A later one starts from the last and checks only what has
    changed since, unless the roles or permissions are others than then."""
    state, now, last = read_state(spark, base), newest_version(spark, root), newest_version(spark, reports)
    users, grants = now.read(spark, "portal_users", USERS), now.read(spark, "user_permissions", GRANTS)
    # Small tables, of which the report keeps a copy.
    dimensions = {"access_roles": state.roles, "permissions": state.permissions}
    known = last.version and all(
        table.exceptAll(last.read(spark, name)).isEmpty() and last.read(spark, name).exceptAll(table).isEmpty()
        for name, table in dimensions.items())
    if known:
        then = Snapshot(**json.loads(last.read(spark, "checked").first()["version"]))
        if then.version == now.version:
            return last.read(spark, "report")
        report = recheck_constraints(last.read(spark, "report"), state.roles, state.permissions, users, grants, *(
            materialize(changed_rows(spark, then, now, name)) for name in ("portal_users", "user_permissions")))
    else:
        report = check_constraints(state.roles, state.permissions, users, grants)
    checked = spark.createDataFrame([(json.dumps(now._asdict()),)], "version string")
    return write_snapshot(spark, reports, {"report": report, "checked": checked, **dimensions}, last).read(spark, "report")


def apply_requests_into(spark: SparkSession, base: str, root: str) -> DataFrame:
    """:func:`apply_account_requests` with its versions under ``root``.

    Requests take effect one after the other, in the order in which they arrived.  One that
    turns up late, after later ones have been applied, is applied by the run that finds it.
    Accounts and grants are written as one version, with this run's outcome per request, the set
    of requests applied so far and the last account id set aside."""
    allow_duplicate_json_keys(spark)
    while True:
        before = newest_version(spark, root)
        try:
            return _apply_after(spark, base, root, before).read(spark, "portal_users", USERS)
        except VersionTaken:  # another run has applied requests meanwhile: go on from its version
            continue


def _apply_after(spark: SparkSession, base: str, root: str, before: Snapshot) -> Snapshot:
    """The version after ``before``, or ``before`` itself if no request has arrived since."""
    state = read_state(spark, base)
    applied = spark.createDataFrame([], APPLIED)
    if before.version:
        marks = before.read(spark, "marks", MARKS)
        applied = in_words(before.read(spark, "applied_requests"))
        state = state.replace(users=before.read(spark, "portal_users", USERS),
                              grants=before.read(spark, "user_permissions", GRANTS),
                              last_user_id=marks.where("name = 'last_user_id'").first()["value"])
    signups = not_applied(read_table(spark, base, "registrations"), applied, 0)
    requests = not_applied(read_table(spark, base, "account_requests"), applied, 1)
    if before.version and signups.isEmpty() and requests.isEmpty():
        return before

    replayed = replay_requests(state, signups, requests)
    changed = replayed.changed
    return write_snapshot(spark, root, {
        "portal_users": Revised("id", changed.select("id"), state.users, lambda users: revised_users(users, changed)),
        "user_permissions": Revised("user_id", changed.select("id"), state.grants,
                                    lambda grants: revised_grants(grants, changed)),
        "request_outcomes": replayed.outcomes,
        "applied_requests": with_applied(applied, replayed.outcomes),
        "marks": spark.createDataFrame([("last_user_id", replayed.state.last_user_id)], MARKS)}, before)
