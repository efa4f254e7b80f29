"""Account changes applied in bulk.

Each job takes the current state and a table of requests of one kind and
returns the new state together with one outcome per request:
``(seq, outcome, reason)`` where ``outcome`` is ``applied``, ``noop`` or
``rejected``.  A batch is assessed against the state before it: rejections come
first (caller not an administrator, bad fields, constraint conflicts), an
unknown target is a ``noop``, among inserts of one email the earliest request
wins, and among edits of one account the latest accepted request wins.

Only the rows that a batch changes are computed; the new accounts are the stored
ones with those rows in place of their own.  Several batches can therefore be applied
in a row and each table written once at the end.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import materialize
from gatehouse.functions.text import fold_key, is_blank
from gatehouse.operators.access import admin_gate
from gatehouse.operators.directory import ADMIN_ROLE
from gatehouse.operators.integrity import (add_grants, assign_ids, high_water, insert_grants,
                                           resolve_permission_names, resolve_role,
                                           validate_fields)
from gatehouse.operators.joins import bounded_broadcast, split_hot_join
from gatehouse.sources.bodies import parse_account_requests, parse_registrations
from gatehouse.sources.tables import Revision, State

# Seed rows every state starts with: roles, then permissions, in insert order.
SEED_ROLES = (
    ("Admin", "Full system access"),
    ("User", "Limited access to assigned dashboards"),
)
SEED_PERMISSIONS = (
    ("view_historico", "Acesso al dashboard de Historico"),
    ("view_conceptos", "Acesso al dashboard de Conceptos"),
)


class Changed(NamedTuple):
    state: State
    outcomes: DataFrame


def _seed_frame(spark: SparkSession, seeds) -> DataFrame:
    return spark.createDataFrame(
        [(i, name, description) for i, (name, description) in enumerate(seeds, start=1)],
        "ord int, name string, description string")


def add_missing_seeds(existing: DataFrame, seeds: DataFrame) -> DataFrame:
    """``existing`` plus the seeds whose name it lacks (accents and case
    ignored).  New rows take ids after the largest existing id, in seed order;
    existing rows are never changed."""
    known = existing.select(fold_key(F.col("name")).alias("_key"))
    new = (seeds.withColumn("_key", fold_key(F.col("name")))
           .join(known, "_key", "left_anti"))
    start = high_water(existing)
    numbered = assign_ids(new.drop("_key"), start, order_col="ord")
    added = numbered.select(F.col("id").cast("int").alias("id"), "name", "description")
    return existing.select("id", "name", "description").unionByName(added)


def seed_dimensions(state: State, roles=SEED_ROLES, permissions=SEED_PERMISSIONS) -> State:
    """Add the seed roles and permissions whose names are new.

    Running it again changes nothing."""
    spark = state.roles.sparkSession
    return state.replace(
        roles=add_missing_seeds(state.roles, _seed_frame(spark, roles)),
        permissions=add_missing_seeds(state.permissions, _seed_frame(spark, permissions)))


# ---------------------------------------------------------------------------
# Shared pieces of the account changes.

def outcomes(assessed: DataFrame) -> DataFrame:
    """``(seq, outcome, reason)`` of assessed requests: ``rejected`` with the
    reason, ``noop`` for requests that change nothing, else ``applied``."""
    outcome = (F.when(F.col("_reason").isNotNull(), "rejected")
                .when(F.col("_noop"), "noop")
                .otherwise("applied"))
    return assessed.select("seq", outcome.alias("outcome"), F.col("_reason").alias("reason"))


def gate_requests(state: State, requests: DataFrame) -> DataFrame:
    """Account requests with typed bodies, the caller's ``actor_id`` and the
    administrator check's ``code``: what the assessors below decide on."""
    return admin_gate(state, parse_account_requests(requests))


def last_user_id(state: State) -> int:
    """Largest account id ever given out, deleted accounts included."""
    return max(state.last_user_id, high_water(state.users))


def revise_users(state: State, rows: DataFrame, gone: bool = False) -> State:
    """``state`` with ``rows``, one per account, in place of the accounts of
    their ids, or without those accounts if they are ``gone``."""
    stored, rows = state.users, rows.withColumn("gone", F.lit(gone))
    earlier = state.revision
    if earlier is not None and earlier.users is state.users:
        stored = earlier.stored
        both = (earlier.rows.withColumn("_later", F.lit(False))
                .unionByName(rows.withColumn("_later", F.lit(True))))
        rows = (both.groupBy("id").agg(F.max_by(F.struct(*rows.columns), "_later").alias("_row"))
                .select("_row.*"))
    rows = materialize(rows)
    users = (stored.join(rows.select("id"), "id", "left_anti").select(*stored.columns)
             .unionByName(rows.where(~F.col("gone")).drop("gone")))
    return state.replace(users=users, revision=Revision(stored, rows, users))


def _gate_reason() -> F.Column:
    return (F.when(F.col("code") == 401, "unauthenticated")
             .when(F.col("code") == 403, "forbidden"))


def _role_id_by_name(state: State, name: str) -> int:
    role = resolve_role(state.roles, name)
    if role is None:
        raise ValueError(f"role {name!r} is missing; seed the dimensions first")
    return int(role)


def _permission_id_by_name(state: State, name: str) -> int | None:
    row = (state.permissions.where(fold_key(F.col("name")) == fold_key(F.lit(name)))
           .agg(F.min("id")).first())
    return row[0]


def _known_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("target_id"))


def _email_owners(users: DataFrame) -> DataFrame:
    """``(_email_key, _owner_id)``: the accounts holding each email key."""
    return users.select(fold_key(F.col("email")).alias("_email_key"),
                        F.col("id").alias("_owner_id"))


def _new_users(rows: DataFrame, start: int, role_col: F.Column, status: str,
               must_change: bool) -> DataFrame:
    """Account rows for accepted inserts, ids after ``start`` by ``seq``;
    the request's ``seq`` is kept alongside the account columns."""
    numbered = assign_ids(rows, start)
    return numbered.select(
        "seq", "id", "full_name", "email", "password_hash", role_col.cast("int").alias("role_id"),
        F.lit(status).alias("status"), F.lit(must_change).alias("must_change_password"),
        F.col("ts").alias("created_at"))


def _first_claims(rows: DataFrame, key: F.Column) -> DataFrame:
    """``(seq, _first)``: whether each row is the earliest of its key.

    The earliest ``seq`` per key is an aggregation (combined map-side) and is
    joined back on the unique ``seq``, so a key claimed by a large share of
    the rows never gathers them in one task."""
    firsts = (rows.select(key.alias("_k"), "seq").groupBy("_k")
              .agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("_first")))
    return (rows.select("seq").join(firsts, "seq", "left")
            .select("seq", F.coalesce(F.col("_first"), F.lit(False)).alias("_first")))


# ---------------------------------------------------------------------------
# The changes.  Each kind has an assessor, which decides every gated request
# against the state before the batch (lazily: ``_reason`` and ``_noop`` per
# request), and an applier, which computes the assessment once and builds the
# new state.  Malformed requests have no email; ``split_hot_join`` spreads them.

def assess_registrations(state: State, registrations: DataFrame) -> DataFrame:
    # Several joins below read the typed sign-ups; parsing them for each costs far more.
    checked = materialize(validate_fields(parse_registrations(registrations).records))
    key = fold_key(F.col("email"))
    taken = _email_owners(state.users).select("_email_key").distinct() \
        .withColumn("_taken", F.lit(True))
    firsts = _first_claims(checked.where(F.col("valid")), key)
    reason = (F.when(~F.col("valid"), F.col("reason"))
               .when(F.col("_taken").isNotNull(), "email_taken")
               .when(~F.col("_first"), "email_taken_in_batch"))
    return (split_hot_join(checked.withColumn("_email_key", key), taken, "_email_key", "left", [])
            .join(firsts, "seq", "left")
            .withColumn("_reason", reason)
            .withColumn("_noop", F.lit(False)))


def register_users(state: State, registrations: DataFrame) -> Changed:
    """Self sign-ups.  Valid requests whose email no account holds become
    ``pending`` accounts with the ``User`` role, the reset flag clear and no
    grants; the earliest sign-up wins among sign-ups of one email."""
    assessed = materialize(assess_registrations(state, registrations))
    accepted = assessed.where(F.col("_reason").isNull())
    role = _role_id_by_name(state, "User")
    added = _new_users(accepted, last_user_id(state), F.lit(role), "pending", False)
    return Changed(revise_users(state, added.drop("seq")), outcomes(assessed))


def assess_approvals(state: State, gated: DataFrame) -> DataFrame:
    return (gated
            .join(_known_ids(state.users).withColumn("_known", F.lit(True)), "target_id", "left")
            .withColumn("_reason", _gate_reason())
            .withColumn("_noop", F.col("_known").isNull()))


def approve_users(state: State, requests: DataFrame) -> Changed:
    """Administrators approve accounts by id: the account becomes ``active``
    with the reset flag set, whatever its earlier status (approving again
    sets the flag again), and gains ``view_historico`` when that permission
    exists.  Unknown ids change nothing."""
    assessed = materialize(assess_approvals(state, gate_requests(state, requests)))
    applied = assessed.where(F.col("_reason").isNull() & ~F.col("_noop"))
    targets = applied.select(F.col("target_id").alias("id")).distinct()
    approved = (state.users.join(targets, "id", "left_semi")
                .withColumn("status", F.lit("active"))
                .withColumn("must_change_password", F.lit(True)))
    grants = state.grants
    permission = _permission_id_by_name(state, "view_historico")
    if permission is not None:
        pairs = targets.select(F.col("id").alias("user_id"),
                               F.lit(permission).cast("int").alias("permission_id"))
        grants = insert_grants(state.grants, pairs)
    return Changed(revise_users(state, approved).replace(grants=grants), outcomes(assessed))


def _checked_edits(state: State, gated: DataFrame) -> DataFrame:
    """Field checks shared by create and update requests."""
    roles = (bounded_broadcast(state.roles).select(F.col("id").alias("role_id"))
             .withColumn("_role_known", F.lit(True)))
    return validate_fields(gated).join(roles, "role_id", "left")


def assess_creations(state: State, gated: DataFrame) -> DataFrame:
    checked = _checked_edits(state, gated)
    key = fold_key(F.col("email"))
    taken = _email_owners(state.users).select("_email_key").distinct() \
        .withColumn("_taken", F.lit(True))
    reason = (F.when(F.col("code") != 200, _gate_reason())
               .when(~F.col("valid"), F.col("reason"))
               .when(F.col("_role_known").isNull(), "unknown_role"))
    preassessed = checked.withColumn("_reason", reason).withColumn("_email_key", key)
    firsts = _first_claims(preassessed.where(F.col("_reason").isNull()), key)
    return (split_hot_join(preassessed, taken, "_email_key", "left", []).join(firsts, "seq", "left")
            .withColumn("_reason", F.when(F.col("_reason").isNotNull(), F.col("_reason"))
                        .when(F.col("_taken").isNotNull(), "email_taken")
                        .when(~F.col("_first"), "email_taken_in_batch"))
            .withColumn("_noop", F.lit(False)))


def create_users(state: State, requests: DataFrame) -> Changed:
    """Administrators create accounts: ``active``, reset flag set, the chosen
    role and the named permissions.  A taken email or an unknown role is
    rejected; among creations of one email the earliest wins."""
    assessed = materialize(assess_creations(state, gate_requests(state, requests)))
    accepted = assessed.where(F.col("_reason").isNull())
    added = _new_users(accepted, last_user_id(state), F.col("role_id"), "active", True)
    pairs = (resolve_permission_names(accepted.select("seq", "permissions"), state.permissions)
             .join(added.select("seq", F.col("id").alias("user_id")), "seq")
             .select("user_id", "permission_id"))
    grants = insert_grants(state.grants, pairs)
    return Changed(revise_users(state, added.drop("seq")).replace(grants=grants), outcomes(assessed))


def assess_updates(state: State, gated: DataFrame) -> DataFrame:
    checked = _checked_edits(state, gated).join(
        _known_ids(state.users).withColumn("_known", F.lit(True)), "target_id", "left")
    owners = (_email_owners(state.users).groupBy("_email_key")
              .agg(F.min("_owner_id").alias("_owner_min"), F.max("_owner_id").alias("_owner_max")))
    taken_by_other = (F.col("_owner_min").isNotNull()
                      & ((F.col("_owner_min") != F.col("target_id"))
                         | (F.col("_owner_max") != F.col("target_id"))))
    reason = (F.when(F.col("code") != 200, _gate_reason())
               .when(~F.col("valid"), F.col("reason"))
               .when(F.col("_known").isNull(), F.lit(None))
               .when(F.col("_role_known").isNull(), "unknown_role")
               .when(taken_by_other, "email_taken"))
    keyed = checked.withColumn("_email_key", fold_key(F.col("email")))
    preassessed = (split_hot_join(keyed, owners, "_email_key", "left", [])
                   .withColumn("_reason", reason))
    live = preassessed.where(F.col("_reason").isNull() & F.col("_known").isNotNull())
    # An email no account holds may be claimed by edits of several accounts:
    # the account with the earliest claim keeps it.
    claims = (live.where(F.col("_owner_min").isNull())
              .groupBy("_email_key").agg(F.min_by("target_id", "seq").alias("_claimant")))
    return (split_hot_join(preassessed, claims, "_email_key", "left", [])
            .withColumn("_reason", F.when(F.col("_reason").isNotNull(), F.col("_reason"))
                        .when(F.col("_known").isNull(), F.lit(None))
                        .when(F.col("_claimant").isNotNull()
                              & (F.col("_claimant") != F.col("target_id")),
                              "email_taken_in_batch"))
            .withColumn("_noop", F.col("_known").isNull()))


def update_users(state: State, requests: DataFrame) -> Changed:
    """Administrators edit accounts by id: name, email and role are replaced,
    the hash only when the request's hash is not blank (empty, white space or
    NULL keeps it); status and reset flag stay; the grants are replaced by the
    named permissions.

    Checks run in order: caller, fields, then (for known accounts only) the
    role and email constraints; an unknown id is a no-op.  Another account's
    email or an unknown role rejects the request.  Among edits of one account
    the latest accepted one wins, with the last non-blank hash; when edits of
    different accounts claim one free email, the earliest claim gets it."""
    assessed = materialize(assess_updates(state, gate_requests(state, requests)))
    accepted = assessed.where(F.col("_reason").isNull() & ~F.col("_noop"))
    hash_seq = F.when(~is_blank(F.col("password_hash")), F.col("seq"))
    winners = (accepted.groupBy(F.col("target_id").alias("id"))
               .agg(F.max_by(F.struct("full_name", "email", "role_id", "permissions"), "seq")
                    .alias("_edit"),
                    F.max_by(F.col("password_hash"), hash_seq).alias("_hash")))
    edited = (state.users.join(winners, "id")
              .select("id", "_edit.full_name", "_edit.email",
                      F.coalesce(F.col("_hash"), F.col("password_hash")).alias("password_hash"),
                      "_edit.role_id", "status", "must_change_password", "created_at"))
    lists = winners.select(F.col("id").alias("seq"), F.col("_edit.permissions").alias("permissions"))
    revised = revise_users(state, edited)
    return Changed(revised.replace(grants=replace_grants(revised, lists)), outcomes(assessed))


def replace_grants(state: State, lists: DataFrame) -> DataFrame:
    """New grants table where every account in ``lists`` (``seq`` is the
    account id, ``permissions`` the names) holds exactly the named known
    permissions.  An empty or all-unknown list revokes everything."""
    targets = lists.select(F.col("seq").alias("user_id"))
    kept = state.grants.join(targets, "user_id", "left_anti")
    pairs = (resolve_permission_names(lists, state.permissions)
             .select(F.col("seq").alias("user_id"), "permission_id"))
    return add_grants(kept, pairs, state.users, state.permissions)


def assess_deletions(state: State, gated: DataFrame) -> DataFrame:
    reason = (F.when(F.col("code") != 200, _gate_reason())
               .when(F.col("actor_id") == F.col("target_id"), "self_delete"))
    return (gated
            .join(_known_ids(state.users).withColumn("_known", F.lit(True)), "target_id", "left")
            .withColumn("_reason", reason)
            .withColumn("_noop", F.col("_known").isNull()))


def delete_users(state: State, requests: DataFrame) -> Changed:
    """Administrators delete accounts by id, grants included.  Deleting
    oneself is refused; unknown ids change nothing.  The ids of deleted
    accounts are not given out again."""
    assessed = materialize(assess_deletions(state, gate_requests(state, requests)))
    gone = (assessed.where(F.col("_reason").isNull() & ~F.col("_noop"))
            .select(F.col("target_id").alias("id")).distinct())
    deleted = state.users.join(gone, "id", "left_semi")
    grants = state.grants.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    return Changed(revise_users(state, deleted, gone=True)
                   .replace(grants=grants, last_user_id=last_user_id(state)), outcomes(assessed))


def assess_password_changes(state: State, gated: DataFrame) -> DataFrame:
    reason = (F.when(F.col("actor_id").isNull(), "unauthenticated")
               .when(F.col("malformed"), "malformed"))
    return gated.withColumn("_reason", reason).withColumn("_noop", F.lit(False))


def change_passwords(state: State, requests: DataFrame) -> Changed:
    """Each caller sets its own password hash; the reset flag is cleared.
    The latest request of a caller wins.  No old-password check."""
    assessed = materialize(assess_password_changes(state, gate_requests(state, requests)))
    latest = (assessed.where(F.col("_reason").isNull())
              .groupBy(F.col("actor_id").alias("id"))
              .agg(F.max_by("new_password_hash", "seq").alias("_hash")))
    changed = (state.users.join(latest, "id")
               .withColumn("password_hash", F.col("_hash"))
               .withColumn("must_change_password", F.lit(False))
               .select(*state.users.columns))
    return Changed(revise_users(state, changed), outcomes(assessed))


def bootstrap_admins(state: State, requests: DataFrame) -> Changed:
    """First-administrator setup: for each new email (``seq, ts, full_name,
    email, password_hash``) add an ``active`` administrator with the reset
    flag clear and every current permission.  An existing email is left
    alone, not promoted.  Fails when the ``Admin`` role is missing."""
    admin = _role_id_by_name(state, ADMIN_ROLE)
    key = fold_key(F.col("email"))
    taken = _email_owners(state.users).select("_email_key").distinct() \
        .withColumn("_taken", F.lit(True))
    firsts = _first_claims(requests, key)
    assessed = (requests.withColumn("_email_key", key).join(taken, "_email_key", "left")
              .join(firsts, "seq", "left")
              .withColumn("_reason", F.lit(None).cast("string"))
              .withColumn("_noop", F.col("_taken").isNotNull() | ~F.col("_first")))
    assessed = materialize(assessed)
    accepted = assessed.where(~F.col("_noop"))
    added = _new_users(accepted, last_user_id(state), F.lit(admin), "active", False)
    revised = revise_users(state, added.drop("seq"))
    every = bounded_broadcast(state.permissions).select(F.col("id").alias("permission_id"))
    pairs = added.select(F.col("id").alias("user_id")).join(every, F.lit(True))
    return Changed(revised.replace(grants=insert_grants(state.grants, pairs)), outcomes(assessed))


def assess_promotions(state: State, gated: DataFrame) -> DataFrame:
    reason = (F.when(F.col("code") != 200, _gate_reason())
               .when(F.col("malformed"), "malformed"))
    holders = (_email_owners(state.users).groupBy("_email_key")
               .agg(F.count(F.lit(1)).alias("_owners")))
    keyed = gated.withColumn("_reason", reason).withColumn("_email_key", fold_key(F.col("email")))
    return (split_hot_join(keyed, holders, "_email_key", "left", [])
            .withColumn("_noop", F.col("_owners").isNull()))


def promote_users(state: State, requests: DataFrame) -> Changed:
    """Administrators give the ``Admin`` role to the accounts of the emails in
    the requests' bodies; status and everything else stay."""
    admin = _role_id_by_name(state, ADMIN_ROLE)
    assessed = materialize(assess_promotions(state, gate_requests(state, requests)))
    keys = assessed.where(F.col("_reason").isNull()).select("_email_key").distinct()
    promoted = (state.users.withColumn("_email_key", fold_key(F.col("email")))
                .join(keys, "_email_key", "left_semi")
                .withColumn("role_id", F.lit(admin).cast("int"))
                .select(*state.users.columns))
    return Changed(revise_users(state, promoted), outcomes(assessed))
