"""Sign-ups and account requests applied in the order in which they arrived.

Whether a request is carried out depends on the accounts as they are at that moment:
whether the caller is still an administrator, whether the account exists, who holds an
email.  That depends on the requests before it, so a batch can't be judged at once; and it
needn't be walked through one by one either:

1. every request is judged against the stored accounts;
2. the changes of the requests that pass give every account its versions, each valid from one
   request to another;
3. every request is judged again, against the versions valid at its time;
4. steps 2 and 3 repeat until no judgement changes.

The result is that of one request after the other.  The first request is judged right at
once, and when all requests before some point are, the next pass judges the one after it
right too, for good.  Mostly a few passes do: as many as the longest chain of requests of
which each one decides the next.

Accounts get their ids by arrival.  An id is set aside for every sign-up and creation with
valid fields, and stays unused when the request is refused, as with a database's counter.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.config import materialize
from gatehouse.functions.text import fold_key, is_blank
from gatehouse.operators.directory import ADMIN_ROLE
from gatehouse.operators.integrity import (assign_ids, insert_grants, resolve_permission_names,
                                           resolve_role, validate_fields)
from gatehouse.operators.joins import bounded_broadcast, hot_keys, split_hot_join
from gatehouse.schemas import USERS
from gatehouse.sources.bodies import parse_account_requests, parse_registrations
from gatehouse.sources.tables import State

SIGN_UP = "register"
INSERTS = (SIGN_UP, "create")
EDITS = (*INSERTS, "update")
# Kinds that name an account by id in their route.
ROUTED = ("approve", "update", "delete")
# The permission that comes with an approval.
APPROVED_PERMISSION = "view_historico"
# Microseconds of arrivals that are numbered together: about 18 minutes.
_NUMBERED_TOGETHER = 1 << 30


class Replayed(NamedTuple):
    """``state`` after all requests; ``outcomes`` with ``stream``, ``seq``, ``action``, ``outcome``
    and ``reason`` per request; ``versions`` of every account that a request asked about; the
    last version of those that were ``changed``."""

    state: State
    outcomes: DataFrame
    versions: DataFrame
    changed: DataFrame


def _arrivals(state: State, registrations: DataFrame, requests: DataFrame, last_id: int) -> DataFrame:
    """Both streams as one table of typed requests with their order of arrival ``at``."""
    signups = parse_registrations(registrations).records.withColumns(
        {"action": F.lit(SIGN_UP), "stream": F.lit(0)})
    changes = (parse_account_requests(requests)
               .withColumn("password_hash", F.when(F.col("action") == "change_password", F.col("new_password_hash"))
                           .otherwise(F.col("password_hash")))
               .withColumn("stream", F.lit(1)).drop("body", "new_password_hash"))
    edits = F.col("action").isin(*EDITS)
    every = (validate_fields(changes.unionByName(signups, allowMissingColumns=True))
             .withColumns({
                 "at": F.struct("ts", "stream", "seq"),
                 "request": F.monotonically_increasing_id(),
                 "actor_key": fold_key(F.col("actor_email")),
                 "email_key": fold_key(F.col("email")),
                 "refused": F.when(edits, F.col("reason")).when(F.col("malformed"), "malformed"),
                 "role_id": F.when(F.col("action") == SIGN_UP, resolve_role(state.roles, "User"))
                             .when(F.col("action") == "promote", resolve_role(state.roles, ADMIN_ROLE))
                             .otherwise(F.col("role_id"))}))
    roles = bounded_broadcast(state.roles).select(F.col("id").alias("role_id"), F.lit(True).alias("role_known"))
    every = materialize(every.join(roles, "role_id", "left")
                        .drop("actor_email", "reason", "valid", "malformed", "stream", "seq"))

    inserts = (every.where(F.col("action").isin(*INSERTS) & F.col("refused").isNull())
               .select("request", "at", F.unix_micros("ts").alias("micros")))
    new_ids = assign_ids(inserts, last_id, "micros", "new_id", _NUMBERED_TOGETHER, ties=["at"]).select("request", "new_id")
    named = (resolve_permission_names(every.where(edits).select(F.col("request").alias("seq"), "permissions"),
                                      state.permissions)
             .groupBy(F.col("seq").alias("request")).agg(F.collect_set("permission_id").alias("permission_ids")))
    return materialize(every.drop("permissions").join(new_ids, "request", "left").join(named, "request", "left"))


def _names(user_id: Column, email_key: Column) -> Column:
    """What an account can be looked up by: its id and its email."""
    return F.array(F.concat(F.lit("id "), user_id.cast("string")), F.concat(F.lit("email "), email_key))


def _lookups(arrivals: DataFrame) -> DataFrame:
    """The accounts that each request has to know about, as ``name`` and its ``part`` in the request."""
    def asked(part: str, name: Column, when: Column) -> Column:
        return F.when(when & name.isNotNull(), F.struct(F.lit(part).alias("part"), name.alias("name")))

    action = F.col("action")
    parts = F.array(
        asked("actor", F.concat(F.lit("email "), "actor_key"), action != SIGN_UP),
        asked("target", F.concat(F.lit("id "), F.col("target_id").cast("string")), action.isin(*ROUTED)),
        asked("holder", F.concat(F.lit("email "), "email_key"),
              action.isin(*EDITS, "promote") & F.col("refused").isNull()))
    return (arrivals.select("request", "at", F.explode(F.array_compact(parts)).alias("asked"))
            .select("request", "at", "asked.*"))


def account_versions(stored: DataFrame, changes: DataFrame, approved_permission: int | None) -> DataFrame:
    """Every version of the accounts in ``stored`` and ``changes``.

    ``stored`` has the account columns and ``permission_ids``; ``changes`` has ``id``, ``at``, the
    columns that a change sets (NULL: keeps), and whether it ``approved`` or removed
    (``gone``) the account.  A version holds from the request ``since`` (NULL: from the start)
    to just before the request ``until`` (NULL: to the end); the request that ends it still saw it.
    """
    order = Window.partitionBy("id").orderBy(F.col("at").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (stored.withColumns({"at": F.lit(None).cast(changes.schema["at"].dataType),
                                "approved": F.lit(False), "gone": F.lit(False)})
            .unionByName(changes).withColumn("_step", F.row_number().over(order)))
    kept = {name: F.last(name, ignorenulls=True).over(so_far) for name in (*USERS.fieldNames()[1:], "permission_ids")}
    # An approval adds a permission until the next edit replaces them all.
    listed = F.max(F.when(F.col("permission_ids").isNotNull(), F.col("_step"))).over(so_far)
    approved = F.max(F.when(F.col("approved"), F.col("_step"))).over(so_far)
    versions = rows.select(
        "id", F.col("at").alias("since"), F.lead("at").over(order).alias("until"),
        *[value.alias(name) for name, value in kept.items()],
        F.max("gone").over(so_far).alias("gone"),
        F.max(F.coalesce(F.col("gone"), F.lit(False)) | (F.col("permission_ids").isNotNull() & F.col("at").isNotNull()))
        .over(so_far).alias("grants_replaced"),
        F.coalesce(approved > listed, approved.isNotNull()).alias("_approved"))
    extra = F.array(F.lit(approved_permission).cast("int")) if approved_permission else F.array().cast("array<int>")
    held = F.coalesce("permission_ids", F.array().cast("array<int>"))
    return (versions.withColumn("permission_ids", F.when(F.col("_approved"), F.array_union(held, extra)).otherwise(held))
            .drop("_approved"))


def merged_versions(versions: DataFrame, columns: list[str]) -> DataFrame:
    """``versions`` with only ``columns``, those in a row that agree in them made one; removed
    accounts have none."""
    order = Window.partitionBy("id").orderBy(F.col("since").asc_nulls_first())
    facts = F.struct(*columns, "gone")
    starts = (versions.select("id", "since", *columns, "gone", F.row_number().over(order).alias("_step"),
                              facts.eqNullSafe(F.lag(facts).over(order)).alias("_same"))
              .where((F.col("_step") == 1) | ~F.col("_same")))
    return (starts.select("id", "since", F.lead("since").over(order).alias("until"), *columns, "gone")
            .where(~F.col("gone")).drop("gone"))


def _judge(arrivals: DataFrame, asked: DataFrame, versions: DataFrame, roles: DataFrame, hot: list) -> DataFrame:
    """Every request's ``outcome`` and ``reason`` given the account versions, and whom it ``affects``."""
    known = bounded_broadcast(roles).select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    accounts = (merged_versions(versions.withColumn("email_key", fold_key(F.col("email"))), ["email_key", "role_id"])
                .join(known, "role_id", "left")
                .select("id", "since", "until", "role", F.explode(_names(F.col("id"), F.col("email_key"))).alias("name")))
    valid = ((F.col("since").isNull() | (F.col("since") < F.col("at")))
             & (F.col("until").isNull() | (F.col("at") <= F.col("until"))))

    def of(part: str) -> Column:
        return F.when(F.col("part") == part, F.col("id"))

    # An email has one holder, but for faults in the stored accounts.
    seen = (split_hot_join(asked, accounts, "name", "inner", hot).where(valid).groupBy("request").agg(
        F.min(F.when((F.col("part") == "actor") & F.col("role").isNotNull(), F.struct("id", "role"))).alias("actor"),
        F.max(of("target")).alias("target"), F.sort_array(F.collect_set(of("holder"))).alias("holders")))
    action, actor = F.col("action"), F.col("actor.id")
    others = F.filter("holders", lambda holder: ~holder.eqNullSafe(F.col("target_id")) | (action != "update"))
    routed = action.isin(*ROUTED)
    noop = (routed & F.col("target").isNull()) | ((action == "promote") & (F.size("holders") < 1))
    reason = (F.when((action != SIGN_UP) & actor.isNull(), "unauthenticated")
              .when(~action.isin(SIGN_UP, "change_password") & (F.col("actor.role") != ADMIN_ROLE), "forbidden")
              .when(F.col("refused").isNotNull(), F.col("refused"))
              .when((action == "delete") & (actor == F.col("target_id")), "self_delete")
              .when(noop, None)
              .when(action.isin(*EDITS) & F.col("role_known").isNull(), "unknown_role")
              .when(action.isin(*EDITS) & (F.size(others) > 0), "email_taken"))
    affects = (F.when(action.isin(*INSERTS), F.array("new_id")).when(routed, F.array("target"))
               .when(action == "change_password", F.array(actor)).when(action == "promote", F.col("holders")))
    judged = arrivals.join(seen, "request", "left").withColumns({"reason": reason, "noop": F.coalesce(noop, F.lit(False))})
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(F.col("noop"), "noop").otherwise("applied")
    return (judged.withColumn("outcome", outcome)
            .select("request", "outcome", "reason",
                    F.when(F.col("outcome") == "applied", affects).alias("affects")))


def _changes(arrivals: DataFrame, judged: DataFrame) -> DataFrame:
    """What the applied requests set, one row per request and account."""
    action = F.col("action")
    inserted, edited = action.isin(*INSERTS), action.isin(*EDITS)
    new_hash = edited & ~((action == "update") & is_blank(F.col("password_hash")))
    return (arrivals.join(judged.where("outcome = 'applied'").select("request", "affects"), "request")
            .select(
                F.explode("affects").alias("id"), "at",
                *[F.when(edited, F.col(name)).alias(name) for name in ("full_name", "email")],
                F.when(new_hash | (action == "change_password"), F.col("password_hash")).alias("password_hash"),
                F.when(edited | (action == "promote"), F.col("role_id")).alias("role_id"),
                F.when(action == SIGN_UP, "pending").when(action.isin("create", "approve"), "active").alias("status"),
                F.when(action.isin("create", "approve"), True)
                 .when(action.isin(SIGN_UP, "change_password"), False).alias("must_change_password"),
                F.when(inserted, F.col("ts")).alias("created_at"),
                F.when(edited, F.coalesce("permission_ids", F.array().cast("array<int>"))).alias("permission_ids"),
                (action == "approve").alias("approved"), (action == "delete").alias("gone")))


def with_permissions(users: DataFrame, grants: DataFrame) -> DataFrame:
    """``users`` with the ids of their granted permissions as ``permission_ids``, each once."""
    held = (grants.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .groupBy(F.col("user_id").alias("id")).agg(F.collect_set("permission_id").alias("permission_ids")))
    return (users.join(held, "id", "left")
            .withColumn("permission_ids", F.coalesce("permission_ids", F.array().cast("array<int>"))))


def _involved(state: State, asked: DataFrame) -> DataFrame:
    """The stored accounts that the requests ask about."""
    named = (state.users.select("id", F.explode(_names(F.col("id"), fold_key(F.col("email")))).alias("name"))
             .join(asked.select("name").distinct(), "name", "left_semi").select("id").distinct())
    return with_permissions(state.users.join(named, "id", "left_semi"), state.grants)


def revised_users(users: DataFrame, changed: DataFrame) -> DataFrame:
    """``users`` with the ``changed`` accounts as they are now, without those that are gone."""
    return (users.join(changed.select("id"), "id", "left_anti").select(*USERS.fieldNames())
            .unionByName(changed.where(~F.col("gone")).select(*USERS.fieldNames())))


def revised_grants(grants: DataFrame, changed: DataFrame) -> DataFrame:
    """``grants`` with those of the ``changed`` accounts as they are now.  Stored rows stay as they
    are unless an edit or removal replaced them."""
    replaced = changed.where("grants_replaced").select(F.col("id").alias("user_id"))
    held = changed.where(~F.col("gone")).select(F.col("id").alias("user_id"),
                                                F.explode("permission_ids").alias("permission_id"))
    return insert_grants(grants.join(replaced, "user_id", "left_anti").select("user_id", "permission_id"), held)


def replay_requests(state: State, registrations: DataFrame, requests: DataFrame) -> Replayed:
    """Apply sign-ups and account requests one after the other, by time of arrival.

    Requests of one time count sign-ups first, then by ``seq``.  The reasons for refusal are those
    of the account jobs for one kind (see :mod:`gatehouse.operators.accounts`), except that an
    email that an earlier request took is simply taken.
    """
    if resolve_role(state.roles, "User") is None or resolve_role(state.roles, ADMIN_ROLE) is None:
        raise ValueError("the roles Admin and User are needed; seed the dimensions first")
    last_id = max(state.last_user_id, state.users.agg(F.max("id")).first()[0] or 0)
    arrivals = _arrivals(state, registrations, requests, last_id)
    asked = materialize(_lookups(arrivals))
    hot = hot_keys(asked.select("name"))
    approval = resolve_role(state.permissions, APPROVED_PERMISSION)
    stored = materialize(_involved(state, asked))

    def digest(judged: DataFrame) -> tuple:
        return tuple(judged.agg(F.sum(F.xxhash64("request", "outcome", "reason", "affects").cast("decimal(38,0)"))).first())

    def versions(judged: DataFrame) -> DataFrame:
        return account_versions(stored, _changes(arrivals, judged), approval)

    nothing = arrivals.select("request", F.lit("noop").alias("outcome"), F.array("target_id").alias("affects"))
    judged = materialize(_judge(arrivals, asked, versions(nothing), state.roles, hot))
    before, now = None, digest(judged)
    while now != before:
        judged = materialize(_judge(arrivals, asked, versions(judged), state.roles, hot))
        before, now = now, digest(judged)

    every = materialize(versions(judged))
    changed = every.where(F.col("until").isNull() & F.col("since").isNotNull())
    newest = arrivals.agg(F.max("new_id")).first()[0]
    outcomes = arrivals.join(judged, "request").select("at.stream", "at.seq", "action", "outcome", "reason")
    after = state.replace(users=revised_users(state.users, changed), grants=revised_grants(state.grants, changed),
                          last_user_id=max(last_id, newest or 0), revision=None)
    return Replayed(after, outcomes, every, changed)
