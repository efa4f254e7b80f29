"""Checks and building blocks shared by every account change.

* field checks on incoming requests (required fields, email syntax, lengths);
* email uniqueness against stored accounts;
* permission and role names to ids;
* new ids in arrival order;
* idempotent grant inserts;
* a full constraint report over the stored tables.

Emails and looked-up names match ignoring accents and case, like the
service's database collation; everything else matches exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatehouse.functions.email import email_syntax_ok, lower_domain
from gatehouse.functions.text import fold_key
from gatehouse.operators.joins import bounded_broadcast
from gatehouse.schemas import (MAX_DESCRIPTION_CHARS, MAX_EMAIL_CHARS, MAX_HASH_CHARS,
                               MAX_NAME_CHARS, MAX_ROLE_NAME_CHARS, USER_STATUSES)


def validate_registrations(parsed: DataFrame) -> DataFrame:
    """Field checks on parsed sign-ups: ``(seq, email, valid, reason)``.

    ``reason`` is the first failed check: ``malformed``, ``bad_email`` or
    ``too_long`` (name or email over 100 characters, hash over 255); NULL
    when all pass.  Empty names and hashes pass.  ``email`` comes back with
    its domain lower-cased, NULL for malformed bodies.
    """
    return validate_fields(parsed).select("seq", "email", "valid", "reason")


def validate_fields(parsed: DataFrame, name_col: str = "full_name", email_col: str = "email",
                    hash_col: str = "password_hash") -> DataFrame:
    """Add ``reason`` and ``valid`` to parsed requests and normalise ``email``.

    Works for any request kind carrying a name, an email and a hash; rows
    must have a boolean ``malformed`` column.
    """
    email = F.col(email_col)
    too_long = ((F.char_length(F.col(name_col)) > MAX_NAME_CHARS)
                | (F.char_length(email) > MAX_EMAIL_CHARS)
                | (F.char_length(F.col(hash_col)) > MAX_HASH_CHARS))
    reason = (F.when(F.col("malformed"), "malformed")
               .when(~email_syntax_ok(email), "bad_email")
               .when(too_long, "too_long"))
    return (parsed.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn(email_col, F.when(~F.col("malformed"), lower_domain(email))))


def email_key(col_name: str = "email") -> F.Column:
    """Matching key of an email: accents and case ignored, spaces kept."""
    return fold_key(F.col(col_name))


def split_by_existing_email(users: DataFrame, requests: DataFrame,
                            email_col: str = "email") -> tuple[DataFrame, DataFrame]:
    """``(taken, free)``: requests whose email an account already holds, in
    any status, and the others."""
    keyed = requests.withColumn("_email_key", email_key(email_col))
    existing = users.select(email_key("email").alias("_email_key"))
    taken = keyed.join(existing, "_email_key", "left_semi").drop("_email_key")
    free = keyed.join(existing, "_email_key", "left_anti").drop("_email_key")
    return taken, free


def resolve_permission_names(requests: DataFrame, permissions: DataFrame) -> DataFrame:
    """``(seq, permission_id)`` for every listed name matching a permission.

    ``requests`` carries ``seq`` and ``permissions`` (array<string>).  Names
    match ignoring accents and case but not white space; a name listed twice
    or in two spellings yields one row, unknown names yield nothing.  The
    names are folded and de-duplicated inside each request before the
    broadcast join, so no shuffle is needed.
    """
    keys = F.array_distinct(F.transform(F.col("permissions"), lambda n: fold_key(n)))
    listed = (requests.where(F.col("permissions").isNotNull())
              .select("seq", F.explode(keys).alias("_name_key")))
    dim = bounded_broadcast(permissions).select(F.col("id").alias("permission_id"),
                                                fold_key(F.col("name")).alias("_name_key"))
    return listed.join(dim, "_name_key").select("seq", "permission_id")


def resolve_role(roles: DataFrame, name: str) -> int | None:
    """Id of the role whose name matches ``name`` (accents and case ignored);
    None when there is none.  The lowest id wins if several match."""
    row = (roles.where(fold_key(F.col("name")) == fold_key(F.lit(name)))
           .agg(F.min("id")).first())
    return row[0]


def assign_ids(rows: DataFrame, high_water: int, order_col: str = "seq",
               id_col: str = "id", bucket_width: int = 1 << 16,
               ties: Sequence[str] = ()) -> DataFrame:
    """Give ``rows`` consecutive ids after ``high_water`` in ``order_col`` order.

    Ids are dense and reproducible: the same input always gets the same ids,
    however it is partitioned.  The ``order_col`` values must be unique, or be so
    together with the columns ``ties``, which order rows of one value.

    A running count done in two levels keeps every window small: rows are
    ranked inside buckets of ``bucket_width`` consecutive ``order_col`` values
    (at most that many rows each), buckets are offset by the running count of
    the earlier buckets of their group of ``bucket_width`` buckets, and groups
    by the running count of the earlier groups.  Only that last, tiny table
    (one row per 2^32 values of ``order_col`` with 64 Ki buckets) is ever
    ordered as a whole.
    """
    before = (Window.unboundedPreceding, -1)
    bucketed = rows.withColumn("_bucket", F.floor(F.col(order_col) / bucket_width))
    per_bucket = (bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
                  .withColumn("_group", F.floor(F.col("_bucket") / bucket_width)))
    per_group = per_bucket.groupBy("_group").agg(F.sum("_n").alias("_group_n"))
    group_offsets = per_group.select(
        "_group", F.coalesce(F.sum("_group_n").over(
            Window.orderBy("_group").rowsBetween(*before)), F.lit(0)).alias("_group_offset"))
    in_group = F.sum("_n").over(Window.partitionBy("_group").orderBy("_bucket").rowsBetween(*before))
    offsets = (per_bucket.join(bounded_broadcast(group_offsets), "_group")
               .select("_bucket", (F.col("_group_offset") + F.coalesce(in_group, F.lit(0)))
                       .alias("_offset")))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col, *ties))
    # One offset row per bucket: small next to the rows, but not bounded in
    # advance, so the planner (and adaptive execution) choose the join.
    return (bucketed.withColumn("_rank", rank)
            .join(offsets, "_bucket")
            .withColumn(id_col, (F.lit(high_water) + F.col("_offset") + F.col("_rank")).cast("long"))
            .drop("_bucket", "_offset", "_rank"))


def high_water(df: DataFrame, id_col: str = "id") -> int:
    """Largest id in ``df`` (0 when empty): where new ids start."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def add_grants(grants: DataFrame, pairs: DataFrame, users: DataFrame,
               permissions: DataFrame) -> DataFrame:
    """Insert-if-absent of ``(user_id, permission_id)`` pairs into the grants.

    Pairs whose user or permission does not exist are skipped, as are pairs
    already granted; repeated pairs are inserted once.  Running it again with
    the same pairs changes nothing.
    """
    candidates = (pairs.select("user_id", "permission_id")
                  .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
                  .join(bounded_broadcast(permissions).select(F.col("id").alias("permission_id")),
                        "permission_id", "left_semi"))
    return insert_grants(grants, candidates)


def insert_grants(grants: DataFrame, pairs: DataFrame) -> DataFrame:
    """``grants`` plus the ``pairs`` it lacks, each once.  For pairs known to
    name an existing account and permission."""
    new = (pairs.select("user_id", "permission_id").distinct()
           .join(grants, ["user_id", "permission_id"], "left_anti"))
    return grants.unionByName(new)


def check_constraints(roles: DataFrame, permissions: DataFrame, users: DataFrame,
                      grants: DataFrame) -> DataFrame:
    """Every row breaking a rule of the stored schema: ``(table_name, rule, key)``.

    Rules: primary keys unique and present, names and emails unique (accents
    and case ignored), required columns present, column lengths, the account
    status domain, and foreign keys of users and grants (a NULL role is legal).
    ``key`` is the offending row's key as text; a grant's is ``user:permission``.
    """
    def named(rule: str, key: F.Column) -> F.Column:
        return F.struct(F.lit(rule).alias("rule"), key.cast("string").alias("key"))

    def listed(df: DataFrame, table: str, found: list[F.Column]) -> DataFrame:
        return (df.select(F.explode(F.array_compact(F.array(*found))).alias("_found"))
                .select(F.lit(table).alias("table_name"), "_found.*"))

    def broken(df: DataFrame, table: str, rules: dict[str, tuple[F.Column, F.Column]]) -> DataFrame:
        """Every rule a single row can break, in one pass: rule to (broken, key)."""
        return listed(df, table, [F.when(bad, named(rule, key)) for rule, (bad, key) in rules.items()])

    def repeated(df: DataFrame, table: str, keys: dict[str, F.Column]) -> DataFrame:
        """Values held more than once, for all unique keys in one pass."""
        held = listed(df, table, [F.when(key.isNotNull(), named(rule, key)) for rule, key in keys.items()])
        return (held.groupBy("table_name", "rule", "key").agg(F.count("*").alias("_n"))
                .where(F.col("_n") > 1).drop("_n"))

    def dangling(df: DataFrame, table: str, rule: str, column: str, target: DataFrame,
                 key: F.Column) -> DataFrame:
        """Rows whose ``column`` names no row of ``target``."""
        lost = (df.where(F.col(column).isNotNull())
                .join(target.select(F.col("id").alias(column)), column, "left_anti"))
        return listed(lost, table, [named(rule, key)])

    row_id = F.col("id")
    checks = []
    for table, dim in (("access_roles", roles), ("permissions", permissions)):
        checks += [
            repeated(dim, table, {"primary_key": row_id, "unique_name": fold_key(F.col("name"))}),
            broken(dim, table, {
                "id_required": (row_id.isNull(), F.col("name")),
                "name_required": (F.col("name").isNull(), row_id),
                "name_length": (F.char_length("name") > MAX_ROLE_NAME_CHARS, row_id),
                "description_length": (F.char_length("description") > MAX_DESCRIPTION_CHARS, row_id)}),
        ]
    limits = {"full_name": MAX_NAME_CHARS, "email": MAX_EMAIL_CHARS, "password_hash": MAX_HASH_CHARS}
    status = F.col("status")
    user, permission = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("user_id", "permission_id"))
    pair_key = F.concat(user, F.lit(":"), permission)
    checks += [
        repeated(users, "portal_users", {"primary_key": row_id, "unique_email": email_key("email")}),
        broken(users, "portal_users", {
            "id_required": (row_id.isNull(), F.col("email")),
            **{f"{column}_required": (F.col(column).isNull(), row_id) for column in limits},
            **{f"{column}_length": (F.char_length(column) > limit, row_id)
               for column, limit in limits.items()},
            "status_domain": (status.isNull() | ~status.isin(*USER_STATUSES), row_id)}),
        dangling(users, "portal_users", "role_foreign_key", "role_id", bounded_broadcast(roles), row_id),
        repeated(grants, "user_permissions", {"primary_key": F.when(
            F.col("user_id").isNotNull() & F.col("permission_id").isNotNull(), pair_key)}),
        broken(grants, "user_permissions", {
            "key_required": (F.col("user_id").isNull() | F.col("permission_id").isNull(), pair_key)}),
        dangling(grants, "user_permissions", "user_foreign_key", "user_id", users, pair_key),
        dangling(grants, "user_permissions", "permission_foreign_key", "permission_id",
                 bounded_broadcast(permissions), pair_key),
    ]
    return reduce(DataFrame.unionByName, checks)


def recheck_constraints(report: DataFrame, roles: DataFrame, permissions: DataFrame, users: DataFrame,
                        grants: DataFrame, changed_users: DataFrame, changed_grants: DataFrame) -> DataFrame:
    """The ``report`` of :func:`check_constraints` brought up to date after a change.

    ``users`` and ``grants`` are the tables as they are now, ``changed_users`` and ``changed_grants``
    the rows that the change removed or added (an edited row is both).  Rules are checked again for
    the accounts and emails in these rows only.  Roles and permissions must not have changed, and
    changed rows must have ids."""
    ids = (changed_users.select("id").unionByName(changed_grants.select(F.col("user_id").alias("id"))).distinct())
    emails = changed_users.select(email_key("email").alias("_email")).distinct()
    user_ids = ids.withColumnRenamed("id", "user_id")
    by_id = check_constraints(roles, permissions, users.join(ids, "id", "left_semi"),
                              grants.join(user_ids, "user_id", "left_semi")).where("rule <> 'unique_email'")
    same_email = users.withColumn("_email", email_key("email")).join(emails, "_email", "left_semi")
    by_email = (same_email.groupBy("_email").agg(F.count("*").alias("_n")).where("_n > 1")
                .select(F.lit("portal_users").alias("table_name"), F.lit("unique_email").alias("rule"),
                        F.col("_email").alias("key")))
    # What each line of the report is about: an email, an account, or a row without an id.
    about = (F.when(F.col("rule") == "unique_email", F.concat(F.lit("email "), "key"))
             .when((F.col("table_name") == "portal_users") & (F.col("rule") != "id_required"),
                   F.concat(F.lit("id "), "key"))
             .when(F.col("table_name") == "user_permissions", F.concat(F.lit("id "), F.substring_index("key", ":", 1))))
    checked = (ids.select(F.concat(F.lit("id "), F.col("id").cast("string")).alias("_about"))
               .unionByName(emails.select(F.concat(F.lit("email "), "_email").alias("_about"))))
    kept = (report.where(~F.col("table_name").isin("access_roles", "permissions")).withColumn("_about", about)
            .join(checked, "_about", "left_anti").drop("_about"))
    return kept.unionByName(by_id).unionByName(by_email)


def first_per_key(rows: DataFrame, key: F.Column, order_col: str = "seq") -> DataFrame:
    """The row with the lowest ``order_col`` for each ``key`` value.

    An aggregation with ``min_by`` over a struct, which combines map-side, so
    a key holding a large share of the rows is never gathered in one task.
    """
    cols = rows.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (rows.withColumn("_key", key)
            .groupBy("_key").agg(F.min_by(packed, F.col(order_col)).alias("_row"))
            .select("_row.*"))
