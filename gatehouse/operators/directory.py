"""The administrator's user directory and the profile each user sees.

* ``user_grants``: explicitly granted permission names per account;
* ``user_directory``: every account that has a role, with its role name and
  its permission names comma-joined (NULL when it holds none);
* ``user_profiles``: the same accounts with their permissions as an array
  (empty, not NULL) and the profile columns, never the password hash;
* ``pending_users``: the approval queue;
* ``search_directory``, ``directory_page``, ``directory_counts``: the
  directory page's search box, sorting, paging and "rows x to y of n" line, none
  of which needs permissions; ``with_permissions`` adds them to what is shown;
* ``permission_flags`` / ``flags_to_permissions``: the edit form's check
  boxes, one boolean per permission, and back.

Repeated grant rows count once and grants of unknown permissions are
ignored; accounts whose role is missing or unknown are not listed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.joins import bounded_broadcast
from gatehouse.sources.tables import State

ADMIN_ROLE = "Admin"
# Role ids the edit form offers: administrators and everyone else.
ADMIN_ROLE_ID, USER_ROLE_ID = 1, 2
# Permissions that have a check box on the edit form.
FORM_PERMISSIONS = ("view_historico", "view_conceptos")
# Page sizes the directory page offers; the first is the default.
PAGE_SIZES = (5, 10, 25, 50)


def user_grants(state: State) -> DataFrame:
    """``(user_id, permission)``: granted permission names, each pair once."""
    names = bounded_broadcast(state.permissions).select(F.col("id").alias("permission_id"),
                                                       F.col("name").alias("permission"))
    return (state.grants.join(names, "permission_id")
            .select("user_id", "permission").distinct())


def _permission_sets(state: State) -> DataFrame:
    """``(user_id, names)``: sorted distinct permission names per account.

    One shuffle on ``user_id``; the set is built map-side first and is bounded
    by the number of permissions."""
    names = bounded_broadcast(state.permissions).select(F.col("id").alias("permission_id"),
                                                       F.col("name").alias("permission"))
    return (state.grants.join(names, "permission_id")
            .groupBy("user_id")
            .agg(F.sort_array(F.collect_set("permission")).alias("names")))


def _with_role(state: State) -> DataFrame:
    roles = bounded_broadcast(state.roles).select(F.col("id").alias("role_id"),
                                                 F.col("name").alias("role"))
    return state.users.join(roles, "role_id")


def listed_accounts(state: State) -> DataFrame:
    """``(id, full_name, email, role)`` of every account with a known role."""
    return _with_role(state).select("id", "full_name", "email", "role")


def with_permissions(state: State, accounts: DataFrame) -> DataFrame:
    """Listed ``accounts`` with ``current_permissions``, comma-joined."""
    joined = accounts.join(_permission_sets(state).withColumnRenamed("user_id", "id"), "id", "left")
    return joined.select("id", "full_name", "email", "role",
                         F.array_join("names", ",").alias("current_permissions"))


def user_directory(state: State) -> DataFrame:
    """``(id, full_name, email, role, current_permissions)`` for every account
    with a known role, any status.  Permission names are sorted and
    comma-joined, never truncated; NULL when the account holds none."""
    return with_permissions(state, listed_accounts(state))


def user_profiles(state: State) -> DataFrame:
    """Profile of every account with a known role: account columns except the
    hash, the role name and the sorted permission names (``[]`` when none)."""
    joined = _with_role(state).join(_permission_sets(state).withColumnRenamed("user_id", "id"),
                                    "id", "left")
    return joined.select(
        "id", "full_name", "email", "role_id", "status", "must_change_password", "created_at",
        "role", F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("permissions"))


def pending_users(state: State) -> DataFrame:
    """The approval queue: ``(id, full_name, email, created_at)`` of accounts
    awaiting approval, whatever their role."""
    return (state.users.where(F.col("status") == "pending")
            .select("id", "full_name", "email", "created_at"))


def search_terms(text: str) -> list[str]:
    """Words of a search box entry; a double-quoted phrase is one term."""
    return [t.strip('"') for t in re.findall(r'"[^"]*"|\S+', text or "") if t.strip('"')]


def searched_text(columns=("email", "full_name", "role")) -> Column:
    """The displayed text of ``columns`` in lower case, two blanks between them."""
    return F.lower(F.concat_ws("  ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]))


def search_match(text: str) -> Column:
    """True for rows in which every search term occurs, ignoring case, in the
    displayed text."""
    haystack = searched_text()
    match = F.lit(True)
    for term in search_terms(text):
        match = match & haystack.contains(term.lower())
    return match


def search_directory(directory: DataFrame, text: str) -> DataFrame:
    """Directory rows matching the search box entry ``text``."""
    return directory.where(search_match(text))


def page_order(by: str, ascending: bool) -> list[Column]:
    """Sort keys of the directory page: by the user cell or by role, then by id."""
    if by == "user":
        keys = [F.lower(F.col("email")), F.lower(F.col("full_name"))]
    elif by == "role":
        keys = [F.lower(F.col("role"))]
    else:
        raise ValueError(f"cannot sort the directory by {by!r}")
    keys = [k.asc_nulls_first() if ascending else k.desc_nulls_last() for k in keys]
    return keys + [F.col("id").asc()]


def directory_page(directory: DataFrame, by: str = "user", ascending: bool = True,
                   page: int = 1, size: int = PAGE_SIZES[0], text: str = "") -> DataFrame:
    """One page of the (searched) directory sorted by the user cell (email,
    then name) or by role, ignoring case; ties break on ``id``.  Plans as a
    top-k, so only ``page * size`` rows per task are kept while sorting."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    ordered = search_directory(directory, text).orderBy(*page_order(by, ascending))
    return ordered.offset((page - 1) * size).limit(size)


def shown_with_permissions(state: State, shown: DataFrame, by: str = "user", ascending: bool = True) -> DataFrame:
    """The few accounts of a page, sorted, with their permissions; no others are looked up."""
    own = state.grants.join(F.broadcast(shown.select(F.col("id").alias("user_id"))), "user_id", "left_semi")
    return with_permissions(state.replace(grants=own), shown).orderBy(*page_order(by, ascending))


def page_with_permissions(state: State, by: str = "user", ascending: bool = True, page: int = 1,
                          size: int = PAGE_SIZES[0], text: str = "") -> DataFrame:
    """:func:`directory_page` of all accounts, with the permissions of the
    ``size`` accounts shown and of no others looked up."""
    shown = directory_page(listed_accounts(state), by, ascending, page, size, text)
    return shown_with_permissions(state, shown, by, ascending)


def directory_counts(directory: DataFrame, text: str = "", page: int = 1,
                     size: int = PAGE_SIZES[0]) -> DataFrame:
    """``(total, matched, first_row, last_row, pages)``: the page's summary
    line, "rows first_row to last_row of matched (filtered from total)";
    0 to 0 of 0 when nothing matches."""
    counts = directory.agg(F.count(F.lit(1)).alias("total"),
                           F.count_if(search_match(text)).alias("matched"))
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    first = (page - 1) * size + 1
    return counts.select(
        "total", "matched",
        F.when(F.col("matched") >= first, F.lit(first)).otherwise(F.lit(0)).cast("long")
        .alias("first_row"),
        F.when(F.col("matched") >= first, F.least(F.col("matched"), F.lit(page * size)))
        .otherwise(F.lit(0)).cast("long").alias("last_row"),
        F.ceil(F.col("matched") / F.lit(size)).cast("long").alias("pages"))


def permission_flags(directory: DataFrame, names: list[str]) -> DataFrame:
    """The edit form of each directory row: ``role_id`` (1 for ``Admin``, 2 for
    any other role) and one boolean column per permission name, true when the
    row's comma-joined permissions list it exactly."""
    listed = F.split(F.coalesce(F.col("current_permissions"), F.lit("")), ",")
    flags = [F.array_contains(listed, F.lit(n)).alias(n) for n in names]
    role_id = F.when(F.col("role") == ADMIN_ROLE, ADMIN_ROLE_ID).otherwise(USER_ROLE_ID)
    return directory.select("id", "full_name", "email", role_id.alias("role_id"), *flags)


def flags_to_permissions(form: DataFrame, names: list[str]) -> DataFrame:
    """Inverse of :func:`permission_flags`: the checked names as a list, in
    the order of ``names``."""
    checked = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    return form.select("id", "full_name", "email", "role_id", checked.alias("permissions"))

