"""Directory jobs over the stored state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gatehouse.config import work_dir
from gatehouse.operators import directory
from gatehouse.operators.integrity import check_constraints as constraint_report
from gatehouse.operators.listing import Listing, write_listing
from gatehouse.sources.snapshots import VersionTaken, newest_version, write_snapshot
from gatehouse.sources.tables import read_state, table_state


def user_directory(spark: SparkSession, base: str) -> DataFrame:
    """The administrator's user list: account, role and comma-joined permissions."""
    return directory.user_directory(read_state(spark, base))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each account's own profile with its permission list (empty, not NULL)."""
    return directory.user_profiles(read_state(spark, base))


def user_grants(spark: SparkSession, base: str) -> DataFrame:
    """Granted permission names per account, each pair once."""
    return directory.user_grants(read_state(spark, base))


def pending_users(spark: SparkSession, base: str) -> DataFrame:
    """The approval queue."""
    return directory.pending_users(read_state(spark, base))


def directory_first_page(spark: SparkSession, base: str) -> DataFrame:
    """The directory page as first shown: five rows sorted by email, then name."""
    return directory.page_with_permissions(read_state(spark, base))


def directory_counts(spark: SparkSession, base: str) -> DataFrame:
    """The directory page's summary line for its first page, no search."""
    return directory.directory_counts(directory.listed_accounts(read_state(spark, base)))


def permission_flags(spark: SparkSession, base: str,
                     names: tuple[str, ...] = directory.FORM_PERMISSIONS) -> DataFrame:
    """The edit form of every directory row: role id and one flag per check box."""
    return directory.permission_flags(directory.user_directory(read_state(spark, base)), list(names))


def directory_search(spark: SparkSession, base: str, text: str = "admin example") -> DataFrame:
    """Directory rows in whose email, name and role every word of ``text`` occurs."""
    state = read_state(spark, base)
    return directory.with_permissions(
        state, directory.search_directory(directory.listed_accounts(state), text))


def _listing(spark: SparkSession, base: str) -> Listing:
    """The listing of the stored accounts; written when first asked for, and again once their files change."""
    state = " ".join(table_state(spark, base, name) for name in ("portal_users", "access_roles"))
    root = work_dir(spark, "directory_listing", state)
    published = newest_version(spark, root)
    if not published.version:
        folder = f"{root}/{uuid.uuid4().hex}"
        write_listing(directory.listed_accounts(read_state(spark, base)), folder)
        try:
            published = write_snapshot(spark, root, {"listing": spark.createDataFrame([(folder,)], "folder string")},
                                       published)
        except VersionTaken:  # another job has written the same listing meanwhile
            published = newest_version(spark, root)
    return Listing(spark, published.read(spark, "listing").first()["folder"])


def directory_last_page(spark: SparkSession, base: str) -> DataFrame:
    """The last page of the directory, five rows or fewer, without sorting all accounts before it."""
    listing = _listing(spark, base)
    return directory.shown_with_permissions(read_state(spark, base), listing.page(max(1, listing.pages())))


def directory_indexed_search(spark: SparkSession, base: str, text: str = "admin example") -> DataFrame:
    """The rows of :func:`directory_search`, found through an index instead of by reading all accounts."""
    return directory.with_permissions(read_state(spark, base), _listing(spark, base).search(text))


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row that breaks a key, uniqueness, length, domain or
    foreign-key rule of the service's schema."""
    state = read_state(spark, base)
    return constraint_report(state.roles, state.permissions, state.users, state.grants)
