"""Readers for a folder of service tables, one Parquet file or folder per table."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def is_folder(spark: SparkSession, base: str, name: str) -> bool:
    """Whether table ``name`` is a folder of files, which can grow, or one file."""
    return any(f"/{name}.parquet/" in file for file in read_table(spark, base, name).inputFiles())


def table_identity(spark: SparkSession, base: str, name: str) -> str:
    """Text that stays the same while table ``name`` is the same or only grows.

    A folder of files can grow and is known by its path; a single file is
    replaced as a whole and is known by its size and time as well."""
    path = table_path(base, name)
    if is_folder(spark, base, name):
        return path
    file = (read_table(spark, base, name)
            .select("_metadata.file_size", "_metadata.file_modification_time").first())
    return f"{path} {file}"


def table_state(spark: SparkSession, base: str, name: str) -> str:
    """Text that changes whenever a file of table ``name`` is added, removed or replaced."""
    files = read_table(spark, base, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return f"{table_path(base, name)} {files.agg(F.count('*'), F.bit_xor(F.xxhash64('*'))).first()}"


class Revision(NamedTuple):
    """Accounts as ``stored``, the ``rows`` changed since (account columns and
    ``gone``, one row per account), and the ``users`` that the two make up."""

    stored: DataFrame
    rows: DataFrame
    users: DataFrame


@dataclass(frozen=True)
class State:
    """The four stored tables of the service, read together.

    ``roles`` and ``permissions`` are small dimensions; ``users`` and
    ``grants`` grow with the number of accounts.  ``last_user_id`` is the largest
    account id known to have been given out, which may be that of a deleted account.
    ``revision`` tells how ``users`` came about, where bulk changes made them.
    """

    roles: DataFrame
    permissions: DataFrame
    users: DataFrame
    grants: DataFrame
    last_user_id: int = 0
    revision: Revision | None = None

    def replace(self, **changes: DataFrame | int) -> "State":
        return dataclasses.replace(self, **changes)


def read_state(spark: SparkSession, base: str) -> State:
    """Load roles, permissions, users and grants from a table folder."""
    return State(
        roles=read_table(spark, base, "access_roles"),
        permissions=read_table(spark, base, "permissions"),
        users=read_table(spark, base, "portal_users"),
        grants=read_table(spark, base, "user_permissions"),
    )


def read_state_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
                    num_partitions: int = 64) -> State:
    """Load the four tables straight from the service's SQL database.

    The large tables are read in ``num_partitions`` parallel slices of their
    numeric key, so no single connection carries a whole table.
    """
    def bounded(table: str, column: str) -> DataFrame:
        bounds = (spark.read.jdbc(
            url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
            properties=properties).first())
        lo, hi = (bounds[0] or 0), (bounds[1] or 0)
        return spark.read.jdbc(url, table, column=column, lowerBound=lo,
                               upperBound=hi + 1, numPartitions=num_partitions,
                               properties=properties)

    users = bounded("users", "id").withColumnRenamed("password", "password_hash")
    return State(
        roles=spark.read.jdbc(url, "roles", properties=properties),
        permissions=spark.read.jdbc(url, "permissions", properties=properties),
        users=users.select(*TABLES["portal_users"].fieldNames()),
        grants=bounded("user_permissions", "user_id"),
    )
