"""Jobs that produce a new version of the stored state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.config import work_dir
from gatehouse.operators.accounts import seed_dimensions as add_seeds
from gatehouse.sources.snapshots import write_snapshot
from gatehouse.sources.tables import read_state


def seed_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Add the seed roles and permissions that are missing, write roles and
    permissions as one new state version, and return both tables tagged with
    their name."""
    state = add_seeds(read_state(spark, base))
    root = work_dir(spark, "state", base)
    written = write_snapshot(spark, root,
                             {"access_roles": state.roles, "permissions": state.permissions})
    tables = [written.read(spark, name).select(F.lit(name).alias("table_name"), "*")
              for name in ("access_roles", "permissions")]
    return reduce(DataFrame.unionByName, tables)
