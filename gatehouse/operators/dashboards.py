"""Which file the service serves for a dashboard.

The service serves a dashboard from the folder of that name, trying a fixed
list of entry files in order and answering 404 when none exists.  Folder and
file names match exactly (case and accents count), as on Linux and object
stores; an empty file still exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.paths import dashboard_name
from gatehouse.operators.joins import bounded_broadcast

# Entry files the service looks for in a dashboard folder, in the order tried.
ENTRY_FILES = ("dashboard_standalone.html", "index.html", "dashboard.html")


def _priority():
    chain = None
    for rank, name in enumerate(ENTRY_FILES, start=1):
        cond = F.col("file_name") == name
        chain = F.when(cond, rank) if chain is None else chain.when(cond, rank)
    return chain


def entry_files(files: DataFrame) -> DataFrame:
    """Recognised entry files per folder, with their try order (1 first).

    Repeated listings of one file count once; folders outside the catalogue
    are kept."""
    return (files.where(F.col("file_name").isin(*ENTRY_FILES))
            .select("dashboard", "file_name", _priority().cast("int").alias("priority"))
            .distinct())


def served_files(files: DataFrame) -> DataFrame:
    """The single file served per folder: the recognised entry file tried first."""
    recognised = (files.where(F.col("file_name").isin(*ENTRY_FILES))
                  .select("dashboard", "file_name", _priority().alias("priority")))
    best = F.min(F.struct("priority", "file_name"))
    return recognised.groupBy("dashboard").agg(best["file_name"].alias("file_name"))


def resolve_dashboard_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """For every dashboard name requested in the log, the file served or NULL
    (404).  Names are the percent-decoded path remainders after the
    dashboard route; ``found`` tells whether a file exists."""
    names = (requests.select(dashboard_name(F.col("path")).alias("dashboard"))
             .where(F.col("dashboard").isNotNull()).distinct())
    return (names.join(bounded_broadcast(served_files(files)), "dashboard", "left")
            .select("dashboard", "file_name", F.col("file_name").isNotNull().alias("found")))
