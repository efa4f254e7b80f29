"""Ready-made jobs over a folder of service tables.

Each job is a function of ``(spark, base_dir)`` that reads the tables it
needs from ``base_dir`` (one ``<table>.parquet`` per table) and returns a
DataFrame.  Jobs that write (ingestion, state versions, streaming) put their
output in the shared work folder (see :func:`gatehouse.config.work_dir`).

Where a job's result can be stated in plain SQL, ``sql/<job>.sql`` holds
that statement, written for DuckDB over the same tables registered as views
under their file names; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL statement of ``job``."""
    return (_SQL_DIR / f"{job}.sql").read_text()


def reference_sql_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
