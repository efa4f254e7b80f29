"""gatehouse: entitlement analytics and bulk account processing on Spark.

The library works on the tables of an access-control service (accounts,
roles, permission grants, a dashboard catalogue) and on the request streams
that service receives (sign-ups, account changes, sign-ins, bearer tokens,
HTTP requests).  Every job takes DataFrames or a folder of Parquet tables and
returns DataFrames; the heavy lifting is plain Spark SQL (joins, aggregates,
windows, Structured Streaming state), so the same code runs on a laptop and on
a large cluster.

Packages:

* ``gatehouse.sources``   readers with declared schemas, log ingestion,
                          JSON body parsing, dashboard folder listings,
                          versioned state snapshots and JSON export.
* ``gatehouse.functions`` column expressions shared by the jobs (key folding,
                          bearer-token extraction, strict JSON typing, email
                          syntax, percent-decoding, epoch arithmetic).
* ``gatehouse.operators`` the jobs themselves: directory, access decisions,
                          session audits, integrity checks and account changes.
* ``gatehouse.plans``     ready-made jobs over a folder of tables, each a
                          function of ``(spark, base_dir)``, with reference SQL
                          where a job's result can be stated in SQL.
* ``gatehouse.streaming`` the continuously maintained request-volume job.
"""

from gatehouse.config import build_session, work_dir

__all__ = ["build_session", "work_dir"]
