import datetime as dt
import json
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.schemas import HTTP_REQUESTS, LOGIN_ATTEMPTS
from gatehouse.sources import snapshots
from gatehouse.sources.dashboard_files import list_dashboard_folders
from gatehouse.sources.request_logs import ingest_request_logs
from gatehouse.sources.snapshots import (Revised, VersionTaken, export_json, newest_version, read_snapshot,
                                         write_snapshot)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="gatehouse-test-")


def test_snapshots_publish_tables_together(spark):
    root = scratch()
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([(2, "y")], "id int, name string")
    assert write_snapshot(spark, root, {"access_roles": a, "permissions": b}).version == 1
    assert write_snapshot(spark, root, {"access_roles": b}).version == 2
    assert newest_version(spark, root).version == 2
    assert [tuple(r) for r in read_snapshot(spark, root, "access_roles").collect()] == [(2, "y")]
    assert [tuple(r) for r in read_snapshot(spark, root, "permissions").collect()] == [(2, "y")]


def test_export_json_keeps_null_fields(spark):
    out = os.path.join(scratch(), "out")
    export_json(spark.createDataFrame([(1, None)], "id int, current_permissions string"), out)
    lines = [line for f in Path(out).glob("part-*") for line in f.read_text().splitlines()]
    assert [json.loads(line) for line in lines] == [{"id": 1, "current_permissions": None}]


def test_folder_listing_keeps_empty_files(spark):
    base = Path(scratch())
    (base / "Nómina").mkdir()
    (base / "Nómina" / "index.html").write_text("<html></html>")
    (base / "Vacio").mkdir()
    (base / "Vacio" / "dashboard.html").write_text("")
    got = sorted(tuple(r) for r in list_dashboard_folders(spark, str(base)).collect())
    assert got == [("Nómina", "index.html", 13), ("Vacio", "dashboard.html", 0)]


def _log_folder(spark):
    base = scratch()
    t = dt.datetime(2024, 1, 1, 23, 30)
    logins = [(1, t, "a", True), (1, t, "a", True), (2, t + dt.timedelta(hours=1), "b", False),
              (None, t, "c", True), (3, None, "d", True),
              (4, t - dt.timedelta(hours=30), "late", True)]
    http = [(10, t, "GET", "/api/users/me", None, "q"), (10, t, "GET", "/api/users/me", None, "q"),
            (11, None, "GET", "/api/users/me", None, None)]
    spark.createDataFrame(logins, LOGIN_ATTEMPTS).write.parquet(f"{base}/login_attempts.parquet")
    spark.createDataFrame(http, HTTP_REQUESTS).write.parquet(f"{base}/http_requests.parquet")
    return base


def test_ingest_dedupes_quarantines_and_reruns_to_the_same_tables(spark):
    base, out = _log_folder(spark), scratch()
    first = sorted(tuple(r) for r in ingest_request_logs(spark, base, out).collect())
    assert first == [("http_requests", dt.date(2024, 1, 1), 1, 1),
                     ("login_attempts", dt.date(2023, 12, 31), 1, 0),
                     ("login_attempts", dt.date(2024, 1, 1), 1, 1),
                     ("login_attempts", dt.date(2024, 1, 2), 1, 0)]
    again = sorted(tuple(r) for r in ingest_request_logs(spark, base, out).collect())
    assert again == first
    table = spark.read.parquet(f"{out}/tables/login_attempts")
    assert table.count() == 3 and table.select("seq").distinct().count() == 3
    assert spark.read.parquet(f"{out}/quarantine/login_attempts").count() == 2
    assert spark.read.parquet(f"{out}/quarantine/http_requests").count() == 1


def users_of(spark, root):
    return {r.id: r.name for r in read_snapshot(spark, root, "users").collect()}


def renamed(table, ids, name):
    """A change that gives the rows of ``ids`` a new name."""
    return Revised("id", table.where(F.col("id").isin(ids)).select("id"), table, lambda stored: stored.withColumn(
        "name", F.when(F.col("id").isin(ids), name).otherwise(F.col("name"))))


def test_unpublished_files_stay_invisible(spark, monkeypatch):
    root = scratch()
    a, b = (spark.createDataFrame([(i, "x")], "id int, name string") for i in (1, 2))
    write_snapshot(spark, root, {"access_roles": a})
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        # A writer that dies after writing its tables but before publishing them.
        patched.setattr(snapshots, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError()))
        write_snapshot(spark, root, {"access_roles": b})
    assert [tuple(r) for r in read_snapshot(spark, root, "access_roles").collect()] == [(1, "x")]
    assert write_snapshot(spark, root, {"access_roles": b}).version == 2
    assert [tuple(r) for r in read_snapshot(spark, root, "access_roles").collect()] == [(2, "x")]


def test_of_two_writers_one_gets_the_version(spark):
    root = scratch()
    table = spark.range(50).select("id", F.lit("old").alias("name"))
    start = write_snapshot(spark, root, {"users": renamed(table, [], "")})
    write_snapshot(spark, root, {"users": renamed(table, [3], "first")}, start)
    with pytest.raises(VersionTaken):
        write_snapshot(spark, root, {"users": renamed(table, [4], "second")}, start)
    assert users_of(spark, root) == {i: "first" if i == 3 else "old" for i in range(50)}
    write_snapshot(spark, root, {"users": renamed(table, [4], "second")})
    assert users_of(spark, root) == {i: {3: "first", 4: "second"}.get(i, "old") for i in range(50)}


def test_a_small_change_writes_one_bucket(spark):
    root = scratch()
    table = spark.range(500).select("id", F.lit("old").alias("name"))
    first = write_snapshot(spark, root, {"users": renamed(table, [], "")})
    second = write_snapshot(spark, root, {"users": renamed(table, [7], "new")})
    before, after = (version.tables["users"]["files"] for version in (first, second))
    assert len(before) == snapshots.BUCKETS and sum(before[n] != after[n] for n in before) == 1
    assert users_of(spark, root) == {i: "new" if i == 7 else "old" for i in range(500)}
    # The version before can still be read, and a table can lose all its rows.
    assert first.read(spark, "users").where("name = 'new'").isEmpty()
    none = Revised("id", table.select("id"), table, lambda stored: stored.where("false"))
    assert write_snapshot(spark, root, {"users": none}).read(spark, "users").count() == 0


def test_ingestion_follows_a_log_that_shrinks(spark, tmp_path):
    from gatehouse.sources.request_logs import ingest_log

    rows = [(1, "2024-01-01 10:00:00", "a", True), (1, "2024-01-01 10:00:00", "a", True),
            (2, "2024-01-02 10:00:00", "b", None), (None, "2024-01-02 10:00:00", "b", None)]
    kept = []
    for n, part in enumerate((rows, rows[:2], rows[3:])):
        base = str(tmp_path / str(n))
        (spark.createDataFrame(part, "seq long, ts string, username string, password_ok boolean")
         .withColumn("ts", F.to_timestamp("ts")).write.parquet(f"{base}/login_attempts.parquet"))
        summary = ingest_log(spark, base, "login_attempts", str(tmp_path / "out")).orderBy("day")
        kept.append([(str(r.day), r.kept, r.repeats) for r in summary.collect()])
    assert kept == [[("2024-01-01", 1, 1), ("2024-01-02", 1, 0)], [("2024-01-01", 1, 1)], []]


def test_only_files_right_below_a_dashboard_folder_are_listed(spark, tmp_path):
    for name in ("A/index.html", "A/assets/index.html", "B/assets/index.html", "index.html"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x")
    assert [tuple(r) for r in list_dashboard_folders(spark, str(tmp_path)).collect()] == [("A", "index.html", 1)]


def test_a_table_that_has_grown_is_measured_again(spark, tmp_path):
    from gatehouse.operators.joins import row_count_at_most

    path = str(tmp_path / "t")
    for rows, small in ((5, True), (500, False)):
        spark.range(rows).write.mode("overwrite").parquet(path)
        assert row_count_at_most(spark.read.parquet(path), 10) is small
