"""Whole batches of account requests against stored tables, run after run."""

from pyspark.sql import functions as F

from gatehouse.operators.applied import APPLIED, in_words, not_applied, with_applied
from gatehouse.operators.integrity import check_constraints
from gatehouse.plans import accounts
from gatehouse.schemas import GRANTS, USERS
from gatehouse.sources.snapshots import newest_version, read_snapshot
from tests.edge_state import account_requests, edge_state, registrations
from tests.support import spark_rows

# Made-up sign-up and edit bodies.
FI = {"full_name": "Fi", "email": "fi@example.com", "password_hash": "h:f"}
GU = {**FI, "full_name": "Gu", "email": "gu@example.com"}
ROOT = "root@example.com"


def store(base, **tables):
    for name, table in tables.items():
        table.coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def store_state(spark, base):
    state = edge_state(spark)
    store(base, access_roles=state.roles, permissions=state.permissions, portal_users=state.users,
          user_permissions=state.grants)


def emails(users):
    return {r["id"]: r["email"] for r in users.collect()}


def test_each_run_goes_on_from_the_last(spark, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "versions")
    store_state(spark, base)
    store(base, registrations=registrations(spark, [(0, FI)]), account_requests=account_requests(spark, [
        (1, ROOT, "create", None, {**GU, "role_id": 2, "permissions": ["view_conceptos"]}),
        (2, ROOT, "approve", 7, None),
        (3, ROOT, "promote", None, {"email": "FI@example.com"}),
        (4, ROOT, "delete", 8, None),
        (5, ROOT, "delete", 2, None)]))
    first = accounts.apply_requests_into(spark, base, root)
    fi = first.where("id = 7").first()
    assert (fi["email"], fi["status"], fi["role_id"], fi["must_change_password"]) == (
        "fi@example.com", "active", 1, True)
    assert sorted(emails(first)) == [1, 3, 4, 5, 6, 7]
    grants = read_snapshot(spark, root, "user_permissions")
    assert sorted(map(tuple, grants.collect())) == [(3, 1), (5, 2), (6, 1), (7, 1)]

    # Nothing new has arrived: nothing changes, and no version is written.
    assert emails(accounts.apply_requests_into(spark, base, root)) == emails(first)
    assert newest_version(spark, root).version == 1

    # The new administrator acts; account 8 was deleted, so its id stays unused.
    store(base, registrations=registrations(spark, [(1, GU)]), account_requests=account_requests(
        spark, [(6, "fi@example.com", "approve", 9, None)]))
    second = accounts.apply_requests_into(spark, base, root)
    assert emails(second) == {**emails(first), 9: "gu@example.com"}
    assert second.where("id = 9").first()["status"] == "active"


def test_outcomes_of_all_kinds(spark, tmp_path):
    base = str(tmp_path)
    store_state(spark, base)
    store(base, account_requests=account_requests(spark, [
        (1, ROOT, "create", None, {**FI, "role_id": 2, "permissions": []}),
        (2, ROOT, "create", None, {**FI, "permissions": []}),
        (3, "bo@example.com", "approve", 4, None),
        (4, ROOT, "approve", 99, None),
        (5, ROOT, "update", 3, {**FI, "email": "cy@example.com", "role_id": 2, "permissions": []}),
        (6, None, "delete", 3, None),
        (7, ROOT, "delete", 1, None),
        (8, "ed@example.com", "change_password", None, {"new_password_hash": "h"}),
        (9, "bo@example.com", "change_password", None, {"new_password_hash": "h"}),
        (10, ROOT, "promote", None, {"email": "nobody@example.com"})]))
    got = accounts.account_request_outcomes(spark, base).orderBy("seq").collect()
    assert [tuple(r) for r in got] == [
        (1, "create", "applied", None), (2, "create", "rejected", "malformed"),
        (3, "approve", "rejected", "forbidden"), (4, "approve", "noop", None),
        (5, "update", "rejected", "email_taken"), (6, "delete", "rejected", "unauthenticated"),
        (7, "delete", "rejected", "self_delete"), (8, "change_password", "rejected", "unauthenticated"),
        (9, "change_password", "applied", None), (10, "promote", "noop", None)]


def test_late_requests_are_applied_once(spark, tmp_path):
    base, root = str(tmp_path / "tables"), str(tmp_path / "versions")
    store_state(spark, base)

    def run(*requests, signups=()):
        store(base, registrations=registrations(spark, signups), account_requests=account_requests(spark, requests))
        users = accounts.apply_requests_into(spark, base, root)
        outcomes = read_snapshot(spark, root, "request_outcomes").select("seq", "outcome").collect()
        return {r.id: r for r in users.collect()}, dict(map(tuple, outcomes))

    run((40_000, ROOT, "update", 3, {**FI, "role_id": 2, "permissions": []}), signups=[(50_000, GU)])
    # Three requests from before turn up, one of them for the email that is taken by now.
    users, outcomes = run((7, ROOT, "approve", 7, None), (39_999, ROOT, "delete", 4, None), signups=[(3, FI)])
    assert outcomes == {7: "applied", 39_999: "applied", 3: "rejected"}
    assert users[7].email == GU["email"] and users[7].status == "active" and 4 not in users
    # Nothing is applied again: only the new request counts.
    users, outcomes = run((8, ROOT, "change_password", None, {"new_password_hash": "h:new"}))
    assert outcomes == {8: "applied"} and users[1].password_hash == "h:new"
    assert users[3].password_hash == FI["password_hash"]


def test_applied_requests_are_told_from_gaps(spark):
    seqs = [0, 1, 7, 8, 32_767, 32_768, 32_769, 65_536, 10**12]
    table = spark.createDataFrame([(0, seq) for seq in seqs], "stream int, seq long")
    applied = with_applied(spark.createDataFrame([], APPLIED), table.where("seq % 2 = 0"))
    applied = with_applied(applied, table.where("seq > 32000"))
    around = spark.createDataFrame([(seq + d,) for seq in seqs for d in (-1, 0, 1) if seq + d >= 0], "seq long").distinct()
    done = {seq for seq in seqs if seq % 2 == 0 or seq > 32_000}
    assert ({r.seq for r in not_applied(around, applied, 0).collect()}
            == {r.seq for r in around.collect()} - done)
    assert not_applied(around, applied, 1).count() == around.count()


def test_two_runs_at_once_apply_every_request_once(spark, tmp_path, monkeypatch):
    base, root = str(tmp_path / "tables"), str(tmp_path / "versions")
    store_state(spark, base)
    store(base, registrations=registrations(spark, [(0, FI)]), account_requests=account_requests(spark, [
        (1, ROOT, "create", None, {**GU, "role_id": 2, "permissions": []})]))
    replay, runs = accounts.replay_requests, []

    def overtaken(*args):
        replayed = replay(*args)
        runs.append(args)
        if len(runs) == 1:  # the other run starts later and publishes first
            accounts.apply_requests_into(spark, base, root)
        return replayed

    monkeypatch.setattr(accounts, "replay_requests", overtaken)
    users = emails(accounts.apply_requests_into(spark, base, root))
    assert newest_version(spark, root).version == 1 and len(runs) == 2
    assert {i: email for i, email in users.items() if i > 6} == {7: FI["email"], 8: GU["email"]}


def test_the_fault_report_follows_changes(spark, tmp_path):
    base, root, reports = (str(tmp_path / name) for name in ("tables", "versions", "reports"))
    state = edge_state(spark)
    # Made-up faults: shared emails, an undeclared status, dangling and repeated grants.
    more = spark.createDataFrame([(i, f"P{i}", email, "h", role, status, False, None) for i, email, role, status in [
        (10, "twin@example.com", 2, "active"), (11, "TWIN@example.com", 2, "disabled"), (12, "BO@example.com", 77, "active"),
        (13, "x@example.com", 2, None), (14, "other@example.com", 2, "disabled")]], USERS)
    grants = spark.createDataFrame([(10, 1), (10, 1), (14, 9), (14, 9), (99, 1), (None, 5), (5, None)], GRANTS)
    store(base, access_roles=state.roles, permissions=state.permissions, portal_users=state.users.unionByName(more),
          user_permissions=state.grants.unionByName(grants))
    batches = [[(1, ROOT, "approve", 4, None)],
               [(2, ROOT, "delete", 11, None), (3, ROOT, "approve", 13, None),
                (4, ROOT, "update", 12, {**FI, "role_id": 2, "permissions": []}),
                (5, ROOT, "update", 10, {**GU, "role_id": 2, "permissions": ["view_conceptos"]})],
               [(6, ROOT, "delete", 14, None)]]
    sizes = []
    for batch in batches:
        store(base, registrations=registrations(spark, []), account_requests=account_requests(spark, batch))
        users = accounts.apply_requests_into(spark, base, root)
        report = spark_rows(accounts.report_faults_into(spark, base, root, reports))
        assert report == spark_rows(check_constraints(
            state.roles, state.permissions, users, read_snapshot(spark, root, "user_permissions")))
        assert report == spark_rows(accounts.report_faults_into(spark, base, root, reports))
        sizes.append(len(report))
    assert newest_version(spark, reports).version == 3 and sizes[0] > sizes[1] > sizes[2] > 0


def test_wide_gaps_between_requests_take_no_room(spark):
    table = spark.range(-500, 500).selectExpr("0 as stream", "id * 40000 as seq")
    applied = with_applied(spark.createDataFrame([], APPLIED), table)
    assert not_applied(table.withColumn("seq", F.col("seq") + 1), applied, 0).count() == 1000
    assert not_applied(table, applied, 0).isEmpty()
    # Made of numbers alone, at most one row of them per request.
    assert applied.count() == 1000
    assert {kind for _, kind in applied.dtypes} == {"int", "bigint"}


def test_applied_requests_stored_as_bitmaps_stay_known(spark):
    table = spark.createDataFrame([(stream, seq) for stream in (0, 1) for seq in (
        -32768, -1, 0, 1, 7, 8, 32767, 32768, 32769, 10**9)], "stream int, seq long")
    bitmaps = table.groupBy("stream", F.bitmap_bucket_number("seq").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("seq")).alias("bits"))
    words = with_applied(spark.createDataFrame([], APPLIED), table)
    assert spark_rows(in_words(bitmaps)) == spark_rows(words)
    assert in_words(words) is words
