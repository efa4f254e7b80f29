"""Decisions with the accounts as they were at the time of each request."""

import datetime as dt

from pyspark.sql import functions as F

from gatehouse.operators import access, history
from gatehouse.operators.replay import replay_requests
from gatehouse.schemas import LOGIN_ATTEMPTS
from tests.edge_state import T0, account_requests, edge_state, registrations
from tests.support import spark_rows

ROOT = "root@example.com"


def later(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def over_time(spark, requests, signups=()):
    state = edge_state(spark)
    replayed = replay_requests(state, registrations(spark, signups), account_requests(spark, requests))
    return state, history.account_history(state, replayed.versions)


def test_a_revoked_grant_opens_the_dashboard_until_then(spark):
    # Made-up edits: at second 60 Bo loses the grant, at 120 an approval brings it back, at 180 Bo is gone.
    bo = {"full_name": "Bo", "email": "bo@example.com", "password_hash": None, "role_id": 2, "permissions": []}
    state, accounts = over_time(spark, [(60, ROOT, "update", 3, bo), (120, ROOT, "approve", 3, None),
                                        (180, ROOT, "delete", 3, None)])
    times = [0, 59, 60, 61, 119, 120, 179, 180, 500]
    requests = spark.createDataFrame([(at, later(at), email, "Historico") for at in times
                                      for email in ("BO@example.com", ROOT, None, "ed@example.com")],
                                     "seq long, ts timestamp, email string, dashboard string")
    decided = history.access_decisions_at_the_time(state, accounts, requests, hot_emails=["bo@example.com"])
    codes = {(r.email, r.seq): (r.code, r.user_id) for r in decided.collect()}
    assert len(codes) == decided.count() == 4 * len(times)
    assert [codes["BO@example.com", at][0] for at in times] == [200, 200, 403, 403, 403, 200, 200, 401, 401]
    assert {codes[ROOT, at] for at in times} == {(200, 1)}
    assert {codes[email, at] for at in times for email in (None, "ed@example.com")} == {(401, None)}


def test_an_email_belongs_to_its_holder_of_the_time(spark):
    # Made-up people: Cy's email moves on to a new account after Cy takes another one.
    cy = {"full_name": "Cy", "email": "new@example.com", "password_hash": None, "role_id": 2, "permissions": []}
    state, accounts = over_time(spark, [(10, ROOT, "update", 4, cy), (30, ROOT, "approve", 7, None)],
                                [(20, {**cy, "email": "CY@example.com", "password_hash": "h"})])
    attempts = spark.createDataFrame([(at, later(at), "cy@example.com", True) for at in (5, 15, 25, 35)], LOGIN_ATTEMPTS)
    found = history.login_decisions_at_the_time(accounts, attempts).orderBy("seq").collect()
    assert [(r.code, r.status, r["sub"]) for r in found] == [
        (403, "pending", None), (401, None, None), (403, "pending", None), (200, None, "CY@example.com")]
    sessions = attempts.select("seq", "ts", F.lit("ok").alias("verdict"), F.col("username").alias("sub"))
    views = history.landing_views_at_the_time(state, accounts, sessions).orderBy("seq").collect()
    assert [r.view for r in views] == ["user-dashboard", "login", "user-dashboard", "force-reset"]


def test_without_changes_decisions_are_those_of_the_stored_accounts(spark):
    state, accounts = over_time(spark, [])
    twin = state.users.where("id = 3").withColumns({"id": F.lit(9).cast("long"), "status": F.lit("rejected")})
    state = state.replace(users=state.users.unionByName(twin))
    accounts = history.account_history(state, replay_requests(
        state, registrations(spark, []), account_requests(spark, [(1, "bo@example.com", "approve", 9, None)])).versions)
    names = [r.email for r in state.users.collect()] + [None, "nobody"]
    attempts = spark.createDataFrame([(i, later(i), name, True) for i, name in enumerate(names)], LOGIN_ATTEMPTS)
    assert (spark_rows(history.login_decisions_at_the_time(accounts, attempts))
            == spark_rows(access.login_decisions(state, attempts)))
