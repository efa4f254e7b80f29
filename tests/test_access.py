import datetime as dt

from pyspark.sql import functions as F

from gatehouse.operators import access, sessions
from tests.edge_state import (T0, account_requests, catalogue, edge_state, files,
                              http_requests, login_attempts, tokens)


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.collect()}


def test_resolve_principals_ignores_case_and_needs_a_role(spark):
    reqs = spark.createDataFrame([(1, "ANA@example.com"), (2, "ed@example.com"),
                                  (3, " ana@example.com")], "seq long, email string")
    got = by_seq(access.resolve_principals(edge_state(spark), reqs), "user_id")
    assert got == {1: 2, 2: None, 3: None}


def test_duplicate_email_resolves_to_lowest_id(spark):
    state = edge_state(spark)
    twin = spark.createDataFrame([(9, "Twin", "ANA@EXAMPLE.COM", "h", 1, "active", False, T0)],
                                 state.users.schema)
    reqs = spark.createDataFrame([(1, "ana@example.com")], "seq long, email string")
    got = by_seq(access.resolve_principals(state.replace(users=state.users.unionByName(twin)), reqs),
                 "user_id")
    assert got == {1: 2}


def test_shared_email_resolves_to_an_account_with_a_role(spark):
    state = edge_state(spark)
    first = spark.createDataFrame([(0, "No role", "ANA@EXAMPLE.COM", "h", None, "active", False, T0)],
                                  state.users.schema)
    reqs = spark.createDataFrame([(1, "ana@example.com")], "seq long, email string")
    got = by_seq(access.resolve_principals(state.replace(users=state.users.unionByName(first)), reqs),
                 "user_id")
    assert got == {1: 2}


def test_login_decisions(spark):
    attempts = login_attempts(spark, [(1, "cy@example.com", False), (2, "cy@example.com", True),
                                      (3, "ed@example.com", True), (4, "nobody@example.com", True),
                                      (5, "BO@example.com", None), (5, "BO@example.com", None),
                                      (6, "di@example.com", True)])
    got = {r["seq"]: (r["code"], r["status"], r["sub"], r["exp"])
           for r in access.login_decisions(edge_state(spark), attempts).collect()}
    epoch = int(T0.replace(tzinfo=dt.timezone.utc).timestamp())
    assert got == {1: (401, None, None, None), 2: (403, "pending", None, None),
                   3: (200, None, "ed@example.com", epoch + 28800),
                   4: (401, None, None, None), 5: (401, None, None, None),
                   6: (403, "rejected", None, None)}


def test_admin_gate(spark):
    reqs = account_requests(spark, [(1, "root@example.com", "approve", 4, None),
                                    (2, "ana@example.com", "approve", 4, None),
                                    (3, "ed@example.com", "approve", 4, None),
                                    (4, "ghost@example.com", "approve", 4, None)])
    assert by_seq(access.admin_gate(edge_state(spark), reqs), "code") == {1: 200, 2: 403, 3: 401, 4: 401}


def test_access_decisions_and_served_files(spark):
    reqs = spark.createDataFrame(
        [(1, "root@example.com", "Ventas"), (2, "bo@example.com", "Conceptos"),
         (3, "di@example.com", "Conceptos"), (4, "ed@example.com", "Historico"),
         (5, "ana@example.com", "Historico"), (6, "ana@example.com", "Conceptos"),
         (7, "ana@example.com", "historico"), (8, "root@example.com", "Vacio"),
         (9, "bo@example.com", "Vacio")], "seq long, email string, dashboard string")
    decided = access.access_decisions(edge_state(spark), reqs)
    assert by_seq(decided, "code") == {1: 200, 2: 403, 3: 200, 4: 401, 5: 200, 6: 200, 7: 200,
                                       8: 200, 9: 403}
    served = access.serve_dashboards(decided, files(spark))
    got = {r["seq"]: (r["code"], r["file_name"]) for r in served.collect()}
    assert got[5] == (200, "dashboard_standalone.html")
    assert got[6] == (200, "index.html")
    assert got[7] == (404, None)
    assert got[8] == (404, None)
    assert got[9] == (403, None)
    assert got[1] == (200, "dashboard.html")


def test_visible_dashboards_matrix(spark):
    got = sorted((r["user_id"], r["dashboard"])
                 for r in access.visible_dashboards(edge_state(spark), catalogue(spark)).collect())
    assert got == [(1, "Conceptos"), (1, "Historico"), (2, "Conceptos"), (2, "Historico"),
                   (3, "Historico"), (5, "Conceptos")]


def test_visible_dashboards_agree_with_access_decisions(spark):
    state = edge_state(spark)
    matrix = {(r["user_id"], r["dashboard"])
              for r in access.visible_dashboards(state, catalogue(spark)).collect()}
    users = [(r["id"], r["email"]) for r in state.users.collect()]
    reqs = spark.createDataFrame(
        [(i * 10 + j, email, name) for i, (uid, email) in enumerate(users)
         for j, name in enumerate(["Historico", "Conceptos"])], "seq long, email string, dashboard string")
    decided = access.access_decisions(state, reqs).where(F.col("code") == 200).collect()
    assert {(r["user_id"], r["dashboard"]) for r in decided} == matrix


def test_landing_views(spark):
    reqs = http_requests(spark, [(1, "/api/users/me", "Bearer t1", None),
                                 (2, "/api/users/me", "Bearer t3", None),
                                 (3, "/api/users/me", "Bearer t6", None),
                                 (4, "/api/users/me", None, None)])
    toks = tokens(spark, [("t1", {"sub": "root@example.com"}, True),
                          ("t3", {"sub": "bo@example.com"}, True),
                          ("t6", {"sub": "ed@example.com"}, True)])
    verdicts = sessions.check_claims(reqs, toks)
    got = {r["seq"]: (r["view"], r["show_admin"])
           for r in access.landing_views(edge_state(spark), verdicts).collect()}
    assert got == {1: ("user-dashboard", True), 2: ("force-reset", False),
                   3: ("login", False), 4: ("login", False)}


def test_hot_emails_do_not_change_decisions(spark):
    state = edge_state(spark)
    reqs = spark.createDataFrame(
        [(i, email, name) for i, (email, name) in enumerate(
            [("ANA@example.com", "Historico"), ("ana@example.com", "Ventas"),
             ("root@example.com", "Vacio"), ("bo@example.com", "Conceptos"), (None, "Historico")] * 3)],
        "seq long, email string, dashboard string")
    plain = sorted(map(tuple, access.access_decisions(state, reqs).collect()))
    split = access.access_decisions(state, reqs, hot_emails=["ana@example.com", "root@example.com"])
    assert sorted(map(tuple, split.collect())) == plain
