"""A hand-sized state with one account per interesting case.

All names, emails and hashes are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from gatehouse.schemas import (ACCOUNT_REQUESTS, DASHBOARD_FILES, DASHBOARDS, GRANTS,
                               HTTP_REQUESTS, LOGIN_ATTEMPTS, PERMISSIONS, REGISTRATIONS,
                               ROLES, TOKENS, USERS)
from gatehouse.sources.tables import State

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)

USERS_ROWS = [
    (1, "Root", "root@example.com", "h:1", 1, "active", False, T0),
    (2, "Ana Peña", "Ana@example.com", "h:2", 2, "active", False, T0),
    (3, "Bo", "bo@example.com", "h:3", 2, "active", True, T0),
    (4, "Cy", "cy@example.com", "h:4", 2, "pending", False, T0),
    (5, "Di", "di@example.com", "h:5", 2, "rejected", False, T0),
    (6, "Ed", "ed@example.com", "h:6", None, "active", False, T0),
]
GRANT_ROWS = [(2, 1), (2, 2), (3, 1), (5, 2), (6, 1)]


def edge_state(spark) -> State:
    return State(
        roles=spark.createDataFrame([(1, "Admin", "everything"), (2, "User", "granted dashboards")],
                                    ROLES),
        permissions=spark.createDataFrame([(1, "view_historico", "history"),
                                           (2, "view_conceptos", "concepts")], PERMISSIONS),
        users=spark.createDataFrame(USERS_ROWS, USERS),
        grants=spark.createDataFrame(GRANT_ROWS, GRANTS),
    )


def catalogue(spark):
    return spark.createDataFrame([(1, "Historico"), (2, "Conceptos")], DASHBOARDS)


def files(spark):
    rows = [("Historico", "index.html", 10), ("Historico", "dashboard_standalone.html", 10),
            ("Conceptos", "dashboard.html", 10), ("Conceptos", "index.html", 0),
            ("Ventas", "dashboard.html", 10), ("Vacio", "notes.html", 10)]
    return spark.createDataFrame(rows, DASHBOARD_FILES)


def account_requests(spark, rows):
    """rows: (seq, actor_email, action, target_id, body dict or None)."""
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(seconds=seq), actor, action, target,
          None if body is None else json.dumps(body)) for seq, actor, action, target, body in rows],
        ACCOUNT_REQUESTS)


def registrations(spark, rows):
    """rows: (seq, body dict or raw string)."""
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(seconds=seq), body if isinstance(body, str) or body is None
          else json.dumps(body)) for seq, body in rows], REGISTRATIONS)


def login_attempts(spark, rows):
    return spark.createDataFrame([(seq, T0, user, ok) for seq, user, ok in rows], LOGIN_ATTEMPTS)


def http_requests(spark, rows):
    """rows: (seq, path, auth_header, query_token)."""
    return spark.createDataFrame([(seq, T0, "GET", path, header, query)
                                  for seq, path, header, query in rows], HTTP_REQUESTS)


def tokens(spark, rows):
    """rows: (token, claims dict/str/None, signature_ok)."""
    return spark.createDataFrame(
        [(tok, claims if claims is None or isinstance(claims, str) else json.dumps(claims), ok)
         for tok, claims, ok in rows], TOKENS)
