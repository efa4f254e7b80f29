"""Account requests in arrival order, against the same requests applied one by one."""

import datetime as dt
import json
import random

import pytest

from gatehouse.operators.replay import replay_requests
from gatehouse.schemas import ACCOUNT_REQUESTS, REGISTRATIONS
from tests.edge_state import GRANT_ROWS, T0, USERS_ROWS, edge_state

PERMISSIONS = {"view_historico": 1, "view_conceptos": 2}
FIELDS = ("full_name", "email", "password_hash", "role_id", "status", "must_change_password", "created_at")


def one_by_one(users, grants, last_id, signups, requests):
    """The service's answer to each request in turn: accounts, grants and outcomes."""
    users = {row[0]: dict(zip(FIELDS, row[1:])) for row in users}
    grants, outcomes = set(grants), {}

    def holders(email):
        return sorted(i for i, u in users.items() if u["email"].lower() == email.lower())

    def grant(user, names):
        grants.update((user, PERMISSIONS[name.lower()]) for name in names if name.lower() in PERMISSIONS)

    def revoke(user):
        grants.difference_update([pair for pair in grants if pair[0] == user])

    def answer(actor_email, action, target, body, ts):
        nonlocal last_id
        last_id += action in ("register", "create") and body is not None
        if action != "register":
            actor = next((i for i in holders(actor_email) if users[i]["role_id"] in (1, 2)), None)
            if actor is None:
                return "unauthenticated"
            if action != "change_password" and users[actor]["role_id"] != 1:
                return "forbidden"
        if action in ("register", "create", "update", "promote", "change_password") and body is None:
            return "malformed"
        if action == "delete" and actor == target:
            return "self_delete"
        if action in ("approve", "update", "delete") and target not in users:
            return "noop"
        if body and body.get("role_id", 2) not in (1, 2):
            return "unknown_role"
        if action in ("register", "create", "update") and set(holders(body["email"])) - {target}:
            return "email_taken"
        if action in ("register", "create"):
            new = action == "create"
            users[last_id] = dict(zip(FIELDS, (
                body["full_name"], body["email"], body["password_hash"], body.get("role_id", 2),
                "active" if new else "pending", new, ts)))
            grant(last_id, body.get("permissions", []))
        elif action == "approve":
            users[target].update(status="active", must_change_password=True)
            grant(target, ["view_historico"])
        elif action == "update":
            users[target].update({name: body[name] for name in ("full_name", "email", "role_id")})
            if (body["password_hash"] or "").strip():
                users[target]["password_hash"] = body["password_hash"]
            revoke(target)
            grant(target, body["permissions"])
        elif action == "delete":
            del users[target]
            revoke(target)
        elif action == "change_password":
            users[actor].update(password_hash=body["new_password_hash"], must_change_password=False)
        elif action == "promote":
            for i in holders(body["email"]):
                users[i]["role_id"] = 1
            return "applied" if holders(body["email"]) else "noop"
        return "applied"

    every = [(ts, 0, seq, None, "register", None, body) for seq, ts, body in signups]
    every += [(ts, 1, seq, actor, action, target, body) for seq, ts, actor, action, target, body in requests]
    for ts, stream, seq, actor, action, target, body in sorted(every, key=lambda r: r[:3]):
        said = answer(actor, action, target, json.loads(body) if body else None, ts)
        outcomes[stream, seq] = said if said in ("applied", "noop") else ("rejected", said)
    return users, grants, outcomes


def random_batch(rng, n):
    """Made-up requests around few accounts and emails, so that many decide later ones."""
    emails = ["root@example.com", "Ana@example.com", "bo@example.com", "cy@example.com", "x@example.com",
              "y@example.com", "Z@example.com"]
    signups, requests = [], []
    for seq in range(n):
        ts = T0 + dt.timedelta(seconds=seq // 3)
        person = {"full_name": f"N{seq}", "email": rng.choice(emails), "password_hash": rng.choice(["", f"h:{seq}"])}
        if rng.random() < 0.2:
            signups.append((seq, ts, rng.choice([json.dumps(person)] * 5 + [None])))
            continue
        action = rng.choice(["create", "update", "update", "delete", "approve", "promote", "promote", "change_password"])
        body = {"create": {**person, "role_id": rng.choice([1, 2, 2, 99]), "permissions": rng.sample(
                    ["VIEW_historico", "view_conceptos", "view_nothing"], rng.randint(0, 3))},
                "promote": {"email": person["email"]}, "change_password": {"new_password_hash": f"p:{seq}"}}
        body["update"] = body["create"]
        body = json.dumps(body[action]) if action in body and rng.random() < 0.95 else None
        requests.append((seq, ts, rng.choice(emails[:4] + emails[:1] * 3), action,
                         rng.randint(1, 12) if action in ("update", "delete", "approve") else None, body))
    return signups, requests


def assert_same(replayed, expected):
    users, grants, outcomes = expected
    assert {(r.stream, r.seq): r.outcome if r.reason is None else (r.outcome, r.reason)
            for r in replayed.outcomes.collect()} == outcomes
    assert {r.id: {name: r[name] for name in FIELDS} for r in replayed.state.users.collect()} == users
    rows = [tuple(r) for r in replayed.state.grants.collect()]
    assert sorted(rows) == sorted(grants)


@pytest.mark.parametrize("seed", range(4))
def test_a_batch_gives_what_single_requests_give(spark, seed):
    signups, requests = random_batch(random.Random(seed), 90)
    replayed = replay_requests(edge_state(spark), spark.createDataFrame(signups, REGISTRATIONS),
                               spark.createDataFrame(requests, ACCOUNT_REQUESTS))
    assert_same(replayed, one_by_one(USERS_ROWS, GRANT_ROWS, 6, signups, requests))
