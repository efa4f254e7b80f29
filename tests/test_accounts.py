from gatehouse.operators import accounts, integrity
from gatehouse.operators.directory import user_directory
from tests.edge_state import account_requests, edge_state, registrations


def users_by_id(state):
    return {r["id"]: r.asDict() for r in state.users.collect()}


def grants_of(state):
    return sorted((r["user_id"], r["permission_id"]) for r in state.grants.collect())


def outcomes(changed):
    return {r["seq"]: (r["outcome"], r["reason"]) for r in changed.outcomes.collect()}


def test_seed_dimensions_adds_nothing_twice(spark):
    state = edge_state(spark)
    once = accounts.seed_dimensions(state)
    assert sorted(tuple(r) for r in once.roles.collect()) == sorted(tuple(r) for r in state.roles.collect())
    empty = state.replace(roles=state.roles.limit(0), permissions=state.permissions.where("id = 2"))
    seeded = accounts.seed_dimensions(empty)
    assert sorted((r["id"], r["name"]) for r in seeded.roles.collect()) == [(1, "Admin"), (2, "User")]
    assert sorted((r["id"], r["name"]) for r in seeded.permissions.collect()) == [
        (2, "view_conceptos"), (3, "view_historico")]
    again = accounts.seed_dimensions(seeded)
    assert sorted(tuple(r) for r in again.permissions.collect()) == sorted(
        tuple(r) for r in seeded.permissions.collect())


def test_seed_names_match_without_accents_or_case(spark):
    state = edge_state(spark)
    odd = state.roles.sparkSession.createDataFrame([(7, "ÁDMIN", None), (8, "user", None)],
                                                   state.roles.schema)
    seeded = accounts.seed_dimensions(state.replace(roles=odd))
    assert sorted(r["id"] for r in seeded.roles.collect()) == [7, 8]


def test_register_users(spark):
    state = edge_state(spark)
    regs = registrations(spark, [
        (10, {"full_name": "Ana", "email": "ANA@example.com", "password_hash": "h"}),
        (11, {"full_name": "Fi", "email": "fi@example.com", "password_hash": "h"}),
        (12, {"full_name": "Fi2", "email": "FI@example.com", "password_hash": "h"}),
        (13, '{"full_name": "x", "email": 5, "password_hash": "h"}'),
        (14, {"full_name": "Gu", "email": "gu@EXAMPLE.org", "password_hash": "h"}),
    ])
    changed = accounts.register_users(state, regs)
    assert outcomes(changed) == {10: ("rejected", "email_taken"), 11: ("applied", None),
                                 12: ("rejected", "email_taken_in_batch"),
                                 13: ("rejected", "malformed"), 14: ("applied", None)}
    users = users_by_id(changed.state)
    assert users[7]["email"] == "fi@example.com" and users[7]["status"] == "pending"
    assert users[7]["role_id"] == 2 and users[7]["must_change_password"] is False
    assert users[8]["email"] == "gu@example.org"
    assert grants_of(changed.state) == grants_of(state)


def test_approve_users(spark):
    state = edge_state(spark)
    reqs = account_requests(spark, [(1, "root@example.com", "approve", 4, None),
                                    (2, "root@example.com", "approve", 5, None),
                                    (3, "root@example.com", "approve", 2, None),
                                    (4, "root@example.com", "approve", 99, None),
                                    (5, "bo@example.com", "approve", 6, None)])
    changed = accounts.approve_users(state, reqs)
    assert outcomes(changed) == {1: ("applied", None), 2: ("applied", None), 3: ("applied", None),
                                 4: ("noop", None), 5: ("rejected", "forbidden")}
    users = users_by_id(changed.state)
    for uid in (2, 4, 5):
        assert users[uid]["status"] == "active" and users[uid]["must_change_password"] is True
    assert users[6]["status"] == "active" and users[6]["must_change_password"] is False
    assert grants_of(changed.state) == sorted(grants_of(state) + [(4, 1), (5, 1)])
    twice = accounts.approve_users(changed.state, reqs)
    assert grants_of(twice.state) == grants_of(changed.state)


def test_create_users(spark):
    state = edge_state(spark)
    body = {"full_name": "Fi", "email": "fi@example.com", "password_hash": "h", "role_id": 99,
            "permissions": []}
    reqs = account_requests(spark, [
        (1, "root@example.com", "create", None, body),
        (2, "root@example.com", "create", None, {**body, "role_id": 2, "permissions": ["nope"]}),
        (3, "root@example.com", "create", None, {**body, "email": "gu@example.com", "role_id": 2,
                                                 "permissions": ["VIEW_HISTORICO", "view_historico"]}),
        (4, "root@example.com", "create", None, {**body, "email": "ANA@example.com", "role_id": 2}),
        (5, "root@example.com", "create", None, {**body, "email": "gu@example.com", "role_id": 2}),
        (6, "ana@example.com", "create", None, {**body, "email": "hu@example.com", "role_id": 2}),
        (7, "root@example.com", "create", None, {**body, "email": "iu@example.com", "role_id": "two"}),
        (8, "root@example.com", "create", None, {**body, "email": "jo@example.com", "role_id": "2"}),
    ])
    changed = accounts.create_users(state, reqs)
    assert outcomes(changed) == {1: ("rejected", "unknown_role"), 2: ("applied", None),
                                 3: ("applied", None), 4: ("rejected", "email_taken"),
                                 5: ("rejected", "email_taken_in_batch"),
                                 6: ("rejected", "forbidden"), 7: ("rejected", "malformed"),
                                 8: ("applied", None)}
    users = users_by_id(changed.state)
    assert users[7]["email"] == "fi@example.com" and users[7]["status"] == "active"
    assert users[7]["must_change_password"] is True
    assert users[8]["email"] == "gu@example.com"
    assert grants_of(changed.state) == sorted(grants_of(state) + [(8, 1)])


def test_update_users(spark):
    state = edge_state(spark)
    body = {"full_name": "Ana B", "email": "ana@example.com", "password_hash": " ", "role_id": 2,
            "permissions": ["view_historico"]}
    reqs = account_requests(spark, [
        (1, "root@example.com", "update", 2, body),
        (2, "root@example.com", "update", 3, {**body, "full_name": "Bo", "email": "ana@example.com"}),
        (3, "root@example.com", "update", 99, body),
        (4, "root@example.com", "update", 4, {**body, "full_name": "Cy", "email": "new@example.com",
                                              "password_hash": "h:x", "permissions": []}),
        (5, "root@example.com", "update", 4, {**body, "full_name": "Cy2", "email": "new@example.com",
                                              "password_hash": None, "permissions": []}),
        (6, "root@example.com", "update", 5, {**body, "full_name": "Di", "email": "new@example.com"}),
    ])
    changed = accounts.update_users(state, reqs)
    assert outcomes(changed) == {1: ("applied", None), 2: ("rejected", "email_taken"),
                                 3: ("noop", None), 4: ("applied", None), 5: ("applied", None),
                                 6: ("rejected", "email_taken_in_batch")}
    users = users_by_id(changed.state)
    assert users[2]["full_name"] == "Ana B" and users[2]["password_hash"] == "h:2"
    assert users[3]["email"] == "bo@example.com"
    assert users[4]["full_name"] == "Cy2" and users[4]["password_hash"] == "h:x"
    assert users[4]["status"] == "pending"
    grants = grants_of(changed.state)
    assert (2, 1) in grants and (2, 2) not in grants
    assert (3, 1) in grants
    assert not [g for g in grants if g[0] == 4]


def test_replace_grants_with_empty_list_revokes(spark):
    state = edge_state(spark)
    lists = spark.createDataFrame([(2, [])], "seq long, permissions array<string>")
    assert [g for g in sorted(
        (r["user_id"], r["permission_id"]) for r in accounts.replace_grants(state, lists).collect())
        if g[0] == 2] == []


def test_delete_users(spark):
    state = edge_state(spark)
    reqs = account_requests(spark, [(1, "root@example.com", "delete", 2, None),
                                    (2, "root@example.com", "delete", 1, None),
                                    (3, "root@example.com", "delete", 42, None)])
    changed = accounts.delete_users(state, reqs)
    assert outcomes(changed) == {1: ("applied", None), 2: ("rejected", "self_delete"),
                                 3: ("noop", None)}
    assert 2 not in users_by_id(changed.state)
    assert [g for g in grants_of(changed.state) if g[0] == 2] == []


def test_change_passwords(spark):
    state = edge_state(spark)
    reqs = account_requests(spark, [(1, "bo@example.com", "change_password", None,
                                     {"new_password_hash": "h:old"}),
                                    (2, "bo@example.com", "change_password", None,
                                     {"new_password_hash": "h:new"}),
                                    (3, "ghost@example.com", "change_password", None,
                                     {"new_password_hash": "h"})])
    changed = accounts.change_passwords(state, reqs)
    assert outcomes(changed)[3] == ("rejected", "unauthenticated")
    bo = users_by_id(changed.state)[3]
    assert bo["password_hash"] == "h:new" and bo["must_change_password"] is False


def test_bootstrap_admins(spark):
    state = edge_state(spark)
    reqs = spark.createDataFrame(
        [(1, None, "Bo", "bo@example.com", "h"), (2, None, "Boss", "boss@example.com", "h")],
        "seq long, ts timestamp, full_name string, email string, password_hash string")
    changed = accounts.bootstrap_admins(state, reqs)
    assert outcomes(changed) == {1: ("noop", None), 2: ("applied", None)}
    boss = users_by_id(changed.state)[7]
    assert boss["role_id"] == 1 and boss["status"] == "active" and boss["must_change_password"] is False
    assert [g for g in grants_of(changed.state) if g[0] == 7] == [(7, 1), (7, 2)]
    assert users_by_id(changed.state)[3]["role_id"] == 2


def test_promote_users(spark):
    state = edge_state(spark)
    reqs = account_requests(spark, [(1, "root@example.com", "promote", None, {"email": "CY@example.com"})])
    changed = accounts.promote_users(state, reqs)
    cy = users_by_id(changed.state)[4]
    assert cy["role_id"] == 1 and cy["status"] == "pending"


def test_assign_ids_dense_ordered_and_partition_independent(spark):
    rows = spark.createDataFrame([(s,) for s in [5, 900_000, 70_000, 3, 65_536, 65_535]], "seq long")
    expected = {3: 11, 5: 12, 65_535: 13, 65_536: 14, 70_000: 15, 900_000: 16}
    for parts in (1, 3, 7):
        got = {r["seq"]: r["id"] for r in integrity.assign_ids(rows.repartition(parts), 10).collect()}
        assert got == expected


def test_add_grants_is_idempotent_and_skips_orphans(spark):
    state = edge_state(spark)
    pairs = spark.createDataFrame([(4, 1), (4, 1), (99, 1), (4, 42), (2, 1)],
                                  "user_id long, permission_id int")
    once = integrity.add_grants(state.grants, pairs, state.users, state.permissions)
    twice = integrity.add_grants(once, pairs, state.users, state.permissions)
    got = sorted((r["user_id"], r["permission_id"]) for r in once.collect())
    assert got == sorted(grants_of(state) + [(4, 1)])
    assert sorted((r["user_id"], r["permission_id"]) for r in twice.collect()) == got


def test_constraint_report_is_clean_after_changes(spark):
    state = edge_state(spark)
    reqs = account_requests(spark, [(1, "root@example.com", "approve", 4, None)])
    changed = accounts.approve_users(state, reqs).state
    report = integrity.check_constraints(changed.roles, changed.permissions, changed.users,
                                         changed.grants)
    assert report.collect() == []
    dirty = changed.replace(grants=changed.grants.unionByName(
        spark.createDataFrame([(2, 1), (77, 1)], changed.grants.schema)))
    rules = sorted((r["rule"], r["key"]) for r in integrity.check_constraints(
        dirty.roles, dirty.permissions, dirty.users, dirty.grants).collect())
    assert rules == [("primary_key", "2:1"), ("user_foreign_key", "77:1")]
    assert user_directory(changed).count() == 5


def test_every_request_gets_one_outcome_and_assessors_agree_with_appliers(spark):
    from pyspark.sql import functions as F

    from gatehouse.plans.accounts import CHANGES, ASSESSORS
    from gatehouse.sources.tables import read_state, read_table
    from tests.support import table_folder

    base = table_folder("odd")
    state = read_state(spark, base)
    requests = read_table(spark, base, "account_requests")
    for action in ("approve", "delete", "promote"):
        batch = requests.where(F.col("action") == action)
        assessed = accounts.outcomes(ASSESSORS[action](state, accounts.gate_requests(state, batch)))
        applied = CHANGES[action](state, batch).outcomes
        assert assessed.count() == batch.select("seq").distinct().count()
        assert sorted(map(tuple, assessed.collect())) == sorted(map(tuple, applied.collect()))


def test_conflict_free_batch_equals_requests_one_by_one(spark):
    state = edge_state(spark)
    rows = [(1, "root@example.com", "approve", 4, None), (2, "root@example.com", "approve", 5, None),
            (3, "root@example.com", "delete", 3, None)]
    approvals = account_requests(spark, [r for r in rows if r[2] == "approve"])
    together = accounts.approve_users(state, approvals).state
    one_by_one = state
    for row in rows:
        if row[2] == "approve":
            one_by_one = accounts.approve_users(one_by_one, account_requests(spark, [row])).state
    assert users_by_id(together) == users_by_id(one_by_one)
    assert grants_of(together) == grants_of(one_by_one)


def test_assign_ids_across_bucket_groups(spark):
    seqs = [1, 2, (1 << 32) + 5, 3 << 32, 70_000, (1 << 32) - 1]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = {r["seq"]: r["id"] for r in integrity.assign_ids(rows.repartition(3), 0).collect()}
    assert got == {s: i for i, s in enumerate(sorted(seqs), start=1)}


def test_a_missing_role_is_malformed(spark):
    state = edge_state(spark)
    body = {"full_name": "Fi", "email": "fi@example.com", "password_hash": "h", "permissions": []}
    requests = account_requests(spark, [(1, "root@example.com", "create", None, body),
                                        (2, "root@example.com", "update", 999, body)])
    assert outcomes(accounts.create_users(state, requests.where("seq = 1"))) == {1: ("rejected", "malformed")}
    assert outcomes(accounts.update_users(state, requests.where("seq = 2"))) == {2: ("rejected", "malformed")}
