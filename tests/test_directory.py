from gatehouse.operators import directory
from tests.edge_state import edge_state


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_directory_lists_accounts_with_a_role(spark):
    got = rows(directory.user_directory(edge_state(spark)), "id", "current_permissions")
    assert got == [(1, None), (2, "view_conceptos,view_historico"), (3, "view_historico"),
                   (4, None), (5, "view_conceptos")]


def test_repeated_and_unknown_grants_do_not_show(spark):
    state = edge_state(spark)
    dirty = state.grants.unionByName(spark.createDataFrame([(2, 1), (2, 99), (4, 99)],
                                                           state.grants.schema))
    got = rows(directory.user_directory(state.replace(grants=dirty)), "id", "current_permissions")
    assert (2, "view_conceptos,view_historico") in got
    assert (4, None) in got


def test_profile_without_grants_has_empty_list(spark):
    profiles = {r["id"]: r for r in directory.user_profiles(edge_state(spark)).collect()}
    assert profiles[1]["permissions"] == []
    assert profiles[2]["permissions"] == ["view_conceptos", "view_historico"]
    assert 6 not in profiles
    assert "password_hash" not in directory.user_profiles(edge_state(spark)).columns


def test_pending_queue(spark):
    assert rows(directory.pending_users(edge_state(spark)), "id") == [(4,)]


def test_search_words_and_phrases(spark):
    listing = directory.user_directory(edge_state(spark))
    assert rows(directory.search_directory(listing, "USER ana"), "id") == [(2,)]
    assert rows(directory.search_directory(listing, "view_historico"), "id") == []
    assert rows(directory.search_directory(listing, '"ana peña"'), "id") == [(2,)]
    assert len(rows(directory.search_directory(listing, ""), "id")) == 5


def test_first_page_and_counts(spark):
    listing = directory.user_directory(edge_state(spark))
    page = [r["id"] for r in directory.directory_page(listing).collect()]
    assert page == [2, 3, 4, 5, 1]
    second = [r["id"] for r in directory.directory_page(listing, page=2, size=2).collect()]
    assert second == [4, 5]
    by_role = [r["id"] for r in directory.directory_page(listing, by="role", ascending=False).collect()]
    assert by_role == [2, 3, 4, 5, 1]
    counts = directory.directory_counts(listing).first().asDict()
    assert counts == {"total": 5, "matched": 5, "first_row": 1, "last_row": 5, "pages": 1}
    empty = directory.directory_counts(listing, text="nobody").first().asDict()
    assert empty == {"total": 5, "matched": 0, "first_row": 0, "last_row": 0, "pages": 0}


def test_permission_flags_round_trip(spark):
    names = ["view_historico", "view_conceptos"]
    form = directory.permission_flags(directory.user_directory(edge_state(spark)), names)
    got = {r["id"]: (r["role_id"], r["view_historico"], r["view_conceptos"]) for r in form.collect()}
    assert got[1] == (1, False, False)
    assert got[2] == (2, True, True)
    back = {r["id"]: r["permissions"] for r in directory.flags_to_permissions(form, names).collect()}
    assert back[2] == ["view_historico", "view_conceptos"]
    assert back[4] == []


def test_directory_plan_broadcasts_dimensions_and_does_not_shuffle_them(spark):
    plan = directory.user_directory(edge_state(spark))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
