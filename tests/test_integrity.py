from gatehouse.operators import integrity
from tests.edge_state import edge_state


def test_split_by_existing_email_ignores_case_and_accents(spark):
    state = edge_state(spark)
    reqs = spark.createDataFrame([(1, "ANA@example.com"), (2, "ána@example.com"), (3, "new@example.com"),
                                  (4, " ana@example.com")], "seq long, email string")
    taken, free = integrity.split_by_existing_email(state.users, reqs)
    assert sorted(r["seq"] for r in taken.collect()) == [1, 2]
    assert sorted(r["seq"] for r in free.collect()) == [3, 4]


def test_permission_names_fold_accents_and_case_but_not_spaces(spark):
    state = edge_state(spark)
    lists = spark.createDataFrame(
        [(1, ["view_historico", "VIEW_HISTORICO", "víew_histórico", "nope"]),
         (2, [" view_historico", "view_conceptos"]), (3, []), (4, None)],
        "seq long, permissions array<string>")
    got = sorted(tuple(r) for r in integrity.resolve_permission_names(lists, state.permissions).collect())
    assert got == [(1, 1), (2, 2)]
