import random

import pytest

from gatehouse.operators.directory import directory_page, search_directory
from gatehouse.operators.listing import write_listing
from gatehouse.plans import directory
from gatehouse.schemas import GRANTS, PERMISSIONS, ROLES, USERS
from tests.edge_state import T0
from tests.support import spark_rows


@pytest.fixture(scope="module")
def accounts(spark):
    # Made-up accounts: names that share pieces, repeated emails, missing and accented text.
    chosen = random.Random(3)
    names = ["Ana Peña", "ANA LÓPEZ", "Bo", "", None, "Zoë van den Berg", "a%b_c", "Anabel  Ruiz"]
    emails = ["ana@example.com", "Bo@example.org", None, "", "x@y", "zoe.berg@example.net"]
    rows = [(i, chosen.choice(names), chosen.choice(emails), chosen.choice(["Admin", "User"])) for i in range(400)]
    rows += [(1000 + i, "Same", "same@example.com", "User") for i in range(200)]
    return spark.createDataFrame(rows, "id long, full_name string, email string, role string").repartition(5)


@pytest.fixture(scope="module")
def listing(accounts, tmp_path_factory):
    return write_listing(accounts, str(tmp_path_factory.mktemp("listing") / "new"), part_rows=60)


def test_pages_equal_those_of_a_full_sort(accounts, listing):
    assert listing.pages(25) == 24 and listing.pages(7) == 86
    assert listing.table("parts").count() > 5
    for size, numbers in ((7, (1, 43, 86, 87)), (25, (1, 12, 24)), (250, (1, 2, 3))):
        for number in numbers:
            assert listing.page(number, size).collect() == directory_page(accounts, page=number, size=size).collect()


def test_a_page_reads_only_its_parts(listing):
    plan = listing.page(3, 5)._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: ["):].split("\n")[0]
    assert "part#" in filters.split("PushedFilters")[0]


def test_more_accounts_are_indexed_by_more_tasks_not_larger_ones(accounts, tmp_path):
    for times in (1, 4):
        many = accounts.crossJoin(accounts.sparkSession.range(times).select()).coalesce(5)
        pieces = write_listing(many, str(tmp_path / f"{times}"), places=2000).table("pieces")
        in_files = [row["count"] for row in pieces.groupBy("_metadata.file_path").count().collect()]
        assert len(in_files) > 5 * times and max(in_files) < 4000


@pytest.mark.parametrize("text", ["", "ana", "ANA admin", "a", "ña", '"ana peña"', "zoe berg user", "% _", '"com  same"',
                                  "nobody", "example nobody", "  ", "é", "user same example.com"])
def test_searches_find_what_a_scan_finds(accounts, listing, text):
    assert spark_rows(listing.search(text)) == spark_rows(search_directory(accounts, text))


def test_an_empty_directory(accounts, tmp_path):
    listing = write_listing(accounts.limit(0), str(tmp_path / "new"))
    assert listing.pages() == 0
    assert listing.page().collect() == listing.search("ana").collect() == listing.search("").collect() == []


def test_jobs_see_changed_accounts(spark, tmp_path):
    spark.createDataFrame([(1, "Admin", None)], ROLES).write.parquet(f"{tmp_path}/access_roles.parquet")
    spark.createDataFrame([], PERMISSIONS).write.parquet(f"{tmp_path}/permissions.parquet")
    spark.createDataFrame([], GRANTS).write.parquet(f"{tmp_path}/user_permissions.parquet")
    for count in (1, 2):
        row = (count, f"Name {count}", f"{count}@example.com", "hash", 1, "active", False, T0)
        spark.createDataFrame([row], USERS).write.mode("append").parquet(f"{tmp_path}/portal_users.parquet")
        assert directory.directory_indexed_search(spark, str(tmp_path)).count() == count
        assert directory.directory_last_page(spark, str(tmp_path)).count() == count
