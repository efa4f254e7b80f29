import random
from collections import Counter

import pytest
from gatehouse.llm.jobs import URL_RULES
from gatehouse.llm.url_filter import PRIOR_SHARE, PRIOR_WEIGHT, judge_urls
from pyspark.sql import functions as F
from tests.llm.support import clashing

URLS = {
    "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://example.net/fr/1#top": ("example.net", "/fr/1", "net/", "block"),
    "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "https://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
    "https://m.example.com/de": ("m.example.com", "/de", None, "allow"),
    "x://b.org/fr/x://net/": ("b.org", "/fr/x://net/", "org/fr/", "allow"),
    "http://a.net?q=/": ("a.net", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "no scheme/net/": ("", "", None, "allow"),
    "line\nbreak://É.Net/\n": ("É.net", "/\n", "net/", "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_hosts_paths_and_rules(spark):
    rows = list(enumerate([*URLS, None]))
    pages = clashing(spark.createDataFrame(rows, "page_id long, url string"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, URL_RULES).collect()}
    assert found == {i: URLS[url] for i, url in rows}
    assert judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_templates_with_unwanted_labels_are_rejected(spark):
    rows = [(i, f"http://h.test/ads/{i}/view", i < 20 or None) for i in range(40)]
    rows += [(100 + i, f"http://h.test/news/{i}/view", False if i < 20 else None) for i in range(40)]
    rows += [(200 + i, f"http://h.test/user/name{chr(97 + i)}", True if i < 13 else None) for i in range(26)]
    rows += [(300, "http://other.test/ads/1/view", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    found = {r.page_id: r for r in judge_urls(pages, [], unwanted=F.col("bad")).collect()}
    assert {r.verdict for i, r in found.items() if i < 40 or 200 <= i < 300} == {"block"}
    assert {r.verdict for i, r in found.items() if 100 <= i < 200 or i == 300} == {"allow"}
    assert found[5].template == "/ads/*/view" and found[225].template == "/user/*"


def test_similar_branches_share_their_evidence(spark):
    def pages(path, bad, good, unlabelled=0):
        return [(f"http://h.test{path.format(i)}", label) for i, label in
                enumerate([True] * bad + [False] * good + [None] * unlabelled)]

    rows = [*pages("/en/ads/{}", 1, 0), *pages("/fr/ads/{}", 20, 0), *pages("/de/ads/{}", 15, 1),
            *pages("/en/news/{}", 0, 20), *pages("/fr/news/{}", 0, 20), *pages("/de/news/{}", 0, 1),
            *pages("/farm/a/{}", 30, 0), *pages("/farm/b", 0, 0, 1), *pages("/farm/c/d/{}", 0, 0, 1)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, bad boolean")
    found = {r.template: r.verdict for r in judge_urls(table, [], unwanted=F.col("bad")).collect()}
    assert found == {"/en/ads/*": "block", "/fr/ads/*": "block", "/de/ads/*": "block",
                     "/en/news/*": "allow", "/fr/news/*": "allow", "/de/news/*": "allow",
                     "/farm/a/*": "block", "/farm/b": "block", "/farm/c/d/*": "block"}


def expected_shares(pages):
    """Smoothed share per host and path, path by path, for paths whose segments are all kept."""
    bad, labelled = Counter(), Counter()
    for host, path, label in pages:
        bad[host, path] += label is True
        labelled[host, path] += label is not None

    def agree(a, n, b, m):
        return (a * m - b * n) ** 2 * (n + m) <= 4 * (a + b) * (n + m - a - b) * n * m

    def smoothed(share, a, n):
        return (a + PRIOR_WEIGHT * share) / (n + PRIOR_WEIGHT)

    def pooled(counts, own):
        a, n = counts[own]
        alike = [(b, m) for b, m in counts.values() if agree(a, n, b, m)]
        return sum(b for b, _ in alike), sum(m for _, m in alike)

    shares = {}
    for host, path in labelled:
        parts, share = path.split("/"), PRIOR_SHARE
        for depth in range(max(1, len(parts) - 1)):
            level = {}
            for (other, name), n in labelled.items():
                steps = name.split("/")
                if other == host and steps[:depth] == parts[:depth] and (depth == 0 or depth < len(steps) - 1):
                    a, m = level.get(steps[depth], (0, 0))
                    level[steps[depth]] = (a + bad[other, name], m + n)
            share = smoothed(share, *pooled(level, parts[depth]))
        a, n = bad[host, path], labelled[host, path]
        for depth in range(len(parts)):
            level = {}
            for (other, name), m in labelled.items():
                steps = name.split("/")
                if other == host and len(steps) == len(parts) and all(
                        x == y for at, (x, y) in enumerate(zip(steps, parts)) if at != depth):
                    level[name] = (bad[other, name], m)
            b, m = pooled(level, path)
            a, n = a + b - bad[host, path], n + m - labelled[host, path]
        shares[host, path] = smoothed(share, a, n)
    return shares


def test_shares_equal_those_worked_out_path_by_path(spark):
    chosen = random.Random(5)
    paths = ["", "/", "/a", "/a/", "//a", "/a/b", "/a/c", "/b/b", "/b/c", "/b/c/d", "/a/c/d", "/a/a/a", "/c/c/d/e"]
    rates = {path: chosen.random() for path in paths}
    rows = [("h.test", path, chosen.random() < rates[path] if chosen.random() < 0.8 else None)
            for path in chosen.choices(paths, k=900)]
    rows += [(f"{i % 3}.test", chosen.choice(paths), chosen.choice([True, False, None])) for i in range(60)]
    pages = spark.createDataFrame([(i, f"http://{host}{path}", bad) for i, (host, path, bad) in enumerate(rows)],
                                  "page_id long, url string, bad boolean")
    expected = expected_shares(rows)
    for r in judge_urls(pages, [], unwanted=F.col("bad")).collect():
        assert r.share == pytest.approx(expected[r.host, r.path]), r


def test_very_deep_paths(spark):
    deep = "http://h.test" + "/ab" * 20_000
    pages = spark.createDataFrame([(1, deep, True), (2, deep + "/", None), (3, "http://h.test/x", False)],
                                  "page_id long, url string, bad boolean")
    assert {r.page_id: r.verdict for r in judge_urls(pages, [], unwanted=F.col("bad")).collect()}.keys() == {1, 2, 3}
