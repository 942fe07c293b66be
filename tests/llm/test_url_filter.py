"""Url rules and linked verdicts against plain Python on made-up pages."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import url_filter

RULES = [("allow", "good.org/"), ("block", "good.org/spam/"), ("block", "bad.net/"), ("allow", "a.bad.net/x")]
#: Made up: null, relative and repeated urls, upper case, a path that only looks like a host, an empty path.
PAGES = [
    (1, "https://WWW.Good.org/a?b#c", "good.org/", "allow"),
    (2, "http://good.org/spam/1", "good.org/spam/", "block"),
    (3, "http://notgood.org/spam/", None, "allow"),
    (4, "http://a.bad.net/xy", "a.bad.net/x", "allow"),
    (5, "http://a.bad.net/y", "bad.net/", "block"),
    (6, "http://farm.com/z", None, "block"),
    (7, "http://friend.com/?u=http://bad.net/", None, "allow"),
    (8, "/relative", None, "allow"),
    (9, None, None, "allow"),
    (None, "http://bad.net/1", "bad.net/", "block"),
    (5, "http://a.bad.net/y", "bad.net/", "block"),
    (10, "http://bad.net", None, "block"),
]
LINKS = [("http://farm.com/z", "http://bad.net/1"), ("http://good.org/", "http://friend.com/"), (None, "http://bad.net/"), ("http://good.org/", None)]


def test_pages_follow_the_longest_rule_or_their_links(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u, _, _ in PAGES], "page_id long, url string, host string")
    links = spark.createDataFrame(LINKS, "url string, target string")
    found = url_filter.judge(pages, links, url_filter.rule_table(pages, RULES)).collect()
    assert sorted(map(repr, ((r.page_id, r.rule, r.verdict) for r in found))) == sorted(
        repr((i, rule, verdict)) for i, _, rule, verdict in PAGES
    )
    first = next(r for r in found if r.page_id == 1)
    assert (first.host, first.path) == ("www.good.org", "/a")


def test_spread_equals_a_matrix_solution(spark):
    rng = np.random.default_rng(5)
    edges = {(f"h{a}", f"h{b}"): int(n) for a, b, n in rng.integers(0, 12, (40, 3)) if a != b and n}
    frame = spark.createDataFrame([(a, b, n) for (a, b), n in edges.items()], "source string, target string, links long")
    names = [f"h{k}" for k in range(12)]
    seeds = spark.createDataFrame([("trust", "h0", 0.25), ("trust", "h3", 0.75)], "kind string, host string, mass double")
    steps = url_filter.shares(frame, "trust", "source", "target")
    found = {r.host: r["rank"] for r in url_filter.spread(seeds, steps, 0.6, 1e-9).collect()}
    move = np.zeros((12, 12))
    for (a, b), n in edges.items():
        move[names.index(b), names.index(a)] = n
    move /= np.maximum(move.sum(axis=0), 1)
    start = np.zeros(12)
    start[[0, 3]] = 0.25, 0.75
    exact = np.linalg.solve(np.eye(12) - 0.6 * move, 0.4 * start)
    assert np.allclose([found.get(n, 0) for n in names], exact, atol=1e-8)


def test_links_are_read_from_pages(spark):
    html = """<a class=x HREF = 'http://b.org/1'>1</a><a href=https://c.org/2>2</a><a href="/own">3</a>""" + "<a href=" * 50_000
    pages = spark.createDataFrame([("http://a.org/", html), ("http://a.org/", None)], "url string, html string")
    assert [r.target for r in url_filter.page_links(pages).collect()] == ["http://b.org/1", "https://c.org/2"]


@pytest.mark.parametrize("links", [[], LINKS])
def test_no_pages_give_no_rows(spark, links):
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = url_filter.rule_table(pages, RULES)
    assert url_filter.judge(pages, spark.createDataFrame(links, "url string, target string"), rules).count() == 0
