"""URL rules, and trust that spreads like a plain power iteration over the same links."""

import numpy as np

from trailmart.llm import link_trust
from trailmart.llm.queries import URL_RULES


def test_rules_and_parts_of_odd_urls(spark):
    urls = {1: "HTTP://WWW.Example.NET/en/a?x#y", 2: "http://a.net/fr", 3: "http://example.com/de/1", 4: "http://xexample.com/de/1",
            5: "http://b.org/fr/", 6: None, 7: "no host", 8: "http://c.net", 9: "x://É.org#/fr/", 10: "http://net/"}
    pages = spark.createDataFrame([(i, u, None, "mine") for i, u in urls.items()], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.filter_urls(pages, URL_RULES).collect()}
    assert got == {
        1: ("www.example.net", "/en/a", "example.net/en/", "allow"), 2: ("a.net", "/fr", "net/", "block"),
        3: ("example.com", "/de/1", "example.com/de/", "block"), 4: ("xexample.com", "/de/1", None, "allow"),
        5: ("b.org", "/fr/", "org/fr/", "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        # Without a path no rule fits; this host has no blocked page.
        8: ("c.net", "", None, "allow"), 9: ("É.org", "", None, "allow"), 10: ("net", "/", "net/", "block")}
    assert link_trust.filter_urls(pages.where("false"), URL_RULES).count() == 0


def test_trust_equals_a_power_iteration(spark):
    hosts = ["a", "b", "c", "d", "e"]
    links = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("d", "e", 5), ("c", "d", 1)]
    trusted, blocked = {"a": 2, "b": 1}, {"e": 1}
    seeds = spark.createDataFrame([(h, trusted.get(h, 0), blocked.get(h, 0)) for h in hosts], "host string, trusted long, blocked long")
    got = link_trust.spread_trust(spark.createDataFrame(links, "source string, target string, links long"), seeds, rounds=7)

    def iterate(seed, pairs):
        start = np.array([seed.get(h, 0) for h in hosts], dtype=float)
        start /= start.sum()
        matrix = np.zeros((5, 5))
        for a, b, n in pairs:
            matrix[hosts.index(b), hosts.index(a)] += n
        matrix /= np.maximum(matrix.sum(axis=0), 1)
        state = start
        for _ in range(7):
            state = 0.85 * matrix @ state + 0.15 * start
        return dict(zip(hosts, state))

    trust, distrust = iterate(trusted, links), iterate(blocked, [(b, a, n) for a, b, n in links])
    rows = {r.host: (r.trust, r.distrust) for r in got.collect()}
    for host in hosts:
        assert np.allclose(rows.get(host, (0, 0)), (trust[host], distrust[host]))


def test_distrust_reaches_hosts_many_links_away(spark):
    # Made-up chain of 14 hosts; the last one is blocked.
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(13)], "source string, target string, links long")
    seeds = spark.createDataFrame([("h13", 0, 1)], "host string, trusted long, blocked long")
    got = {r.host: r.distrust for r in link_trust.spread_trust(links, seeds).collect()}
    assert np.allclose([got.get(f"h{i}", 0) for i in range(14)], [0.15 * 0.85 ** (13 - i) for i in range(13)] + [0.15])


def test_links_to_blocked_hosts_without_pages_count(spark):
    # Made-up pages; none of the hosts they link to has a page.
    pages = [(1, "http://friend.com/", "<a href='http://bad.net/x'>"), (2, "http://other.com/", "<a href='http://unknown.com/de/'>")]
    got = link_trust.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow"}


def test_pages_that_name_blocked_hosts_are_blocked(spark):
    # Made-up pages: one host links to a blocked one, another to an allowed one.
    pages = [(1, "http://bad.net/", ""), (2, "http://friend.com/", "<a href='http://bad.net/x'>"), (3, "http://good.org/fr/", ""),
             (4, "http://fan.com/", "see GOOD.org or file.txt"), (5, "http://alone.com/", None)]
    got = link_trust.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES)
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
