"""Page verdicts: rules by hand-made cases, aliases by a plain walk over the links."""

import random

from fundscope.llm import url_filter

SCHEMA = "page_id long, url string, html string, verdict string, link int"


def judged(spark, rows, **options):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    return {r["page_id"]: r for r in url_filter.judged(pages, **options).collect()}


def canonical(url: str) -> str:
    return f'<html><head><link href="{url}" rel="canonical"></head>'


def refresh(url: str) -> str:
    return f'<meta http-equiv="refresh" content="0; url={url}">'


def test_longest_rule_wins(spark):
    cases = [
        ("http://a.org/x", "a.org", "/x", "org/", "allow"), ("https://Example.ORG/es/1?q", "example.org", "/es/1", "example.org/es/", "block"),
        ("http://www.example.org/en/12#f", "www.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"), ("http://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"), ("http://a.com/DE/x", "a.com", "/DE/x", None, "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"), ("http://a.org", "a.org", "", None, "allow"),
        ("a.org/x", "", "", None, "allow"), (None, "", "", None, "allow"), ("://org/p", "org", "/p", "org/", "allow"),
        ("http://a.org?x=/y", "a.org", "", None, "allow"), ("", "", "", None, "allow")]
    found = judged(spark, [(i, c[0], None) for i, c in enumerate(cases)])
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert tuple(found[i])[1:] == (host, path, rule, verdict), cases[i]


def test_aliases_share_decisions(spark):
    found = judged(spark, [
        (1, "http://a.net/1", canonical("http://b.com/de/1")), (2, "http://c.net/1", refresh("http://a.net/1")),
        (3, "http://d.net/x/1", canonical("/2")), (4, "http://d.net/2", canonical("http://b.com/de/2")), (5, "http://e.net/5", refresh("http://d.net/2")),
        (6, "http://e.net/5", canonical("http://ok.org/")), (7, "http://alone.net/", None), (8, "http://ok.org/1", canonical("http://b.com/de/1"))])
    # The first component is allowed by page 8's rule; the second by page 6's canonical address.
    assert [found[i]["verdict"] for i in range(1, 9)] == ["allow"] * 8
    assert judged(spark, [(1, "http://a.net/1", canonical("http://b.com/de/1"))])[1]["verdict"] == "block"


def test_components_match_a_plain_walk(spark):
    rng = random.Random(2)
    names = [f"http://{'hub.com/de' if i % 97 == 0 else 'n.net'}/{i}" for i in range(600)]
    rows = [(i, u, canonical(names[rng.randrange(600)]) if rng.random() < 0.4 else canonical(names[5]) if i % 3 == 0 else None) for i, u in enumerate(names)]
    near = {u: set() for u in names}
    for _, u, html in rows:
        if html:
            target = html.split('"')[1]
            near[u].add(target)
            near[target].add(u)
    found = judged(spark, rows)
    for i, u, _ in rows:
        seen, todo = {u}, [u]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[i]["verdict"] == ("block" if any("hub.com" in x for x in seen) else "allow")


def test_no_pages_and_no_rules(spark):
    assert judged(spark, []) == {}
    assert judged(spark, [(1, "http://a.org/", None)], rules=())[1]["verdict"] == "allow"
