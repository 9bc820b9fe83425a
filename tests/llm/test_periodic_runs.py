"""Periodic runs against a check of every period at every place."""

import random

import numpy as np

from fundscope.llm import periodic_runs
from tests.llm.rows import documents, empty_documents, odd_documents


def plain(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(periodic_runs.SHORTEST, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def line(rng: random.Random) -> list[bytes]:
    """A made-up text of few words in which stretches come back again and again."""
    words: list[str] = []
    while len(words) < rng.choice([10, 60, 200]):
        period = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += (period * rng.randrange(1, 9))[:rng.randrange(1, 60)] * rng.randrange(1, 4)
    return [w.encode() for w in words]


def found_in(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    out = [[] for _ in texts]
    for text, *run in zip(*(x.tolist() for x in periodic_runs.text_runs(texts))):
        out[text].append(tuple(run))
    return out


def test_runs_match_the_plain_version():
    rng = random.Random(1)
    texts = [line(rng) for _ in range(400)]
    assert found_in(texts) == [plain(t) for t in texts]
    assert sum(map(len, found_in(texts))) > 400


def test_long_runs_and_overlapping_ones():
    long = [str(i).encode() for i in range(3000)]
    texts = [long * 3 + long[:7], [b"a"] * 5000, long, [], (([b"x"] * 12 + [b"y"]) * 3)]
    assert found_in(texts) == [[(0, 9007, 3000)], [(0, 5000, 1)], [], [], [(0, 12, 1), (0, 39, 13), (13, 12, 1), (26, 12, 1)]]


def test_symbols_cover_their_parts():
    rng = np.random.default_rng(2)
    words, part = rng.integers(0, 3, 500), np.sort(rng.integers(0, 9, 500))
    spans = {(i, i + 1): (int(words[i]),) for i in range(500)}
    for start, border, end, name in periodic_runs.new_symbols(words, part):
        for s, b, e in zip(start.tolist(), border.tolist(), end.tolist()):
            spans[s, e] = spans[s, b] + spans[b, e]  # both halves are symbols already
            assert spans[s, e] == tuple(words[s:e].tolist()) and part[s] == part[e - 1]
        for n in np.unique(name):
            assert len({spans[s, e] for s, e in zip(start[name == n].tolist(), end[name == n].tolist())}) == 1
    assert all((int(np.searchsorted(part, p)), int(np.searchsorted(part, p, "right"))) in spans for p in np.unique(part))


def test_documents_lose_all_but_one_period(spark):
    docs = odd_documents(spark).unionByName(documents(spark, [(900, "so it is\n" * 4 + "and a b", "a"), (901, "ha " * 12, None)]))
    want = []
    for r in docs.where("length(text) < 10000 or text is null").collect():
        words = (r["text"] or "").encode().split()
        found = plain(words)
        gone = {k for start, length, period in found for k in range(start + period, start + length)}
        want.append((str(r["doc_id"]), found, b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    got = [(str(r["doc_id"]), [tuple(x) for x in r["runs"]], r["collapsed_text"]) for r in periodic_runs.without_runs(docs).collect()]
    assert len(got) == docs.count()
    assert sorted(r for r in got if len(r[2]) < 10_000) == sorted(want)
    assert {"so it is and a b", "ha"} <= {r[2] for r in got}


def test_report_of_runs(spark):
    report = {r["doc_id"]: r for r in periodic_runs.run_report(documents(spark, [(1, "a b " * 7 + "c " * 14, "a"), (2, None, "a")])).collect()}
    assert tuple(report[1])[1:6] == (2, 0, 14, 2, 7000) and tuple(report[2])[1:6] == (0, None, None, None, None)
    assert report[2]["runs_sha256"] == report[2]["collapsed_sha256"] != report[1]["runs_sha256"]
    assert periodic_runs.run_report(empty_documents(spark)).count() == 0
