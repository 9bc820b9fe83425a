"""Repeated passages against a search of every window, one by one."""

import random

import numpy as np
import pytest

from fundscope.llm import passage_dedup
from fundscope.llm.fm_index import FMIndex, matches
from tests.llm.rows import documents, empty_documents, odd_documents


def plain(rows: list[tuple], width: int) -> list[tuple]:
    first, least = {}, -(1 << 63)
    texts = [(least if i is None else i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - width + 1):
            window = tuple(words[k:k + width])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, words in texts:
        gone = {k + j for k in range(len(words) - width + 1) if first[tuple(words[k:k + width])] < i for j in range(width)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((str(None if i == least else i), len(words), len(gone), kept.decode()))
    return sorted(out)


def passages() -> list[tuple]:
    """Made-up texts of few words that copy stretches of each other."""
    rng, texts = random.Random(4), []
    for i in range(150):
        words = [rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            source = rng.choice(texts or [words])
            at = rng.randrange(len(source) + 1)
            words[rng.randrange(len(words) + 1):0] = source[at:at + rng.randrange(30)]
        texts.append(words)
    texts += [["again"] * 40, ["again"] * 15, texts[3], texts[3][:13], texts[3][:12]]
    order = rng.sample(range(1000), len(texts))
    return [(i, rng.choice([" ", "  ", "\n"]).join(t), "a") for i, t in zip(order, texts)]


@pytest.mark.parametrize("options", [{}, {"part_bytes": 3000}, {"part_bytes": 3000, "crowded": 2}, {"width": 3, "part_bytes": 9000}])
def test_documents_match_the_plain_version(spark, options):
    docs = odd_documents(spark).unionByName(documents(spark, passages()))
    if "part_bytes" in options:
        docs = docs.where("length(text) < 10000 or text is null")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    found = passage_dedup.without_repeats(docs, **options).collect()
    want = plain(rows, options.get("width", passage_dedup.WIDTH))
    assert sorted((str(r["doc_id"]), *tuple(r)[1:]) for r in found) == want
    assert sum(r[2] > 0 for r in want) > 20


def test_no_documents(spark):
    assert passage_dedup.without_repeats(empty_documents(spark)).count() == 0


def test_matches_are_the_longest_that_occur_twice():
    line = np.append(np.random.default_rng(1).integers(1, 5, 2000), 0)
    index, ends = FMIndex(line, 9), np.arange(9, len(line), 7)
    for end, length, low, high in zip(ends, *matches(index, line, ends, 9)):
        counts = [sum((line[i:i + n] == line[end - n:end]).all() for i in range(len(line) - n)) for n in (length, min(length + 1, 9))]
        assert counts[0] == high - low > 1 and (length == 9 or counts[1] == 1)
        assert all((line[i:i + length] == line[end - length:end]).all() for i in index.suffixes[low:high])
