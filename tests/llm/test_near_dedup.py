"""SimHash groups against fingerprints and links worked out one by one."""

import random
import re

import pytest
import xxhash

from fundscope.llm import near_dedup
from tests.llm.rows import documents, empty_documents, odd_documents, save_tables


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_roots(prints: set[int], radius: int = 2) -> dict[int, int]:
    """The smallest member of each fingerprint's component."""
    roots, left = {}, set(prints)
    for start in sorted(prints):
        todo = [start] if start in left else []
        left -= set(todo)
        while todo:
            p = todo.pop()
            roots[p] = start
            near = {q for q in left if (p ^ q).bit_count() <= radius}
            left -= near
            todo += near
    return roots


def test_documents_match_the_plain_version(spark, tmp_path):
    rng = random.Random(1)
    base = [rng.choice("abcdefghijklmnopqrst") * 3 for _ in range(4000)]
    near = [(1000 + i, " ".join(base[:i * 7] + ["new"] + base[i * 7 + 1:]), "a") for i in range(60)]
    docs = odd_documents(spark).unionByName(documents(spark, near))
    ids, prints = {}, []
    for r in docs.select("doc_id", "text").collect():
        prints.append((r["doc_id"], plain_fingerprint(r["text"] or "")))
    roots = plain_roots({p for _, p in prints})
    for i, p in prints:
        if i is not None:
            ids[roots[p]] = min(i, ids.get(roots[p], i))
    found = near_dedup.near_copies(spark, save_tables(tmp_path, documents=docs)).collect()
    want = sorted((str(i), f"{p:016x}", str(ids.get(roots[p]))) for i, p in prints)
    assert sorted((str(r["doc_id"]), r["fingerprint"], str(r["component_id"])) for r in found) == want
    assert len({i for i, _ in prints if i and i >= 1000}) > len({ids[roots[p]] for i, p in prints if i and i >= 1000})


@pytest.mark.parametrize("most", [2, 1024])
def test_links_connect_what_small_differences_connect(spark, most):
    """Chains of near fingerprints, a hot segment that most share, and lone ones."""
    rng = random.Random(most)
    prints = {rng.getrandbits(64) for _ in range(200)}
    hot = rng.getrandbits(64)
    prints |= {hot ^ (rng.getrandbits(20) << 40) for _ in range(300)}
    for p in rng.sample(sorted(prints), 80):
        for _ in range(4):
            p ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(p)

    def signed(p):
        return p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    roots = {r["node"]: r["root"] for r in near_dedup.components(near_dedup.links(df, most=most)).collect()}
    groups, want = {}, {}
    for p, root in plain_roots(prints).items():
        want.setdefault(root, set()).add(signed(p))
        groups.setdefault(roots.get(signed(p), signed(p)), set()).add(signed(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    left = near_dedup.without_near_copies(docs)
    assert left.schema == docs.schema
    roots = plain_roots({plain_fingerprint(r["text"] or "") for r in docs.collect()})
    kept = [roots[plain_fingerprint(r["text"] or "")] for r in left.collect()]
    assert sorted(kept) == sorted(set(roots.values()))


def test_empty_table(spark):
    assert near_dedup.grouped(empty_documents(spark)).count() == 0
    assert near_dedup.without_near_copies(empty_documents(spark)).count() == 0
