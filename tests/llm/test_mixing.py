"""Source mixing against a plain version of the target rule."""

import re
from collections import Counter, defaultdict

from fundscope.llm import mixing
from tests.llm.rows import documents, empty_documents, odd_documents, save_tables


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Deal all words out by weight, again and again, until no source is over its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(target[s] for s in capped)
        free = [s for s in order if s not in capped]
        for s in free:
            target[s] = left * weight[s] / sum(weight[x] for x in free)
        over = {s for s in free if target[s] >= most * sizes[s]}
        target |= {s: most * sizes[s] for s in over}
        if not over:
            return target
        capped |= over


def check(spark, folder, docs):
    rows = docs.select("doc_id", "text", "source").collect()
    sizes, taken = Counter(), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
    data = save_tables(folder, documents=docs)
    mixed = mixing.source_mix(spark, data).collect()
    assert len(mixed) == len(rows)
    for r in mixed:
        taken[r["source"]] += r["taken"]
        assert r["taken"] == r["copies"] * r["size"] and r["copies"] <= 3
        assert r["source_size"] == sizes[r["source"]]
    targets = plain_targets(dict(sizes)) if rows else {}
    for r in mixed:
        assert abs(r["target"] - targets[r["source"]]) < 1e-6 * (1 + r["target"])
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.source_mix(spark, data).collect()))
    return targets, taken, mixed


def test_taken_words_come_near_the_targets(spark, tmp_path):
    # Source "hot" holds a third of all rows; "tiny" reaches its cap.
    rows = [(i, "w " * (1 + i % 40), "hot" if i % 3 == 0 else ("tiny" if i % 300 == 1 else f"s{i % 5}")) for i in range(4000)]
    targets, taken, _ = check(spark, tmp_path, documents(spark, rows))
    assert taken["tiny"] == targets["tiny"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.03 * target + 40


def test_odd_rows(spark, tmp_path):
    _, _, mixed = check(spark, tmp_path, odd_documents(spark))
    assert any(r["source"] is None for r in mixed)


def test_empty_table(spark, tmp_path):
    assert check(spark, tmp_path, empty_documents(spark))[2] == []
    assert mixing.mix(empty_documents(spark)).count() == 0


def test_mixed_rows_repeat_as_planned(spark, tmp_path):
    docs = odd_documents(spark)
    copies = Counter()
    for r in mixing.source_mix(spark, save_tables(tmp_path, documents=docs)).collect():
        copies[r["doc_id"]] += r["copies"]
    mixed = mixing.mix(docs)
    assert mixed.schema == docs.schema
    assert Counter(r["doc_id"] for r in mixed.collect()) == +copies


def test_draws_follow_the_fraction_of_the_rate(spark):
    # Weights 1 and 2 over equal sources: rates 2/3 and 4/3.
    docs = documents(spark, [(i, "w " * 10, "ab"[i % 2]) for i in range(6000)])
    plan = {r["source"]: r for r in mixing.mixing_plan(mixing.measured(docs), (1, 2)).collect()}
    assert plan["a"]["whole"] == 0 and abs(plan["a"]["below"] - 2 / 3) < 0.03
    assert plan["b"]["whole"] == 1 and abs(plan["b"]["below"] - 1 / 3) < 0.03
