"""Pseudo-likelihood: proper probabilities, and a preference for texts in order."""

import math
import random
from zlib import crc32

import numpy as np
import pytest

from fundscope.llm import language_model as lm
from tests.llm.rows import documents, empty_documents, odd_documents, save_tables


def test_probabilities_of_a_place_add_up_to_one():
    network = lm.WindowNetwork()
    network.weights += np.random.default_rng(1).normal(0, 0.5, len(network.weights)).astype(np.float32)
    line = np.tile([7, 0, 9], lm.CODES)
    at = np.arange(1, len(line), 3)
    line[at] = np.arange(lm.CODES)
    assert abs(np.exp(network.log_likelihood(line, at)).sum() - 1) < 1e-3


def test_slopes_match_small_changes():
    line, at = lm.codes(["a b c a b d", "", "c a"])
    network = lm.WindowNetwork()
    start, squares = network.weights.astype(np.float64), np.zeros_like(network.weights)
    network.train(line, at, squares)
    for i in np.argsort(squares)[-20:]:
        loss = []
        for step in (1e-2, -1e-2):
            moved = start.copy()
            moved[i] += step
            loss.append(-lm.WindowNetwork(moved).log_likelihood(line, at).sum())
        assert abs(abs(loss[0] - loss[1]) / 2e-2 - squares[i] ** 0.5) < 0.02 * squares[i] ** 0.5 + 1e-3


def test_learned_order_scores_higher(spark):
    rng = random.Random(1)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in range(3)] for i in range(40)}

    def sentence():
        words = [f"w{rng.randrange(40)}"]
        while len(words) < 60:
            words.append(rng.choice(follow[words[-1]]))
        return words
    weights = lm.trained(documents(spark, [(i, " ".join(sentence()), "a") for i in range(3000)]))
    fresh = [sentence() for _ in range(100)]
    mixed = [rng.sample(s, len(s)) for s in fresh]
    rows = documents(spark, [(i, " ".join(s), "a") for i, s in enumerate(fresh + mixed)])
    score = {r["doc_id"]: r["log_likelihood"] for r in lm.scored(rows, weights).collect()}
    assert sum(score[i] > score[100 + i] for i in range(100)) >= 95


def test_odd_rows_have_sums_of_their_own_words(spark):
    docs = odd_documents(spark)
    weights = lm.trained(docs)
    network, want = lm.WindowNetwork(weights), []
    for r in docs.collect():
        line, at = lm.codes([r["text"] or ""])
        want.append((str(r["doc_id"]), len(at), round(float(network.log_likelihood(line, at).sum()), 1) if len(at) else 0.0))
    found = [(str(r["doc_id"]), r["n_words"], r["log_likelihood"]) for r in lm.scored(docs, weights).collect()]
    for a, b in zip(sorted(found), sorted(want)):
        assert a[:2] == b[:2] and abs(a[2] - b[2]) <= 1e-4 * abs(b[2]) + 0.1


def test_no_texts(spark):
    weights = lm.trained(empty_documents(spark))
    assert np.isfinite(weights).all() and lm.scored(empty_documents(spark), weights).count() == 0


@pytest.mark.parametrize("common", [0, 2, lm.COMMON])
def test_words_of_one_code_score_by_their_counts(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON", common)
    often = "word"
    seldom = next(w for w in map("w{}".format, range(10**6)) if crc32(w.encode()) % lm.CODES == crc32(often.encode()) % lm.CODES)
    texts = [f"a {often} b"] * 30 + [f"a {seldom} b"] * 2 + [None]
    folder = save_tables(tmp_path, documents=documents(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    score = {r["doc_id"]: r["log_likelihood"] for r in lm.document_likelihood(spark, folder).collect()}
    assert len(score) == 33 and score[32] == 0
    assert abs(score[0] - score[31] - math.log(30 / 2)) < 1e-4


def test_codes_grow_with_the_words():
    sizes = [lm.digit_for(n) for n in (0, 10**3, 10**6, 10**8)]
    assert sizes[0] == sizes[1] == lm.DIGIT < sizes[2] < sizes[3]
    assert lm.WindowNetwork(lm.WindowNetwork(digit=sizes[2]).weights).digit == sizes[2]
