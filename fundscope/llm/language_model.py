"""Score texts by masked pseudo-likelihood.

A small network sees the words on both sides of a position and predicts the word
there.  The sum of the log-probabilities that it gives to a document's words, each
with its own neighbours, is the document's score.

Words are hashed to codes of three digits, which the network predicts one after
another, each given those before: probabilities over all codes add up to one at
the cost of three short rows.  The number of codes grows with the number of
different words.  Which of a code's words stands at a place is predicted by how
often the corpus has each of them, counted exactly.  Every task trains a copy from
the same start on all of its text, and the copies are averaged by their word counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.common import saved, table, whole_text
from fundscope.llm.pieces import slices

# Values of a digit, at least, and the codes that three such digits make.
DIGIT = 16
CODES = DIGIT ** 3
# Words seen on each side, width of the hidden layer, words in one training step.
WINDOW, HIDDEN, STEP_WORDS, RATE = 2, 16, 4096, 0.05
# Words that one copy of the network learns from before it is handed on.
COPY_WORDS = 20_000_000
# Words whose counts every task holds; those of rarer words are joined.
COMMON = 200_000
# Different words that one task counts before it hands them on.
MOST_WORDS = 500_000


def digit_for(words: int) -> int:
    """Values of a digit for so many different words: codes grow with their power 2/3."""
    return max(DIGIT, math.ceil(words ** (2 / 9)))


def codes(texts: list[str], digit: int = DIGIT) -> tuple[np.ndarray, np.ndarray]:
    """Word codes of the texts, closed in by the number of codes as an edge mark, and where words are."""
    return _coded([t.encode().split() for t in texts], digit)


def _coded(texts: list[list[bytes]], digit: int) -> tuple[np.ndarray, np.ndarray]:
    """The same from texts that are split into words."""
    most, sizes = digit ** 3, np.fromiter(map(len, texts), np.int64, len(texts))
    # WINDOW marks stand before the first text and after each.
    at = np.arange(sizes.sum()) + WINDOW * (1 + np.repeat(np.arange(len(texts)), sizes))
    line = np.full(sizes.sum() + WINDOW * (1 + len(texts)), most)
    line[at] = np.fromiter(map(crc32, chain.from_iterable(texts)), np.int64, len(at)) % most
    return line, at


def _shapes(digit: int) -> dict[str, tuple[int, ...]]:
    return {"near": (2 * WINDOW, digit ** 3 + 1, HIDDEN), "first": (digit, HIDDEN), "second": (digit ** 2, HIDDEN),
            "out": (3, HIDDEN, digit), "bias": (3, digit)}


def _tables(flat: np.ndarray, digit: int) -> dict[str, np.ndarray]:
    """Views of the network's tables in one flat array."""
    tables, at = {}, 0
    for name, shape in _shapes(digit).items():
        tables[name] = flat[at:at + math.prod(shape)].reshape(shape)
        at += math.prod(shape)
    return tables


class WindowNetwork:
    """Sum of the neighbours' vectors, one hidden layer, three digits out."""

    def __init__(self, weights: np.ndarray | None = None, digit: int = DIGIT):
        if weights is None:
            rng = np.random.default_rng(0)
            weights = np.concatenate([rng.normal(0, 0.0 if k == "bias" else 0.1, math.prod(s)) for k, s in _shapes(digit).items()])
        self.weights = weights.astype(np.float32)
        self.digit = next(d for d in count(1) if sum(map(math.prod, _shapes(d).values())) >= len(weights))
        for name, values in _tables(self.weights, self.digit).items():
            setattr(self, name, values)
        self.offsets = [k for k in range(-WINDOW, WINDOW + 1) if k]

    def _predict(self, line: np.ndarray, at: np.ndarray):
        """Hidden layer, the words' digits, the layer that predicts each, and its outputs:
        scores, their exponentials and the sums of these."""
        hidden = np.tanh(sum(self.near[i].take(line.take(at + k, mode="wrap"), 0) for i, k in enumerate(self.offsets)))
        word = line[at]
        digits = (word // self.digit ** 2, word // self.digit % self.digit, word % self.digit)
        layers = (hidden, hidden + self.first.take(digits[0], 0), hidden + self.second.take(word // self.digit, 0))
        outputs = []
        for layer, out, bias in zip(layers, self.out, self.bias):
            x = layer @ out
            x += bias
            x -= np.ascontiguousarray(x.T).max(0)[:, None]  # faster than along short rows
            powers = np.exp(x)
            outputs.append((x, powers, powers @ np.ones(self.digit, np.float32)))
        return hidden, digits, layers, outputs

    def log_likelihood(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the word at each place, given its neighbours."""
        _, digits, _, outputs = self._predict(line, at)
        rows = np.arange(len(at))
        return sum((x[rows, digit] - np.log(total)).astype(np.float64) for (x, _, total), digit in zip(outputs, digits))

    def train(self, line: np.ndarray, at: np.ndarray, squares: np.ndarray) -> None:
        """One step of Adagrad; ``squares`` holds the summed squares of past gradients."""
        hidden, digits, layers, outputs = self._predict(line, at)
        past = _tables(squares, self.digit)
        rows, back, through, slopes = np.arange(len(at)), 0, [], []
        for i, (layer, (_, error, total), digit) in enumerate(zip(layers, outputs, digits)):
            error /= total[:, None]
            error[rows, digit] -= 1
            slopes += [(self.out[i], past["out"][i], layer.T @ error), (self.bias[i], past["bias"][i], error.sum(0))]
            through.append(error @ self.out[i].T)
            back = back + through[-1]
        back = back * (1 - hidden ** 2)
        for values, seen, slope in slopes:
            seen += slope ** 2
            values -= RATE * slope / (np.sqrt(seen) + 1e-6)
        _move(self.first[None], past["first"][None], digits[0], [slice(None)], through[1])
        _move(self.second[None], past["second"][None], line[at] // self.digit, [slice(None)], through[2])
        # The words around all places are sorted once; each neighbour place takes its own share of them.
        first = at[0] - WINDOW
        around = line[first:at[-1] + WINDOW + 1]
        _move(self.near, past["near"], around, [at - first + k for k in self.offsets], back)


def _move(tables: np.ndarray, squares: np.ndarray, at: np.ndarray, parts: list, slopes: np.ndarray) -> None:
    """Step the rows that ``at`` names by the sums of their slopes; others stay untouched.

    The i-th of the tables takes the slopes for the rows at[parts[i]].
    """
    rows, place = np.unique(at, return_inverse=True)
    width = slopes.shape[1]
    cells = place[:, None] * width + np.arange(width)
    flat = slopes.astype(np.float64).ravel()
    slope = np.concatenate([np.bincount(cells[p].ravel() if isinstance(p, slice) else cells.take(p, 0).ravel(), flat, len(rows) * width)
                            for p in parts]).astype(np.float32).reshape(-1, width)
    # The tables lie one after another.
    rows = (np.arange(len(parts))[:, None] * tables.shape[1] + rows).ravel()
    tables, squares = tables.reshape(-1, width), squares.reshape(-1, width)
    seen = squares.take(rows, 0) + slope ** 2
    squares[rows] = seen
    tables[rows] = tables.take(rows, 0) - RATE * slope / (np.sqrt(seen) + 1e-6)


def word_counts(docs: DataFrame) -> DataFrame:
    """Every different word of ``docs`` and how often it occurs: word, n."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for t in texts:
                    seen.update(t.encode().split())
                if len(seen) > MOST_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()
    found = docs.select("text").mapInArrow(tally, "word binary, n long")
    return saved(found.groupBy("word").agg(F.sum("n").alias("n")), "words")


def trained(docs: DataFrame, digit: int = DIGIT) -> np.ndarray:
    """Weights of a network that has seen every word of ``docs`` once.

    Every stretch of input trains its own copy on at most COPY_WORDS words and one slice
    more, whatever the number of cores.  The copies are added up in a tree of tasks.
    Without any word the weights are those at the start.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, words = WindowNetwork(digit=digit), 0
        squares = np.zeros_like(network.weights)
        for batch in batches:
            if words >= COPY_WORDS:
                yield pa.record_batch([pa.array([words]), pa.array([network.weights.tobytes()])], ["words", "weights"])
                network, words = WindowNetwork(digit=digit), 0
                squares[:] = 0
            for _, texts in slices(batch, "text"):
                line, at = codes(texts, digit)
                for i in range(0, len(at), STEP_WORDS):
                    network.train(line, at[i:i + STEP_WORDS], squares)
                words += len(at)
        if words:
            yield pa.record_batch([pa.array([words]), pa.array([network.weights.tobytes()])], ["words", "weights"])
    copies = saved(docs.select(whole_text().alias("text")).mapInArrow(train, "words long, weights binary"), "networks")

    def add(a, b):
        return (a[0] + b[0], a[1] + b[1])
    weighted = copies.rdd.map(lambda r: (r["words"], np.frombuffer(r["weights"], np.float32) * np.float32(r["words"])))
    words, total = weighted.treeAggregate((0, 0.0), add, add)
    return (total / words).astype(np.float32) if words else WindowNetwork(digit=digit).weights


def _common(words: DataFrame) -> dict[bytes, float]:
    """Logarithms of the counts of the most frequent words, at most COMMON."""
    held, least = 0, None
    for r in words.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).toLocalIterator():
        held += r["words"]
        if held > COMMON:
            break
        least = r["n"]
    return {} if least is None else {bytes(r["word"]): math.log(r["n"]) for r in words.where(F.col("n") >= least).collect()}


def scored(docs: DataFrame, weights: np.ndarray, words: DataFrame | None = None) -> DataFrame:
    """doc_id, n_words and log_likelihood of every whole text.

    ``words`` has the counts that tell the words of a code apart; a word that it lacks
    counts as met once.  Without it the score is that of the codes alone.  Texts
    without words, null ones included, have 0 words and a score of 0.
    """
    digit = WindowNetwork(weights).digit
    common, totals = {}, np.zeros(digit ** 3)
    if words is not None:
        common = _common(words)
        for r in words.groupBy((F.crc32("word") % digit ** 3).alias("code")).agg(F.sum("n").alias("n")).collect():
            totals[r["code"]] = math.log(r["n"])
    by_word = words is not None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(weights)
        for batch in batches:
            for part, texts in slices(batch, "text"):
                parts = [t.encode().split() for t in texts]
                line, at = _coded(parts, digit)
                log = np.concatenate([*(network.log_likelihood(line, at[i:i + STEP_WORDS]) for i in range(0, len(at), STEP_WORDS)), np.zeros(0)])
                # Each text ends at an edge mark; count the marks before a word to name its text.
                text = np.cumsum(line == digit ** 3)[at] // WINDOW - 1
                rare, starts = [], np.zeros(len(texts) + 1, np.int32)
                if by_word:
                    found = list(chain.from_iterable(parts))
                    share = np.fromiter(map(common.get, found, repeat(-1.0)), np.float64, len(found))
                    unknown = np.flatnonzero(share < 0)
                    share[unknown] = 0
                    log += share - totals[line[at]]
                    rare = [found[i] for i in unknown]
                    starts[1:] = np.cumsum(np.bincount(text[unknown], minlength=len(texts)))
                yield pa.record_batch([part.column("doc_id"), pa.array(np.bincount(text, minlength=len(texts))),
                                       pa.array(np.bincount(text, log, len(texts))),
                                       pa.ListArray.from_arrays(pa.array(starts), pa.array(rare, pa.binary()))],
                                      ["doc_id", "n_words", "log_likelihood", "rare"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_words long, log_likelihood double, rare array<binary>")
    if words is None:
        return rows.drop("rare")
    rows = saved(rows.withColumn("_row", F.monotonically_increasing_id()), "scores")
    # A word met once adds log 1, which is nothing.
    rest = (rows.select("_row", F.explode("rare").alias("word")).join(words.where("n > 1"), "word")
            .groupBy("_row").agg(F.sum(F.ln("n")).alias("_rest")))
    return rows.join(rest, "_row", "left").select(
        "doc_id", "n_words", (F.col("log_likelihood") + F.coalesce("_rest", F.lit(0.0))).alias("log_likelihood"))


def document_likelihood(spark, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on them all:
    doc_id, n_words, log_likelihood and its mean for a word."""
    docs = table(spark, data_dir, "documents")
    words = word_counts(docs)
    weights = trained(docs, digit_for(words.count()))
    return scored(docs, weights, words).withColumn("per_word", F.try_divide("log_likelihood", "n_words"))
