"""BPE encoding and token shards against the public tokeniser libraries."""

import base64
import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fundscope.llm import bpe, token_store
from fundscope.llm.perfect_hash import MinimalPerfectHash
from tests.llm.rows import documents, empty_documents, odd_documents, save_tables

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def reference():
    with open(bpe.vocabulary(), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def mixed_texts() -> list[str]:
    """Made-up texts of words, marks, digits and all kinds of white space in any order."""
    rng = random.Random(3)
    parts = ["word", "Zürich", "'s", "'ll", "12", "½", " ", "  ", "\n", "\r\n", "\t", "\u0085", " ", " ", "\x1f", "　", "​", ".",
             "--", "漢字", "🙂", "'", "ſ", "\x00", "é"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(1500)]


def test_ids_match_the_library_and_decode_to_the_text(spark, reference):
    docs = odd_documents(spark).unionByName(documents(spark, [(10_000 + i, t, "a") for i, t in enumerate(mixed_texts())]))
    want = sorted((str(r["doc_id"]), reference.encode_ordinary(r["text"] or ""), (r["text"] or "").encode()) for r in docs.collect())
    got = sorted((str(r["doc_id"]), r["ids"], bytes(r["bytes"])) for r in bpe.decoded(bpe.encoded(docs)).collect())
    assert got == want


def test_no_rows_to_encode(spark):
    assert bpe.token_digests(empty_documents(spark)).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(5).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    index = MinimalPerfectHash.build(keys)
    assert sorted(index.find(keys).tolist()) == list(range(len(keys)))
    assert MinimalPerfectHash.build(keys[:0]).find(keys).max() == -1


def library_ids(texts: list[str]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_shards_hold_all_documents_in_order(spark, tmp_path):
    rows = [(i, t, "a") for i, t in enumerate([None, "", "one", "two words", "<|endoftext|>", "w " * 30_000, *mixed_texts()[:500]])]
    data = save_tables(tmp_path, documents=documents(spark, rows))
    at, want = 0, []
    for (i, _, _), ids in zip(rows, library_ids([t or "" for _, t, _ in rows])):
        want.append((i, at, len(ids) + 1, crc32(np.array([*ids, 0], "<u4").tobytes())))
        at += len(ids) + 1
    assert sorted(map(tuple, token_store.stored_documents(spark, data).collect())) == want


def test_repeated_and_missing_keys(spark, tmp_path):
    docs, folder = odd_documents(spark), f"file://{tmp_path}/shards"
    shards = token_store.written(docs, folder)
    rows = docs.select("doc_id", "text").collect()
    stored = defaultdict(list)
    for r, ids in zip(rows, library_ids([r["text"] or "" for r in rows])):
        stored[r["doc_id"]].append([*ids, 0])
    asked = spark.createDataFrame([(None,), (30,), (50,), (77,)], "doc_id long")
    found = defaultdict(list)
    for r in token_store.looked_up(asked, shards, folder).collect():
        found[r["doc_id"]].append(np.frombuffer(r["ids"], "<u4").tolist())
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(stored[k]) for k in (None, 30, 50)}
    assert len(found[50]) == 2 and len(found[None]) == 2


def test_no_rows_to_store(spark, tmp_path):
    folder = f"file://{tmp_path}/shards"
    shards = token_store.written(empty_documents(spark), folder)
    assert token_store.looked_up(odd_documents(spark), shards, folder).count() == 0
