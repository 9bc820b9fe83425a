"""Prepare the documents table for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run`` writes
what a stage returns to the shared checkpoint folder and hands the written table
to the next one, so a lost executor costs no finished stage.

1. Documents of poor quality go (pairwise ranking learned from ``labels``).
2. Of equal texts one stays.
3. Of near-duplicates, texts whose fingerprints small differences connect, one stays.
4. Sources are repeated or thinned to their target weights.
5. Texts become byte-level BPE token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundscope.llm import bpe, exact_dedup, mixing, near_dedup, quality
from fundscope.llm.common import saved, table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.good_documents(docs, table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return bpe.encoded(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id and token ids of the prepared corpus; a document that the mix repeats
    has a row for each copy."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), f"pipeline_{name}")
    return docs
