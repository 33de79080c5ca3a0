"""From raw documents to shuffled token sequences: the corpus operators in order.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps, with
their columns; the last one adds token ids.  Every stage's result is written
as Parquet and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lending_rates.llm import byte_bpe, exact_dedup, language_id, simhash_dedup, source_mixing
from lending_rates.llm.common import new_folder, read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replicate documents so that their sources reach smoothed weights, and shuffle them."""
    weights = source_mixing.smoothed_weights(docs)
    return source_mixing.mix_sources(docs, weights, copy="_copy_number").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)
    return byte_bpe.with_token_ids(docs, byte_bpe.vocabulary(path))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``root``."""
    docs, folder = read_table(spark, root, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
