"""A raw document corpus made into packed training sequences, stage by stage.

Each stage is written as Parquet before the next one reads it, so a stage can
be inspected or run again alone:

1. documents that the quality classifier rejects are removed;
2. of near-duplicate documents one stays;
3. personal data is replaced by placeholders;
4. documents are repeated or dropped at random until their sources have their
   target weights, and shuffled;
5. the result is packed into token sequences of a fixed length.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import entities, mixing, packing, quality, simhash
from ledgerlens.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3; the classifier learns from the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").where(~quality.held_out())
    return quality.with_score(docs, quality.train(docs, labels), "__quality").where("__quality >= 0.3").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers replaced by placeholders."""
    return entities.without_entities(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources repeated to weights that lift the small ones, in random order."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", remove_personal_data),
    ("source weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
