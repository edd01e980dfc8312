"""From raw documents to packed training sequences.

Texts that fail the quality rules go, then toxic ones, then all but one of
each group of near copies; the rest is packed. Each stage reads the table
that the one before it wrote, so a run that breaks off loses one stage at
most, and every stage can be looked at by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import packing, quality, simhash, toxicity
from ledgerlens.llm.text import new_folder, read
from ledgerlens.llm.vocabulary import vocabulary_file


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null texts don't."""
    return quality.keep_good(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labels among them finds civil."""
    return toxicity.keep_civil(docs, toxicity.learn(docs, read(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each piece of every document, and where it lies in sequences of 2,048 ids.

    The pieces of one ``sequence_id`` in order of ``offset`` are a sequence to train on.
    """
    return packing.packed(docs, vocabulary_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("toxicity", drop_toxic_texts),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each one's table stays in the shared work folder."""
    docs, folder = read(spark, sf_dir, "documents"), new_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
