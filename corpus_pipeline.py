"""Prepares a document corpus for training, from raw texts to packed token sequences.

Stages run in order. Each reads the documents that the one before has kept and stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorecraft.llm.overlap import keep_one_of_each
from scorecraft.llm.packing import VOCABULARY_FILE, pack_texts
from scorecraft.llm.private_data import redact
from scorecraft.llm.repeats import without_repeats
from scorecraft.llm.toxicity import keep_civil
from scorecraft.session import scratch_path
from scorecraft.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    return keep_civil(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings that recur in the corpus."""
    return without_repeats(docs)


def redact_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data and credentials replaced by their kind."""
    return redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in training sequences."""
    return pack_texts(docs, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("private_data", redact_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; the result is the last stage's."""
    root = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
