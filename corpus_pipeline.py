"""Turns raw documents into a training corpus, stage by stage.

Toxic and poor documents go, then near-duplicates, then whatever holds
benchmark passages; the rest is mixed to target shares.  Each stage reads what
the one before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import contamination, mixing, quality, simhash, toxicity
from reelrank.sources.sinks import shared_root
from reelrank.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the toxicity filter, fitted on the marked ones among ``docs``, rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the marked ones among ``docs``, rejects."""
    return quality.drop_poor(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: three-word shingles, at most three bits apart."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, radius=3)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get their target shares of tokens."""
    return mixing.sample_mixed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies all stages to ``documents``.

    Every stage's result is written below ``out_dir``, or else below a new folder in the shared one.
    """
    folder = out_dir or f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
