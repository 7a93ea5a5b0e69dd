"""Prepare a training corpus: documents go through five stages, each stored before the next.

``STAGES`` names the stages in order.  Each takes (spark, docs, data_dir) and
returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celltrace.llm import benchmark_leaks, mixing, similar_texts, token_files, toxicity
from celltrace.llm.corpus import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    return toxicity.without_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 % of all five-word shingles are in both."""
    return similar_texts.first_of_each_group(docs, width=5, percent=80)


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return benchmark_leaks.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share."""
    return mixing.mixed_corpus(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's place in them."""
    return token_files.tokenized(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("benchmark decontamination", drop_leaked),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage-" + name.replace(" ", "-"))
    return docs
