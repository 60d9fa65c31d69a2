"""Prepare a corpus: reject poor documents, thin out near copies, remove benchmark leaks, mix sources, encode.

Each stage takes (spark, docs, base_dir) and returns a table; it is stored before the next
stage reads it. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, near_copies, quality, token_files
from tidemark.llm.tables import read, stored
from tidemark.llm.tokens import default_tokenizer
from tidemark.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.accepted(docs, read(spark, base_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.distinct(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.without_leaks(docs, read(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources reach their weights."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the mix as token ids; returns each document's place and ids as read from the files."""
    path = scratch_path(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, default_tokenizer())
    return token_files.read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_distinct),
    ("benchmark leaks", keep_unleaked),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table, each stored as Parquet and read again for the next."""
    table = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        table = stored(stage(spark, table, base_dir), name.replace(" ", "-"))
    return table
