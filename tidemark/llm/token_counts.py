"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch brings inserted, deleted and revised documents; its signed changes are added up
per total and appended to the store, and a commit record names them. The totals are the
sums over all batches. Of a batch that is committed again only the last attempt counts,
and rows of a failed attempt have no record, so nothing is ever counted twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read
from tidemark.llm.tokens import default_tokenizer, encoder, tokenizer_content
from tidemark.session import scratch_path

KEYS = ("source", "lang", "tokenizer")
AMOUNTS = ("documents", "tokens")


def token_counts(docs: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer (its version) and tokens of every whole text; 0 for a null."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_content(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(content.value)
        for batch in batches:
            sizes = [len(coder.encode(text)) // 4 for text in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())],
                                             ["doc_id", "source", "lang", "tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "source", "lang", "text").mapInArrow(
        count, f"doc_id {kind}, source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(version))


def changes(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed changes per total from counted documents; a revised one is deleted as it was and inserted anew."""
    signed = [table.select(*KEYS, F.lit(sign).cast("long").alias("documents"), (sign * F.col("tokens")).alias("tokens"))
              for table, sign in ((inserted, 1), (deleted, -1)) if table is not None]
    both = signed[0] if len(signed) == 1 else signed[0].unionAll(signed[1])
    return both.groupBy(*KEYS).agg(*(F.sum(a).alias(a) for a in AMOUNTS))


def commit(store: str, batch: str, changed: DataFrame) -> None:
    """Append a batch's changes to the store; they replace those of earlier attempts at it."""
    attempt = uuid.uuid4().hex
    changed.withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(f"{store}/changes")
    record = changed.sparkSession.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"),
                                                  F.current_timestamp().alias("committed_at"))
    record.write.mode("append").parquet(f"{store}/commits")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """The store's totals now. Null sources and languages are totals of their own; empty ones are left out."""
    valid = (spark.read.parquet(f"{store}/commits").groupBy("batch")
             .agg(F.max_by("attempt", "committed_at").alias("attempt")).select("attempt"))
    summed = (spark.read.parquet(f"{store}/changes").join(valid, "attempt").groupBy(*KEYS)
              .agg(*(F.sum(a).alias(a) for a in AMOUNTS)))
    return summed.filter((F.col("documents") != 0) | (F.col("tokens") != 0))


def document_token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, after all documents are committed."""
    store = scratch_path(spark, "token-counts")
    commit(store, "documents", changes(token_counts(read(spark, base_dir, "documents"), default_tokenizer(), "byte_bpe_50k")))
    return totals(spark, store)
