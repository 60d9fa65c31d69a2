"""Write documents as token ids in Parquet list columns, laid out for selective reads.

A folder of token files holds `tokens` (doc_id, part, offset, n_tokens, tokens) in
ascending order of doc_id, one file per range of ids, and `parts`, the place of each
range's first token among all. Row groups and pages are small, pages carry their least and
greatest doc_id, and repeated ids are dictionary-encoded, so a reader of a few documents
or of the counts alone touches little of the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read
from tidemark.llm.tokens import END_OF_TEXT, default_tokenizer, encoder, tokenizer_content
from tidemark.llm.words import text_buffer, text_groups
from tidemark.session import scratch_path

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, row_group_bytes: int = ROW_GROUP_BYTES,
                 page_bytes: int = PAGE_BYTES) -> None:
    """Encode every whole text and write its ids and an end id to new files under `path`.

    A null or empty text gives the end id alone. Rows that share a doc_id are all kept, in
    no promised order among themselves; null ids come first. An empty table gives empty files.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_content(tokenizer_file))
    end = END_OF_TEXT.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, before = encoder(content.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last in text_groups(text_buffer(batch.column(1))[1]):
                piece = batch.slice(first, last - first)
                ids = [coder.encode(text) + end for text in piece.column(1).to_pylist()]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(before + ends[:-1]),
                     pa.array(np.diff(ends)), tokens], ["doc_id", "part", "offset", "n_tokens", "tokens"])
                before += int(ends[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (ranged.mapInArrow(encode, f"doc_id {kind}, part int, offset long, n_tokens long, tokens array<int>")
     .write.option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "true").parquet(f"{path}/tokens"))
    sizes = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("size"))
    sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of every document."""
    parts = spark.read.parquet(f"{path}/parts")
    return (spark.read.parquet(f"{path}/tokens").join(parts, "part")
            .select("doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "tokens"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False), lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        add, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's ids lie in newly written token files, how many, and their checksum."""
    path = scratch_path(spark, "tokens")
    write_tokens(read(spark, base_dir, "documents"), path, default_tokenizer())
    return with_checksum(read_tokens(spark, path))
