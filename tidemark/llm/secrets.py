"""Find secrets in every version of every text, scanning each distinct content once.

Texts are addressed by their SHA-256. A ledger records which contents a version of the
rules has already been applied to, and what it found; only unseen pairs of content and
rules are scanned. Findings then go back to every path that has or had the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read, stored
from tidemark.session import scratch_path

RULES = "1"
#: Kind, pattern and the least length of the given group; a shorter match is dropped whole.
KINDS = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)

LEDGER = "blob string, findings array<struct<kind:string,start:long,end:long>>, rules string"


def find(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of every secret, by start, then kind as listed."""
    found = [(m.start(), place, kind, m.end()) for place, (kind, pattern, group, least) in enumerate(KINDS)
             for m in pattern.finditer(text or "") if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def scan_texts(texts: DataFrame) -> DataFrame:
    """blob, rules and findings for each row of (blob, text)."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), f, strict=True)) for f in find(t)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], ["blob", "findings"])

    return texts.select("blob", "text").mapInArrow(
        scan, "blob string, findings array<struct<kind:string,start:long,end:long>>").withColumn("rules", F.lit(RULES))


def findings_by_path(history: DataFrame, ledger: str) -> DataFrame:
    """Every row of (path, text) with its blob and its findings, after scanning what the ledger lacks.

    `ledger` is a folder that grows by one set of rows for each call with new contents. A
    null text counts as empty, a null path is a path like others. Repeated rows are all returned. A scan repeated after a
    failure may record a content twice; the ledger is read as a set.
    """
    spark = history.sparkSession
    texts = history.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.sha2("text", 256))
    versions = stored(texts.select("path", "blob"), "versions")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == RULES)
    first = versions.groupBy(F.col("blob").alias("new")).agg(F.min("path").alias("at"))
    first = first.join(seen.select("blob"), F.col("new") == F.col("blob"), "left_anti")
    unseen = texts.join(first.hint("shuffle_hash"), (F.col("blob") == F.col("new")) & F.col("path").eqNullSafe(F.col("at")), "left_semi")
    scan_texts(unseen).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rules") == RULES).groupBy("blob").agg(F.first("findings").alias("findings"))
    # Both sides are stored, so Spark can split the join where one content has very many paths.
    return versions.join(stored(known, "findings"), "blob")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: how many of each kind, and where."""
    history = read(spark, base_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = findings_by_path(history, scratch_path(spark, "secret-ledger"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
    kinds = F.transform("findings", lambda f: f.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"), "blob")
