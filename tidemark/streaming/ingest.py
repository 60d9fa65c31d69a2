"""Streaming ingest: landed responses into poll, error and observation tables.

Each micro-batch is decoded once and split. Responses that are stored already are left
out before that, and observations that a stopped batch left behind are not written again,
so a repeated response landing in a later batch, a replayed batch or a restart after a
partial write adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.reports import archive_reports
from tidemark.sources.responses import decode_responses
from tidemark.streaming.common import append_new, read_landed_stream, read_or_none, run_available

POLL_COLUMNS = ["response_id", "feed_id", "run_ts", "landed_ts", "feature_count", "exceeded", "body"]
ERROR_COLUMNS = ["response_id", "feed_id", "run_ts", "landed_ts", "error_kind", "error_code",
                 "error_message"]
OBSERVATION_COLUMNS = ["response_id", "pos", "feed_id", "run_ts", "event_id", "incident",
                       "object_id", "title", "address", "time_create", "time_create_utc",
                       "lat", "lon", "attributes_json"]


def new_responses(spark: SparkSession, batch: DataFrame, out_dir: str) -> DataFrame:
    """The batch's distinct responses that are neither among the stored polls nor the errors."""
    for name in ("polls", "errors"):
        stored = read_or_none(spark, f"{out_dir}/{name}")
        if stored is not None:
            batch = batch.join(stored.select("response_id"), "response_id", "left_anti")
    return batch.dropDuplicates(["response_id"])


def ingest_batch(spark: SparkSession, batch: DataFrame, out_dir: str) -> None:
    """Take in a batch. Observations are written first, so a stored poll or error has all of its own."""
    new = new_responses(spark, batch, out_dir).withColumn("text", F.col("body"))
    decoded = decode_responses(new).withColumnRenamed("text", "body").persist()  # feeds three writes
    polls = decoded.where("is_poll")
    feats = polls.select("response_id", "feed_id", "run_ts",
                         F.posexplode("features").alias("pos", "feature"))
    observations = archive_reports(feats, ["response_id", "feed_id", "run_ts"], with_attributes=True)
    append_new(spark, observations.select(*OBSERVATION_COLUMNS), decoded.select("response_id"), out_dir + "/observations",
               ["response_id", "pos"])
    polls.select(*POLL_COLUMNS).write.mode("append").parquet(out_dir + "/polls")
    decoded.where(~F.col("is_poll")).select(*ERROR_COLUMNS).write.mode("append").parquet(out_dir + "/errors")
    decoded.unpersist()


def start_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                 files_per_batch: int | None = None) -> None:
    """Ingest everything landed in ``source_dir`` so far, batch by batch."""
    run_available(read_landed_stream(spark, source_dir, files_per_batch),
                  lambda df, _id: ingest_batch(spark, df, out_dir), checkpoint_dir)


def ingested_responses(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per ingested response: poll or failure, with the poll's feature count."""
    polls = read_or_none(spark, out_dir + "/polls")
    errors = read_or_none(spark, out_dir + "/errors")
    parts = []
    if polls is not None:
        parts.append(polls.select("response_id", "feed_id", "run_ts", F.lit(True).alias("is_poll"),
                                  F.col("feature_count").cast("int").alias("feature_count")))
    if errors is not None:
        parts.append(errors.select("response_id", "feed_id", "run_ts", F.lit(False).alias("is_poll"),
                                   F.lit(None).cast("int").alias("feature_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
