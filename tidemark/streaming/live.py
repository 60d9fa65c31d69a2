"""Streaming live view: each feed's newest answer replaces its whole report set.

The stored state is each enabled feed's newest response (by run_ts, then
response_id) among all rows read so far, body included. Each micro-batch
merges its own newest responses into that state and rewrites the view from
it; an older response changes nothing, and a newest response that failed
empties its feed's reports. State and view are versioned by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.views import decode_newest, live_view_rows
from tidemark.streaming.common import (complete_versions, mark_complete, read_landed_stream,
                                       run_available, version_path)

STATE_COLUMNS = ["feed_id", "response_id", "run_ts", "landed_ts", "http_status", "body"]


def newest_per_feed(rows: DataFrame) -> DataFrame:
    w = Window.partitionBy("feed_id").orderBy(F.desc("run_ts"), F.desc("response_id"))
    return rows.withColumn("_n", F.row_number().over(w)).where("_n = 1").drop("_n")


def _latest_complete(spark: SparkSession, out_dir: str, before: int) -> DataFrame | None:
    versions = [v for v in complete_versions(spark, out_dir) if v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(out_dir, versions[-1]) + "/newest")


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, feeds: DataFrame,
                  out_dir: str) -> None:
    enabled = feeds.where(F.col("enabled"))
    candidates = batch.join(enabled.select("feed_id"), "feed_id", "left_semi").select(*STATE_COLUMNS)
    previous = _latest_complete(spark, out_dir, batch_id)
    if previous is not None:
        candidates = candidates.unionByName(previous)
    newest = newest_per_feed(candidates.dropDuplicates(["response_id"]))
    base = version_path(out_dir, batch_id)
    newest.write.mode("overwrite").parquet(base + "/newest")
    stored = spark.read.parquet(base + "/newest")
    live_view_rows(decode_newest(stored, enabled)).write.mode("overwrite").parquet(base + "/view")
    mark_complete(spark, out_dir, batch_id)


def start_live_view(spark: SparkSession, source_dir: str, feeds: DataFrame, out_dir: str,
                    checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    run_available(read_landed_stream(spark, source_dir, files_per_batch),
                  lambda df, batch_id: refresh_batch(spark, df, batch_id, feeds, out_dir),
                  checkpoint_dir)


def current_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The view written by the newest complete batch."""
    versions = complete_versions(spark, out_dir)
    if not versions:
        raise ValueError(f"no complete live view under {out_dir}")
    return spark.read.parquet(version_path(out_dir, versions[-1]) + "/view")
