"""Streaming daily catalog: each micro-batch of polls merged into the stored catalog.

A batch reads and writes only the feed-days that its polls touch. It stores their whole state
under its own batch number, events first and ``days`` last, and a feed-day's state is that of the
last batch in ``days``. A batch reads only what earlier ones wrote, so one that runs again after
a restart gives the same rows in the same place. Within the merge, each feed-day's last merged
poll acts as a watermark: polls at or before it are skipped (a replay adds
nothing) and recorded as late. After the stream, late feed-days are rebuilt
from every landed poll, so the catalog equals the batch catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog
from tidemark.operators.polls import FEED_DAY, dated_responses, feed_day_reports, poll_order_key
from tidemark.session import checkpoint_root
from tidemark.streaming.common import read_landed_stream, read_or_none, run_available


def latest_state(spark: SparkSession, out_dir: str, before: int | None = None, touched: DataFrame | None = None):
    """(events, days) as the last batch left each feed-day, or None before any batch.

    Optionally only batches before a given one count, and only some feed-days are read.
    """
    days, events = read_or_none(spark, out_dir + "/days"), read_or_none(spark, out_dir + "/events")
    if days is None:
        return None
    if before is not None:
        days = days.where(F.col("batch") < before)
    if touched is not None:
        days = days.join(touched, FEED_DAY, "left_semi")
    last = days.groupBy(*FEED_DAY).agg(F.max("batch").alias("batch"))
    key = [*FEED_DAY, "batch"]
    return events.join(last, key, "left_semi").drop("batch"), days.join(last, key, "left_semi").drop("batch")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, feeds: DataFrame,
                out_dir: str) -> None:
    polls = feed_day_reports(batch, feeds).checkpoint()
    previous = latest_state(spark, out_dir, batch_id, polls.select(*FEED_DAY).distinct())
    if previous is None:
        events, days = catalog.catalog_state(polls)
    else:
        events, days = catalog.merge_catalog(*previous, polls)
        merged = previous[1].select(*FEED_DAY, F.col("day_last").alias("_merged"))
        late = (polls.join(merged, FEED_DAY)
                .where(poll_order_key() <= F.col("_merged"))
                .select(*FEED_DAY, "response_id", "run_ts"))
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
    events.write.mode("overwrite").parquet(f"{out_dir}/events/batch={batch_id}")
    days.write.mode("overwrite").parquet(f"{out_dir}/days/batch={batch_id}")


def start_catalog(spark: SparkSession, source_dir: str, feeds: DataFrame, out_dir: str,
                  checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    checkpoint_root(spark)
    run_available(read_landed_stream(spark, source_dir, files_per_batch),
                  lambda df, batch_id: merge_batch(spark, df, batch_id, feeds, out_dir),
                  checkpoint_dir)


def final_catalog(spark: SparkSession, out_dir: str, landed: DataFrame, feeds: DataFrame
                  ) -> DataFrame:
    """The stored catalog with feed-days that saw late polls rebuilt from all landed polls."""
    state = latest_state(spark, out_dir)
    if state is None:
        return catalog.catalog_rows(*catalog.catalog_state(feed_day_reports(landed.limit(0), feeds)))
    events, days = state
    late = read_or_none(spark, out_dir + "/late")
    rows = catalog.catalog_rows(events, days)
    if late is None:
        return rows
    late_days = late.select(*FEED_DAY).distinct()
    responses = dated_responses(landed, feeds).join(late_days, FEED_DAY, "left_semi").select(*landed.columns)
    polls = feed_day_reports(responses, feeds).checkpoint()
    rebuilt = catalog.catalog_rows(*catalog.catalog_state(polls))
    return rows.join(late_days, FEED_DAY, "left_anti").unionByName(rebuilt)
