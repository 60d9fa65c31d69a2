"""The backfill job: recorded backfill pages into stored results per feed run.

Tables written under an output folder. Two are per feed and replaced whole:

* ``field_catalog`` - declared fields from each feed's newest readable metadata
* ``raw_metadata`` - that metadata's body as fetched

The others are per feed run. Each attempt appends its rows and then records in
``runs`` which feed runs it covered; ``stored`` returns only the rows of the
latest attempt at each run. A rerun so replaces exactly its own runs, even in
tables where it has no rows any more, and a failed attempt changes nothing:

* ``probe_profile`` - one row per backfill query
* ``errors`` - failed queries and feeds without readable metadata
* ``unique_reports`` - deduplicated lookback reports
* ``current_snapshot`` - the live query's reports per run
* ``results`` - per run: counts, probes, errors and the unique reports
* ``summary`` - the results without reports
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import backfill as bf
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.tables import read_backfill_pages, read_layer_metadata, read_feeds

REPORT_COLUMNS = ["page_id", "pos", "object_id", "title", "address", "time_create", "lat", "lon"]


FEED_TABLES = ("field_catalog", "raw_metadata")


def stored(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A stored per-run table, with the rows of the latest attempt at each feed run."""
    latest = (spark.read.parquet(f"{out_dir}/runs").groupBy("feed_id", "run_ts")
              .agg(F.max_by("attempt", "recorded_at").alias("attempt")))
    return spark.read.parquet(f"{out_dir}/{name}").join(latest, ["feed_id", "run_ts", "attempt"]).drop("attempt")


def backfill_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    pages = read_backfill_pages(spark, base_dir)
    metadata = read_layer_metadata(spark, base_dir)
    feeds = read_feeds(spark, base_dir)
    profile = bf.probe_profile(spark, base_dir)
    counts = bf.backfill_counts(pages)
    probe_rows = bf.time_probe_rows(pages)
    unique = (bf.deduplicated(probe_rows)
              .select("feed_id", "run_ts", "probe_rank", "field_tested", "key_kind", *REPORT_COLUMNS))
    live = bf.normalized_backfill_rows(bf.scanned_features(
        pages.where(F.col("query_type") == bf.LIVE)))
    current = (live.groupBy("feed_id", "run_ts").agg(
        F.count(F.lit(1)).alias("feature_count"),
        F.array_sort(F.collect_list(F.struct(*REPORT_COLUMNS))).alias("reports"))
        .join(feeds.select("feed_id", "service_url", "layer_id"), "feed_id", "left"))
    newest_meta = bf.newest_layer_metadata(metadata)
    raw_meta = (metadata.join(newest_meta.select("feed_id", "fetch_id"), ["feed_id", "fetch_id"])
                .select("feed_id", "fetch_id", "fetched_ts", "body"))
    failed_queries = profile.where("failed").select(
        "feed_id", "run_ts", "query_type", "field_tested", F.lit("query failed").alias("error"))
    no_meta = (pages.select("feed_id", "run_ts").distinct()
               .join(newest_meta, "feed_id", "left_anti")
               .select("feed_id", "run_ts",
                       F.lit("layer_metadata").alias("query_type"),
                       F.lit(None).cast("string").alias("field_tested"),
                       F.lit("no readable layer metadata").alias("error")))
    errors = failed_queries.unionByName(no_meta)
    probes = profile.groupBy("feed_id", "run_ts").agg(F.collect_list(F.struct(
        "query_type", "field_tested", "where_clause", "feature_count", "exceeded",
        "fields_returned")).alias("summary"))
    run_errors = failed_queries.groupBy("feed_id", "run_ts").agg(
        F.collect_list(F.struct("field_tested", "error")).alias("errors"))
    run_reports = unique.groupBy("feed_id", "run_ts").agg(
        F.array_sort(F.collect_list(F.struct("probe_rank", *REPORT_COLUMNS))).alias("reports"))
    results = (counts.join(probes, ["feed_id", "run_ts"], "left")
               .join(run_errors, ["feed_id", "run_ts"], "left")
               .join(run_reports, ["feed_id", "run_ts"], "left")
               .withColumn("lookback_days", F.lit(bf.LOOKBACK_DAYS))
               .withColumn("end_time", F.col("run_ts"))
               .withColumn("start_time", F.col("run_ts") - F.expr(f"INTERVAL {bf.LOOKBACK_DAYS} DAYS")))
    return {
        "field_catalog": bf.layer_schema_catalog(spark, base_dir),
        "raw_metadata": raw_meta,
        "probe_profile": profile,
        "errors": errors,
        "unique_reports": unique,
        "current_snapshot": current,
        "results": results,
        "summary": results.drop("reports"),
    }


def run_backfill(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every backfill table under ``out_dir``; return the summary read back."""
    attempt = F.lit(uuid.uuid4().hex).alias("attempt")
    for name, df in backfill_tables(spark, base_dir).items():
        if name in FEED_TABLES:
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("feed_id").parquet(f"{out_dir}/{name}"))
        else:
            df.select("*", attempt).write.mode("append").parquet(f"{out_dir}/{name}")
    runs = read_backfill_pages(spark, base_dir).select("feed_id", "run_ts").distinct()
    runs.select("*", attempt, F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(f"{out_dir}/runs")
    return stored(spark, out_dir, "summary").select(
        "feed_id", "run_ts", "live_count", "before_dedupe", "unique_count", "error_count")


def backfill_run(spark: SparkSession, base_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return run_backfill(spark, base_dir, scratch_path(spark, "backfill"))


def backfill_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the backfill job twice into one folder; the second run replaces the first."""
    checkpoint_root(spark)
    out_dir = scratch_path(spark, "backfill")
    run_backfill(spark, base_dir, out_dir)
    return run_backfill(spark, base_dir, out_dir)
