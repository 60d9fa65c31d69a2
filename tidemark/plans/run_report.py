"""A report on each backfill run: the layer as described, the queries that failed, and the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.aliases import TIME_PROBE_FIELDS
from tidemark.plans.backfill import LIVE, LOOKBACK_DAYS, QUERY_KEY, RUN_KEY, backfill_counts, newest_layer_metadata, probe_rank
from tidemark.session import scratch_path
from tidemark.sources.responses import decode_responses
from tidemark.sources.tables import read_backfill_pages, read_layer_metadata

NO_METADATA = "layer_metadata"
LIVE_QUERY = "current_live_layer_where_1_equals_1"


def failed_queries(pages: DataFrame) -> DataFrame:
    """Per run, the queries whose every page failed, with the first page's error: (rank, query, error) in order."""
    read = decode_responses(pages).select(*QUERY_KEY, "page_id", "is_poll", F.coalesce("error_message", "error_kind").alias("error"))
    queries = read.groupBy(*QUERY_KEY).agg(F.bool_or("is_poll").alias("answered"), F.min_by("error", "page_id").alias("error"))
    live = F.col("query_type") == LIVE
    failure = F.struct(F.when(live, 0).otherwise(F.when(probe_rank(F.col("field_tested")) > 0, probe_rank(F.col("field_tested")))
                                                 .otherwise(len(TIME_PROBE_FIELDS) + 1)).alias("rank"),
                       F.when(live, LIVE_QUERY).otherwise(F.col("field_tested")).alias("query"), "error")
    return queries.groupBy(*RUN_KEY).agg(F.array_sort(F.collect_list(F.when(~F.col("answered"), failure))).alias("failures"))


def run_report(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row for each backfill run, also where every query failed.

    `fields` keeps what the layer declares of each field, `errors` the text of each failure.
    """
    layer = newest_layer_metadata(metadata).withColumn("readable", F.lit(True))
    runs = failed_queries(pages).join(backfill_counts(pages), RUN_KEY).join(layer, "feed_id", "left")
    missing = F.when(F.col("readable").isNull(), F.array(F.struct(
        F.lit(-1).alias("rank"), F.lit(NO_METADATA).alias("query"), F.lit("no readable metadata").alias("error"))))
    failures = F.when(F.col("readable").isNull(), F.concat(missing, "failures")).otherwise(F.col("failures"))
    meta = F.col("meta")
    return runs.select(
        *RUN_KEY, (F.col("run_ts") - F.expr(f"INTERVAL {24 * LOOKBACK_DAYS} HOURS")).alias("start_ts"),
        meta["name"].alias("layer_name"), meta["type"].alias("layer_type"), meta["geometryType"].alias("geometry_type"),
        meta["objectIdField"].alias("object_id_field"), meta["timeInfo"]["startTimeField"].alias("start_time_field"),
        meta["timeInfo"]["endTimeField"].alias("end_time_field"),
        F.coalesce(meta["fields"]["name"], F.array().cast("array<string>")).alias("field_names"),
        failures["query"].alias("failed_queries"), "live_count", "before_dedupe", "unique_count",
        meta["fields"].alias("fields"), F.transform(failures, lambda f: F.struct(f["query"].alias("query"), f["error"].alias("error"))).alias("errors"))


def backfill_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the report on every run, with field details and error texts; returns the report read back without them."""
    path = scratch_path(spark, "run-report")
    run_report(read_backfill_pages(spark, base_dir), read_layer_metadata(spark, base_dir)).write.parquet(path)
    return spark.read.parquet(path).drop("fields", "errors")
