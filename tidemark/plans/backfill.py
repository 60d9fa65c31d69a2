"""Backfill jobs: recorded pages of lookback queries into unique reports and an audit.

A backfill run asks a layer for its live reports and then, for each of eight
candidate time fields, for the reports created in the 30 days before the run.
Every recorded page is read (not only the first). Rows returned under two
probes (the layer matches field names ignoring case) are collapsed by
keeping the first row per object id, or per composite key without one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.aliases import BACKFILL_PROFILE, TIME_PROBE_FIELDS
from tidemark.functions.geo import point_columns
from tidemark.functions.values import as_double, is_number, number_text, value_text
from tidemark.operators.reports import with_resolved
from tidemark.sources.responses import decode_responses, failure_kind
from tidemark.sources.tables import read_backfill_pages, read_layer_metadata

QUERY_KEY = ["feed_id", "run_ts", "query_type", "field_tested"]
RUN_KEY = ["feed_id", "run_ts"]
LIVE = "current_live_layer"
LOOKBACK = "time_filtered_lookback"
LOOKBACK_DAYS = 30

METADATA_SCHEMA = ("struct<name: string, type: string, geometryType: string, "
                   "objectIdField: string, maxRecordCount: int, "
                   "timeInfo: struct<startTimeField: string, endTimeField: string>, "
                   "fields: array<struct<name: string, type: string, alias: string, "
                   "nullable: boolean, editable: boolean>>>")


def decode_pages(pages: DataFrame) -> DataFrame:
    """Pages with failed flag, decoded features, feature count and truncation flag."""
    return decode_responses(pages).select(
        *[c for c in pages.columns if c != "body"], (~F.col("is_poll")).alias("failed"),
        "features", "feature_count", "exceeded")


def with_failed_pages(decoded: DataFrame) -> DataFrame:
    """Add failed_pages: failed pages of the same query (null field names equal)."""
    w = Window.partitionBy(*QUERY_KEY)
    return decoded.withColumn("failed_pages", F.count_if("failed").over(w).cast("int"))


def scanned_features(pages: DataFrame) -> DataFrame:
    """One row per feature of every non-failed page, with the feature struct."""
    decoded = with_failed_pages(decode_pages(pages))
    return (decoded.where(~F.col("failed"))
            .select("page_id", "feed_id", "run_ts", "query_type", "field_tested",
                    "result_offset", "exceeded", "failed_pages",
                    F.posexplode("features").alias("pos", "feature"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("row_index", (F.col("result_offset") + F.col("pos")).cast("int")))


def feature_layer_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scanned_features(read_backfill_pages(spark, base_dir)).select(
        "page_id", "feed_id", "run_ts", "query_type", "field_tested", "result_offset", "pos",
        "row_index", "exceeded", "failed_pages")


def newest_layer_metadata(metadata: DataFrame) -> DataFrame:
    """Per feed, the newest readable metadata fetch, decoded as ``meta``."""
    readable = metadata.where(failure_kind(F.col("body")).isNull())
    newest = readable.groupBy("feed_id").agg(
        F.max_by(F.struct("fetch_id", "body"), F.struct("fetched_ts", "fetch_id")).alias("m"))
    return newest.select("feed_id", F.col("m.fetch_id").alias("fetch_id"),
                         F.from_json(F.col("m.body"), METADATA_SCHEMA).alias("meta"))


def layer_schema_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    meta = newest_layer_metadata(read_layer_metadata(spark, base_dir))
    rows = meta.select("feed_id", "fetch_id", "meta",
                       F.posexplode_outer("meta.fields").alias("field_pos", "field"))
    return rows.select(
        "feed_id", "fetch_id", F.col("field_pos").cast("int").alias("field_pos"),
        F.col("meta.name").alias("layer_name"), F.col("meta.type").alias("layer_type"),
        F.col("meta.geometryType").alias("geometry_type"),
        F.col("meta.objectIdField").alias("object_id_field"),
        F.col("meta.maxRecordCount").alias("max_record_count"),
        F.col("field.name").alias("field_name"), F.col("field.type").alias("field_type"),
        F.col("field.alias").alias("field_alias"), F.col("field.nullable").alias("nullable"),
        F.col("field.editable").alias("editable"))


def probe_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per backfill query: pages, failure, row count, truncation, first row's fields."""
    decoded = decode_pages(read_backfill_pages(spark, base_dir))
    first_fields = F.array_sort(F.coalesce(
        F.map_keys(F.get("features", F.lit(0)).getField("attributes")),
        F.array().cast("array<string>")))
    ok = ~F.col("failed")
    rows = decoded.select(*QUERY_KEY, "result_offset", "failed", "feature_count", "exceeded",
                          "where_clause", "page_id",
                          F.when(ok, F.when(F.size("features") > 0, first_fields)
                                 .otherwise(F.array().cast("array<string>"))).alias("fields"))
    agg = rows.groupBy(*QUERY_KEY).agg(
        F.count(F.lit(1)).alias("pages"),
        F.bool_and("failed").alias("failed"),
        F.sum(F.when(ok, F.col("feature_count"))).cast("long").alias("feature_count"),
        F.bool_or(F.when(ok, F.col("exceeded"))).alias("exceeded"),
        F.min_by(F.when(ok, F.col("fields")),
                 F.struct(F.col("failed"), F.col("result_offset"), F.col("page_id")))
        .alias("fields_returned"),
        F.first("where_clause").alias("where_clause"))
    return agg.select(*QUERY_KEY, "pages", "failed",
                      F.when(~F.col("failed"), F.col("feature_count")).alias("feature_count"),
                      F.when(~F.col("failed"), F.col("exceeded")).alias("exceeded"),
                      F.when(~F.col("failed"), F.col("fields_returned")).alias("fields_returned"),
                      "where_clause")


def probe_rank(field: Column) -> Column:
    """1-based position of a candidate time field in probe order."""
    return F.array_position(F.array(*[F.lit(n) for n in TIME_PROBE_FIELDS]), field).cast("int")


def time_probe_rows(pages: DataFrame) -> DataFrame:
    """Lookback features of every probe in probe order (live rows excluded)."""
    feats = scanned_features(pages.where(F.col("query_type") == LOOKBACK))
    return feats.withColumn("probe_rank", probe_rank(F.col("field_tested")))


def time_probe_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_probe_rows(read_backfill_pages(spark, base_dir)).select(
        "feed_id", "run_ts", "probe_rank", "field_tested", "page_id", "pos", "row_index")


def time_probe_errors(pages: DataFrame) -> DataFrame:
    """One error row per candidate field whose every page failed."""
    decoded = decode_pages(pages.where(F.col("query_type") == LOOKBACK))
    msg = F.coalesce(F.try_variant_get(F.try_parse_json(F.col("body")), "$.error.message", "string"),
                     F.lit("unreadable response"))
    withmsg = decoded.join(pages.select("page_id", msg.alias("error")), "page_id")
    return (withmsg.groupBy(*QUERY_KEY)
            .agg(F.bool_and("failed").alias("all_failed"), F.first("error").alias("error"))
            .where("all_failed")
            .select(*RUN_KEY, "field_tested", probe_rank(F.col("field_tested")).alias("probe_rank"),
                    "error"))


def time_probe_errors_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate time fields whose every page failed, one row per backfill run and field."""
    return time_probe_errors(read_backfill_pages(spark, base_dir))


def _json_key_part(v: Column) -> Column:
    return F.coalesce(F.when(is_number(v), number_text(v)).otherwise(F.to_json(v)), F.lit("null"))


def normalized_backfill_rows(feats: DataFrame) -> DataFrame:
    """Backfill report columns for scanned feature rows (backfill alias lists)."""
    resolved = with_resolved(feats, BACKFILL_PROFILE)
    pt = point_columns(F.col("_geom"))
    return resolved.withColumns({
        "object_id": value_text(F.col("object_id_v")),
        "title": value_text(F.col("title_v")),
        "address": value_text(F.col("address_v")),
        "time_create": value_text(F.col("time_create_v")),
        "lat": pt["lat"], "lon": pt["lon"]})


def normalize_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = scanned_features(read_backfill_pages(spark, base_dir))
    return normalized_backfill_rows(feats).select(
        "page_id", "pos", "feed_id", "run_ts", "object_id", "title", "address", "time_create",
        "lat", "lon")


def deduplicated(probe_rows: DataFrame) -> DataFrame:
    """Keep the first row per key within each run, in probe order then row order.

    The key is the object id text when there is one, else the JSON text of
    (title, address, time, lat, lon), where nulls match and 1, 1.0 and "1" differ.
    """
    rows = normalized_backfill_rows(probe_rows)
    composite = F.concat_ws("\u0001", _json_key_part(F.col("title_v")),
                            _json_key_part(F.col("address_v")),
                            _json_key_part(F.col("time_create_v")),
                            F.coalesce(F.col("lat").cast("string"), F.lit("null")),
                            F.coalesce(F.col("lon").cast("string"), F.lit("null")))
    keyed = rows.withColumns({
        "key_kind": F.when(F.col("object_id").isNotNull(), F.lit("object")).otherwise(F.lit("composite")),
        "dedupe_key": F.coalesce(F.col("object_id"), composite)})
    w = Window.partitionBy("feed_id", "run_ts", "key_kind", "dedupe_key").orderBy(
        "probe_rank", "row_index", "page_id", "pos")
    return keyed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def dedupe_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    kept = deduplicated(time_probe_rows(read_backfill_pages(spark, base_dir)))
    return kept.select("feed_id", "run_ts", "probe_rank", "page_id", "pos", "key_kind")


def backfill_counts(pages: DataFrame) -> DataFrame:
    """Per run: live count, lookback rows before and after deduplication, failed queries."""
    decoded = decode_pages(pages)
    runs = decoded.groupBy(*RUN_KEY).agg(
        F.sum(F.when((F.col("query_type") == LIVE) & ~F.col("failed"), F.col("feature_count"))
              .otherwise(0)).cast("long").alias("live_count"))
    failed_queries = (decoded.groupBy(*QUERY_KEY).agg(F.bool_and("failed").alias("all_failed"))
                      .groupBy(*RUN_KEY).agg(F.count_if("all_failed").alias("error_count")))
    probes = time_probe_rows(pages)
    before = probes.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("before_dedupe"))
    unique = deduplicated(probes).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("unique_count"))
    return (runs.join(before, RUN_KEY, "left").join(unique, RUN_KEY, "left")
            .join(failed_queries, RUN_KEY, "left")
            .select(*RUN_KEY, "live_count",
                    F.coalesce("before_dedupe", F.lit(0)).cast("long").alias("before_dedupe"),
                    F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
                    F.coalesce("error_count", F.lit(0)).cast("long").alias("error_count")))


def backfill_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill_counts(read_backfill_pages(spark, base_dir)).drop("error_count")


def tested_value_ms(feats: DataFrame) -> DataFrame:
    """Add the number in the attribute named field_tested (ignoring case), and value_ms, cut to whole ms.

    Both are NULL when the attribute is missing or not a number.
    """
    match = F.filter(F.map_entries("feature.attributes"),
                     lambda e: F.lower(e.getField("key")) == F.lower(F.col("field_tested")))
    value = as_double(F.get(match, F.lit(0)).getField("value"))
    return feats.withColumn("value", value).withColumn("value_ms", F.floor("value").cast("long"))


def lookback_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookback features whose tested time lies in [run - 30 days, run], whole seconds."""
    feats = tested_value_ms(scanned_features(
        read_backfill_pages(spark, base_dir).where(F.col("query_type") == LOOKBACK)))
    end_ms = F.floor(F.unix_micros("run_ts") / 1_000_000) * 1000
    start_ms = end_ms - LOOKBACK_DAYS * 86_400_000
    return (feats.where(F.col("value").between(start_ms, end_ms))
            .select("page_id", "pos", "feed_id", "run_ts", "field_tested", "value_ms"))


def ordered_page(spark: SparkSession, base_dir: str, offset: int = 0, count: int = 2000
                 ) -> DataFrame:
    """A page of each lookback query: newest first by the tested field, from an offset."""
    feats = tested_value_ms(scanned_features(
        read_backfill_pages(spark, base_dir).where(F.col("query_type") == LOOKBACK)))
    w = Window.partitionBy("feed_id", "run_ts", "field_tested").orderBy(
        F.desc_nulls_last("value"), F.asc("row_index"), F.asc("page_id"))
    ranked = feats.withColumn("page_rank", F.row_number().over(w).cast("int"))
    return (ranked.where((F.col("page_rank") > offset) & (F.col("page_rank") <= offset + count))
            .select("page_id", "pos", "feed_id", "run_ts", "field_tested", "value_ms", "page_rank"))
