"""Explicit schemas and readers for the landed input tables.

Inputs are read with fixed schemas, never inferred: incident numbers and zip
codes must stay text, and a schema change upstream must fail loudly rather
than silently retype a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed_key", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("service_url", T.StringType()),
    T.StructField("layer_id", T.IntegerType()),
    T.StructField("poll_seconds", T.IntegerType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("landed_ts", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LAYER_METADATA_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("fetched_ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

BACKFILL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("field_tested", T.StringType()),
    T.StructField("where_clause", T.StringType()),
    T.StructField("result_offset", T.IntegerType()),
    T.StructField("result_record_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "feeds": FEEDS_SCHEMA,
    "responses": RESPONSES_SCHEMA,
    "layer_metadata": LAYER_METADATA_SCHEMA,
    "backfill_pages": BACKFILL_PAGES_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feeds")


def read_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "responses")


def read_layer_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "layer_metadata")


def read_backfill_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "backfill_pages")
