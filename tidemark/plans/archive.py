"""Archive-side jobs over landed poll responses.

Row-level jobs (decoding, keys, cleaning, times) work on each landed row and
drop repeated copies on their output key, where rows are narrowest.
Feed-day jobs (lifecycles, captures, catalog stamps) run on polls clustered
once by (feed_id, local_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.aliases import ARCHIVE_PROFILE
from tidemark.functions.geo import point_columns
from tidemark.functions.text import clean_text
from tidemark.functions.times import (mixed_time_ms, offset_minutes, repair_wall_clock,
                                      display_text, utc_iso, utc_second)
from tidemark.functions.values import value_text
from tidemark.operators import catalog, snapshots
from tidemark.operators.polls import dated_responses, poll_rows
from tidemark.operators.reports import with_resolved
from tidemark.plans import inputs
from tidemark.session import checkpoint_root
from tidemark.sources import responses as resp

ROW_KEY = ["response_id", "pos"]



def response_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split landed responses into polls and failures, one row per response_id."""
    return resp.quarantine(inputs.responses(spark, base_dir))


def failed_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The error table: every failed response with its kind, code and message."""
    return response_quarantine(spark, base_dir).where(~F.col("is_poll"))


def usable_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The poll table: every response that is a poll, empty or not."""
    return response_quarantine(spark, base_dir).where(F.col("is_poll"))


def response_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return resp.flatten(inputs.responses(spark, base_dir))


def alias_resolve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical fields of every observation from the archive alias lists."""
    polls = inputs.decoded(spark, base_dir).where(F.col("is_poll"))
    feats = polls.select("response_id", F.posexplode("features").alias("pos", "feature"))
    resolved = with_resolved(feats, ARCHIVE_PROFILE)
    cols = []
    for field in ["title", "address", "time_create", "object_id", "incident", "time_create_utc"]:
        cols += [value_text(F.col(field + "_v")).alias(field), F.col(field + "_key")]
    return (resolved.select("response_id", F.col("pos").cast("int").alias("pos"), *cols)
            .dropDuplicates(ROW_KEY))


def event_key_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    return (inputs.observation_rows(spark, base_dir)
            .select("response_id", "pos", "feed_id", "event_id", "key_source")
            .dropDuplicates(ROW_KEY))


NORMALIZED_ARCHIVE_COLUMNS = ["response_id", "pos", "feed_id", "run_ts", "event_id", "incident",
                              "object_id", "title", "address", "time_create", "time_create_utc",
                              "lat", "lon"]


def normalize_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive report per observation, attributes as key-sorted JSON text."""
    return (inputs.observation_rows(spark, base_dir, with_attributes=True)
            .select(*NORMALIZED_ARCHIVE_COLUMNS, "attributes_json")
            .dropDuplicates(ROW_KEY))


def coordinates_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    polls = inputs.decoded(spark, base_dir).where(F.col("is_poll"))
    feats = polls.select("response_id", F.posexplode("features").alias("pos", "feature"))
    pt = point_columns(F.col("feature.geometry"))
    return (feats.select("response_id", F.col("pos").cast("int").alias("pos"),
                         pt["lat"].alias("lat"), pt["lon"].alias("lon"), pt["units"].alias("units"))
            .dropDuplicates(ROW_KEY))


def mercator_reproject(spark: SparkSession, base_dir: str) -> DataFrame:
    polls = inputs.decoded(spark, base_dir).where(F.col("is_poll"))
    feats = polls.select("response_id", F.posexplode("features").alias("pos", "feature"))
    pt = point_columns(F.col("feature.geometry"))
    return (feats.select("response_id", F.col("pos").cast("int").alias("pos"),
                         pt["units"].alias("units"), pt["x"].alias("x"), pt["y"].alias("y"),
                         pt["lat"].alias("lat"), pt["lon"].alias("lon"))
            .where(F.col("units") == "metres").drop("units")
            .dropDuplicates(ROW_KEY))


def local_date_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = inputs.responses(spark, base_dir).select("response_id", "feed_id", "run_ts")
    return (dated_responses(rows, inputs.feeds(spark, base_dir))
            .select("response_id", "feed_id", "run_ts", "local_date")
            .dropDuplicates(["response_id"]))


def zone_offset_annotate(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = resp.with_zone(inputs.responses(spark, base_dir).select("response_id", "feed_id", "run_ts"),
                          inputs.feeds(spark, base_dir))
    return (rows.select("response_id", "feed_id", "run_ts", "zone",
                        offset_minutes(F.col("run_ts"), F.col("zone")).alias("offset_minutes"))
            .dropDuplicates(["response_id"]))


def text_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return (inputs.observation_rows(spark, base_dir)
            .select("response_id", "pos", clean_text(F.col("title")).alias("title_clean"),
                    clean_text(F.col("address")).alias("address_clean"))
            .dropDuplicates(ROW_KEY))


def mixed_time_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return (inputs.observation_rows(spark, base_dir)
            .select("response_id", "pos", mixed_time_ms(F.col("time_create_v")).alias("raw_ms"))
            .dropDuplicates(ROW_KEY))


def _repaired(spark: SparkSession, base_dir: str) -> DataFrame:
    return (inputs.observation_rows(spark, base_dir)
            .withColumn("raw_ms", mixed_time_ms(F.col("time_create_v")))
            .withColumn("repaired_ms", repair_wall_clock(F.col("raw_ms"), F.col("zone"))))


def wall_clock_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_repaired(spark, base_dir).where(F.col("raw_ms").isNotNull())
            .select("response_id", "pos", "raw_ms", "repaired_ms")
            .dropDuplicates(ROW_KEY))


def display_time(ms, zone, raw_text):
    """Local display text of an instant, else the raw value's text, else ''."""
    shown = display_text(F.timestamp_millis(ms), zone)
    raw = F.when(F.coalesce(raw_text, F.lit("")) != "", raw_text)
    return F.coalesce(shown, raw, F.lit(""))


def time_export_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return (_repaired(spark, base_dir).select(
        "response_id", "pos",
        utc_iso(F.col("run_ts")).alias("run_iso"),
        utc_second(F.col("run_ts")).alias("run_second"),
        display_time(F.col("repaired_ms"), F.col("zone"), F.col("time_create")).alias("local_text"))
        .dropDuplicates(ROW_KEY))


def located_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return (inputs.observation_rows(spark, base_dir)
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("response_id", "pos", "feed_id", "event_id", "lat", "lon")
            .dropDuplicates(ROW_KEY))


def feed_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attach feed key, label and colour; reports of unknown feeds are dropped."""
    feeds = inputs.feeds(spark, base_dir).select("feed_id", "feed_key", "label", "color")
    polls = inputs.decoded(spark, base_dir).where(F.col("is_poll"))
    rows = polls.select("response_id", "feed_id", F.posexplode("features").alias("pos", "feature"))
    return (rows.select("response_id", F.col("pos").cast("int").alias("pos"), "feed_id")
            .dropDuplicates(ROW_KEY)
            .join(feeds, "feed_id", "inner")
            .select("response_id", "pos", "feed_id", "feed_key", "label", "color"))


# Feed-day jobs -------------------------------------------------------------

def event_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.event_lifecycle(inputs.clustered_reports(spark, base_dir))


def event_active_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.event_active_flag(inputs.clustered_reports(spark, base_dir))


def catalog_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.catalog_daily_summary(inputs.clustered_reports(spark, base_dir))


def catalog_change_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.catalog_change_detect(inputs.clustered_reports(spark, base_dir))


def catalog_recency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    full = catalog.event_lifecycle_full(inputs.clustered_reports(spark, base_dir))
    return catalog.catalog_recency_rank(full).select(
        "feed_id", "local_date", "event_id", "sort_key", "recency_rank")


def multi_day_event_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog.multi_day_event_span(event_lifecycle(spark, base_dir))


def _decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = inputs.clustered_reports(spark, base_dir, with_fingerprint=True)
    return snapshots.capture_decisions(snapshots.poll_timeline(reports))


def snapshot_change_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_change_detect(_decisions(spark, base_dir))


def day_rollover_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """First poll of each feed's local day (no fingerprints needed)."""
    from pyspark.sql import Window
    polls = poll_rows(inputs.clustered_reports(spark, base_dir))
    w = Window.partitionBy("feed_id", "local_date").orderBy("run_ts", "response_id")
    return polls.select("response_id", "feed_id", "run_ts", "local_date",
                        (F.row_number().over(w) == 1).alias("new_day"))


def snapshot_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_capture(_decisions(spark, base_dir))


def capture_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.capture_reason_counts(_decisions(spark, base_dir))


def snapshot_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = inputs.clustered_reports(spark, base_dir, with_fingerprint=True)
    return snapshots.snapshot_records(snapshots.poll_timeline(reports))


def snapshot_canonical_order(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = inputs.clustered_reports(spark, base_dir, with_fingerprint=True)
    return snapshots.canonical_order(snapshots.poll_timeline(reports))


def catalog_rebuild_from_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifecycles from captured polls only, beside those from every poll."""
    checkpoint_root(spark)
    reports = inputs.clustered_reports(spark, base_dir, with_fingerprint=True).checkpoint()
    decisions = snapshots.capture_decisions(snapshots.poll_timeline(reports))
    captured = decisions.where("captured").select("feed_id", "local_date", "response_id")
    logged = reports.join(captured, ["feed_id", "local_date", "response_id"], "left_semi")
    rebuilt = catalog.event_lifecycle(logged)
    full = catalog.event_lifecycle(reports).select(
        *catalog.EVENT_KEY, F.col("observations").alias("full_observations"),
        F.col("last_seen").alias("full_last_seen"))
    return (rebuilt.join(full, catalog.EVENT_KEY, "left")
            .select(*catalog.EVENT_KEY, "first_seen", "last_seen", "observations", "active",
                    "full_observations", "full_last_seen"))
