"""Live and archived views: the data behind the map and the report lists.

The live view shows, per enabled feed, the reports of its newest response;
a feed whose newest response failed shows nothing and is counted as failed.
The archive view shows one local date's catalog events per feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.aliases import EXTRA_SKIP_KEYS, LIVE_PROFILE
from tidemark.functions.geo import point_columns
from tidemark.functions.text import clean_text
from tidemark.functions.times import mixed_time_ms, repair_wall_clock
from tidemark.functions.values import (is_number, is_string, is_truthy, plain_double_text, value_text,
                                       vtype)
from tidemark.operators import catalog
from tidemark.operators.ranks import with_global_rank
from tidemark.operators.reports import with_resolved
from tidemark.plans import inputs
from tidemark.plans.archive import display_time
from tidemark.session import checkpoint_root
from tidemark.sources.responses import decode_responses, with_zone

TIME_UNAVAILABLE = "Time unavailable"
ACTIVE_TEXT = "Active at last capture"
CLEARED_TEXT = "Cleared"
DEFAULT_TITLE = "Flood report"


def js_number_text(d: Column) -> Column:
    """Shortest text of a double as a browser prints it: 30 not 30.0."""
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
    return F.when(whole, d.cast("long").cast("string")).otherwise(plain_double_text(d))


def enabled_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.feeds(spark, base_dir).where(F.col("enabled"))


def enabled_feed_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses of enabled feeds (failures included), one row per response_id."""
    rows = inputs.responses(spark, base_dir).select("response_id", "feed_id", "run_ts")
    return (rows.join(enabled_feeds(spark, base_dir).select("feed_id"), "feed_id", "left_semi")
            .dropDuplicates(["response_id"]).select("response_id", "feed_id", "run_ts"))


def newest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled feed, its response with the greatest (run_ts, response_id), decoded.

    Only these responses' bodies are decoded: the newest keys are found on
    narrow columns (one row per feed after partial aggregation) and joined back.
    """
    responses = inputs.responses(spark, base_dir)
    feeds = enabled_feeds(spark, base_dir)
    newest = (responses.select("feed_id", "response_id", "run_ts")
              .join(feeds.select("feed_id"), "feed_id", "left_semi")
              .groupBy("feed_id")
              .agg(F.max(F.struct("run_ts", "response_id")).getField("response_id")
                   .alias("response_id")))
    rows = (responses.join(newest, ["feed_id", "response_id"], "left_semi")
            .dropDuplicates(["response_id"]))
    return decode_newest(rows, feeds)


def decode_newest(rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """Decode each enabled feed's newest response and attach its zone and label."""
    return with_zone(decode_responses(rows), feeds).join(
        feeds.select("feed_id", "label"), "feed_id")


def live_reports(newest: DataFrame, located_only: bool = True) -> DataFrame:
    """View reports of the newest polls: cleaned text, repaired time, display id."""
    feats = (newest.where("is_poll")
             .select("feed_id", "response_id", "zone", "label",
                     F.posexplode("features").alias("pos", "feature"))
             .withColumn("pos", F.col("pos").cast("int")))
    resolved = with_resolved(feats, LIVE_PROFILE)
    pt = point_columns(F.col("_geom"))
    rows = resolved.withColumns({"lat": pt["lat"], "lon": pt["lon"]})
    if located_only:
        rows = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    coordinate_id = F.concat_ws("-", F.col("feed_id").cast("string"), js_number_text(F.col("lat")),
                                js_number_text(F.col("lon")))
    return rows.select(
        "feed_id", "response_id", "pos", "label", "zone", "_attrs",
        F.when(is_truthy(F.col("object_id_v")), value_text(F.col("object_id_v")))
        .otherwise(coordinate_id).alias("id"),
        clean_text(F.when(is_truthy(F.col("title_v")), value_text(F.col("title_v")))
                   .otherwise(F.col("label"))).alias("title"),
        clean_text(value_text(F.col("address_v"))).alias("address"),
        repair_wall_clock(mixed_time_ms(F.col("time_create_v")), F.col("zone")).alias("time_ms"),
        "lat", "lon")


def normalize_live(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_reports(newest_responses(spark, base_dir)).select(
        "feed_id", "pos", "id", "title", "address", "time_ms", "lat", "lon")


def extra_note(attrs: Column) -> Column:
    """'key: value' of the first non-empty text or number attribute outside the skip list."""
    skip = F.array(*[F.lit(k) for k in EXTRA_SKIP_KEYS])

    def eligible(e: Column) -> Column:
        v = e.getField("value")
        return (~F.array_contains(skip, e.getField("key"))
                & ((is_string(v) & (F.variant_get(v, "$", "string") != "")) | is_number(v)))

    first = F.get(F.filter(F.map_entries(attrs), eligible), F.lit(0))
    v = first.getField("value")
    text = F.when(is_string(v), F.variant_get(v, "$", "string")).when(
        vtype(v).isin("DOUBLE", "FLOAT"), js_number_text(F.variant_get(v, "$", "double"))
    ).otherwise(v.cast("string"))
    return F.coalesce(F.concat(first.getField("key"), F.lit(": "), text), F.lit(""))


def extra_attribute_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_reports(newest_responses(spark, base_dir)).select(
        "feed_id", "pos", extra_note(F.col("_attrs")).alias("extra"))


def with_live_rank(rows: DataFrame) -> DataFrame:
    """Rank all live reports newest first; ties by feed, then server position.

    The reports are stored first, so each is decoded once and its time is a plain value after.
    """
    checkpoint_root(rows.sparkSession)
    order = [F.desc(F.coalesce("time_ms", F.lit(0))), F.asc("feed_id"), F.asc("pos")]
    return with_global_rank(rows.checkpoint(), order, "rank")


def live_recency_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = live_reports(newest_responses(spark, base_dir))
    return with_live_rank(rows).select("feed_id", "pos", "time_ms", "rank")


def live_view_rows(newest: DataFrame) -> DataFrame:
    rows = with_live_rank(live_reports(newest))
    return rows.select(
        "feed_id", "pos", "id", "title", "address", "time_ms", "lat", "lon", "rank",
        extra_note(F.col("_attrs")).alias("extra"),
        F.when(F.col("address") != "", F.col("address")).otherwise(F.col("label"))
        .alias("place_text"))


def live_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_view_rows(newest_responses(spark, base_dir))


def live_counts_of(newest: DataFrame) -> DataFrame:
    located = live_reports(newest, located_only=True).groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("located"))
    return (newest.join(located, "feed_id", "left").select(
        "feed_id", (~F.col("is_poll")).alias("failed"),
        F.when(F.col("is_poll"), F.col("feature_count")).cast("long").alias("layer_count"),
        F.when(F.col("is_poll"), F.coalesce("located", F.lit(0))).cast("long")
        .alias("located_count")))


def live_feed_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return live_counts_of(newest_responses(spark, base_dir))


def live_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: located reports shown and number of failed feeds."""
    return live_feed_counts(spark, base_dir).agg(
        F.coalesce(F.sum("located_count"), F.lit(0)).cast("long").alias("located_total"),
        F.count_if("failed").alias("failed_feeds"))


def live_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box of all shown live points (no row when nothing is shown)."""
    rows = live_reports(newest_responses(spark, base_dir))
    return rows.agg(F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                    F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
                    F.count(F.lit(1)).alias("points")).where(F.col("points") > 0)


def feed_union(spark: SparkSession, base_dir: str) -> DataFrame:
    newest = newest_responses(spark, base_dir)
    return (newest.where("is_poll")
            .select("feed_id", "response_id", F.posexplode("features").alias("pos", "f"))
            .select("feed_id", "response_id", F.col("pos").cast("int").alias("pos")))


def failed_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enabled feeds whose newest response failed, with the failure kind."""
    return (newest_responses(spark, base_dir).where(~F.col("is_poll"))
            .select("feed_id", "response_id", "run_ts", "error_kind", "error_message"))


def report_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each live id, the first live report (smallest rank) carrying it."""
    rows = live_view(spark, base_dir)
    return (rows.groupBy("id")
            .agg(F.min_by(F.struct("feed_id", "pos", "rank"), "rank").alias("m"))
            .select("id", "m.feed_id", "m.pos", "m.rank"))


# Archive view --------------------------------------------------------------

def archived_events(events_full: DataFrame, feeds: DataFrame, keep: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Catalog events as view reports, unlocated ones dropped."""
    zones = feeds.select("feed_id", F.col("timezone"), F.col("label"))
    latest = F.col("latest")
    title_v = latest.getField("title_v")
    type_v = latest.getField("type_v")
    title = (F.when(is_truthy(title_v), value_text(title_v))
             .when(is_truthy(type_v), value_text(type_v))
             .otherwise(F.lit(DEFAULT_TITLE)))
    rows = (events_full.join(zones, "feed_id", "left")
            .withColumn("zone", F.coalesce("timezone", F.lit("America/Chicago")))
            .where(latest.getField("lat").isNotNull() & latest.getField("lon").isNotNull()))
    return rows.select(
        *catalog.EVENT_KEY, *keep, "label", "zone", "first_seen",
        clean_text(title).alias("title"),
        clean_text(latest.getField("address")).alias("address"),
        repair_wall_clock(mixed_time_ms(latest.getField("time_create_v")), F.col("zone"))
        .alias("time_ms"),
        latest.getField("time_create").alias("time_create"),
        F.coalesce("active", F.lit(False)).alias("active"),
        F.when(F.coalesce("observations", F.lit(0)) == 0, F.lit(1))
        .otherwise(F.col("observations")).cast("long").alias("observations"),
        latest.getField("lat").alias("lat"), latest.getField("lon").alias("lon"),
        latest.getField("time_create_utc_v").alias("time_create_utc_v"),
        latest.getField("time_create_v").alias("time_create_v"))


def _archived(spark: SparkSession, base_dir: str) -> DataFrame:
    full = catalog.event_lifecycle_full(inputs.clustered_reports(spark, base_dir))
    return archived_events(full, inputs.feeds(spark, base_dir))


def normalize_archived_event(spark: SparkSession, base_dir: str) -> DataFrame:
    return _archived(spark, base_dir).select(
        *catalog.EVENT_KEY, "title", "address", "time_ms", "active", "observations")


def with_listing(rows: DataFrame) -> DataFrame:
    time_text = display_time(F.col("time_ms"), F.col("zone"), F.col("time_create"))
    return rows.withColumns({
        "place_text": F.coalesce(F.when(F.col("address") != "", F.col("address")),
                                 F.col("label"), F.lit("")),
        "time_text": F.when(time_text == "", F.lit(TIME_UNAVAILABLE)).otherwise(time_text),
        "status_text": F.when(F.col("active"), F.lit(ACTIVE_TEXT)).otherwise(F.lit(CLEARED_TEXT)),
    })


def report_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_listing(_archived(spark, base_dir)).select(
        *catalog.EVENT_KEY, "place_text", "time_text", "status_text")


def archive_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every polled date's located events per feed, with recency rank and listing text."""
    polls = inputs.clustered_reports(spark, base_dir)
    ranked = catalog.catalog_recency_rank(catalog.event_lifecycle_full(polls))
    rows = with_listing(archived_events(ranked, inputs.feeds(spark, base_dir),
                                        keep=("recency_rank",)))
    return rows.select(*catalog.EVENT_KEY, "recency_rank", "title", "address", "time_ms",
                       "active", "observations", "place_text", "status_text")


def archive_view_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    events = catalog.event_lifecycle(inputs.clustered_reports(spark, base_dir))
    located = events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy("feed_id", "local_date").agg(
        F.count(F.lit(1)).alias("unique_events"), F.count_if("active").alias("active_events"))


def report_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    events = catalog.event_lifecycle(inputs.clustered_reports(spark, base_dir))
    located = events.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy("feed_id", "local_date").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.count(F.lit(1)).alias("points"))
