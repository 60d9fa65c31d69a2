"""Daily event catalog: per feed, local day and event, when it was seen and how often.

An event is one event key on one local day of its feed. Its lifecycle is the
first and last poll that showed it, the number of observation rows (two rows
of one event in one poll count twice), the payload of its latest observation
and whether it was still in the feed-day's last poll. Empty polls are polls:
they clear every event. Failed responses are not polls and clear nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.polls import FEED_DAY, poll_order_key, poll_rows, report_rows

EVENT_KEY = FEED_DAY + ["event_id"]

PAYLOAD_FIELDS = ["title", "title_v", "address", "lat", "lon", "incident", "object_id", "time_create",
                  "time_create_utc", "time_create_v", "time_create_utc_v", "type_v"]


def day_last_polls(reports: DataFrame) -> DataFrame:
    """Per feed-day, the (run_ts, response_id) of its last poll and its poll count."""
    return poll_rows(reports).groupBy(*FEED_DAY).agg(
        F.max(poll_order_key()).alias("day_last"),
        F.count(F.lit(1)).alias("polls"))


def lifecycle_aggregate(reports: DataFrame) -> DataFrame:
    """Aggregate report rows into per-event lifecycle rows (without active)."""
    return _aggregated(report_rows(reports))


def _aggregated(rows: DataFrame) -> DataFrame:
    order = F.struct("run_ts", "response_id", "pos")
    payload = F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])
    return rows.groupBy(*EVENT_KEY).agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.max(poll_order_key()).alias("last_key"),
        F.max_by(payload, order).alias("latest"))


def with_active(events: DataFrame, last_polls: DataFrame) -> DataFrame:
    """An event is active when its latest poll is its feed-day's last poll."""
    return (events.join(last_polls, FEED_DAY, "inner")
            .withColumn("active", F.col("last_key") == F.col("day_last")))


def event_lifecycle_full(reports: DataFrame) -> DataFrame:
    """Lifecycle rows with the whole latest payload, active flag and the day's last poll.

    A feed-day's empty polls are grouped like one more event without an id, so the day's
    last poll comes from the same grouping and the reports are read once.
    """
    seen = _aggregated(reports).withColumn("day_last", F.max("last_key").over(Window.partitionBy(*FEED_DAY)))
    return seen.where(F.col("event_id").isNotNull()).withColumn("active", F.col("last_key") == F.col("day_last"))


def event_lifecycle(reports: DataFrame) -> DataFrame:
    """The daily event catalog, one row per feed, local day and event."""
    return event_lifecycle_full(reports).select(
        *EVENT_KEY, "first_seen", "last_seen", "observations",
        F.col("latest.title").alias("title"), F.col("latest.address").alias("address"),
        F.col("latest.lat").alias("lat"), F.col("latest.lon").alias("lon"), "active")


def event_active_flag(reports: DataFrame) -> DataFrame:
    full = event_lifecycle_full(reports)
    return full.select(*EVENT_KEY, "last_seen",
                       F.col("day_last.run_ts").alias("day_last_poll"), "active")


def catalog_change_detect(reports: DataFrame) -> DataFrame:
    """Per poll: does it change its feed-day's catalog apart from the run stamp?

    True for the first poll of a feed-day, for a poll with reports, and for
    the poll after one with reports (its events are now cleared).
    """
    w = Window.partitionBy(*FEED_DAY).orderBy("run_ts", "response_id")
    prev = F.lag("feature_count").over(w)
    changed = ((F.row_number().over(w) == 1) | (F.col("feature_count") > 0)
               | F.coalesce(prev > 0, F.lit(False)))
    return poll_rows(reports).select("response_id", "feed_id", "run_ts", "local_date",
                        changed.alias("catalog_changed"))


def catalog_daily_summary(reports: DataFrame) -> DataFrame:
    """Per feed-day: event and active counts, poll count and the catalog stamp.

    The stamp is the last poll that changed the catalog: the poll after the last one with
    reports (it clears them), else that one itself, else the day's first poll. Every poll
    has one row at position 0 or, if empty, without a position, which counts it.
    """
    events = reports.groupBy(*EVENT_KEY).agg(
        F.max(poll_order_key()).alias("last_key"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("polls"),
        F.collect_list(F.when(F.col("pos").isNull(), poll_order_key())).alias("empty_polls"))
    is_event = F.col("event_id").isNotNull()
    day_last = F.max("last_key").over(Window.partitionBy(*FEED_DAY))
    days = events.withColumn("active", is_event & (F.col("last_key") == day_last)).groupBy(*FEED_DAY).agg(
        F.count("event_id").alias("event_count"), F.count_if("active").alias("active_count"),
        F.sum("polls").alias("polls"), F.max(F.when(is_event, F.col("last_key"))).alias("last_shown"),
        F.first(F.when(~is_event, F.col("empty_polls")), ignorenulls=True).alias("empty_polls"))
    clearing = F.array_min(F.filter("empty_polls", lambda p: F.col("last_shown").isNull() | (p > F.col("last_shown"))))
    return days.select(*FEED_DAY, "event_count", "active_count", "polls",
                       F.coalesce(clearing, F.col("last_shown"))["run_ts"].alias("last_archive_run"))


def recency_sort_key(utc_v, local_v):
    """Newest-first key: raw UTC creation time if truthy, else raw creation time, else 0.

    Numbers are cut to integers; text counts as 0.
    """
    from tidemark.functions.values import is_number, is_truthy

    def num(v):
        return F.when(is_number(v), F.try_variant_get(v, "$", "double").cast("long"))

    chosen = (F.when(is_truthy(utc_v), num(utc_v))
              .when(is_truthy(local_v), num(local_v)))
    return F.coalesce(F.when(is_truthy(utc_v) | is_truthy(local_v), F.coalesce(chosen, F.lit(0))),
                      F.lit(0)).cast("long")


def catalog_recency_rank(events_full: DataFrame) -> DataFrame:
    """Rank each feed-day's events newest first; ties by first_seen, then event_id."""
    keyed = events_full.withColumn(
        "sort_key", recency_sort_key(F.col("latest.time_create_utc_v"),
                                     F.col("latest.time_create_v")))
    w = Window.partitionBy(*FEED_DAY).orderBy(F.desc("sort_key"), F.asc("first_seen"),
                                              F.asc("event_id"))
    return keyed.withColumn("recency_rank", F.row_number().over(w).cast("int"))


def multi_day_event_span(events: DataFrame) -> DataFrame:
    """Per feed and event across local days: span, day count, totals, active now."""
    return events.groupBy("feed_id", "event_id").agg(
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("observations").cast("long").alias("observations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max_by("active", "local_date").alias("active_now"))


# Incremental maintenance ---------------------------------------------------

def catalog_state(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored catalog state built from scratch: (events, days).

    events carry the lifecycle aggregates and the latest payload; days carry
    each feed-day's last poll key, which doubles as the merge watermark.
    """
    return lifecycle_aggregate(reports), day_last_polls(reports)


def merge_catalog(events: DataFrame, days: DataFrame, new_reports: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """Merge new polls into a stored catalog state.

    Polls at or before a feed-day's stored last poll were merged already and
    are skipped, so replaying a batch adds nothing. Counts add, first_seen is
    kept, last_seen and the payload come from the newest observation.
    """
    watermark = days.select(*FEED_DAY, F.col("day_last").alias("_merged"))
    fresh = (new_reports.join(watermark, FEED_DAY, "left")
             .where(F.col("_merged").isNull() | (poll_order_key() > F.col("_merged")))
             .drop("_merged"))
    inc_events, inc_days = catalog_state(fresh)
    a, b = events.alias("a"), inc_events.alias("b")
    merged_events = a.join(b, EVENT_KEY, "full_outer").select(
        *EVENT_KEY,
        F.least("a.first_seen", "b.first_seen").alias("first_seen"),
        F.greatest("a.last_seen", "b.last_seen").alias("last_seen"),
        (F.coalesce("a.observations", F.lit(0)) + F.coalesce("b.observations", F.lit(0)))
        .alias("observations"),
        F.greatest("a.last_key", "b.last_key").alias("last_key"),
        F.when(F.col("a.last_key").isNull() | (F.col("b.last_key") > F.col("a.last_key")),
               F.col("b.latest")).otherwise(F.col("a.latest")).alias("latest"))
    da, db = days.alias("a"), inc_days.alias("b")
    merged_days = da.join(db, FEED_DAY, "full_outer").select(
        *FEED_DAY,
        F.greatest("a.day_last", "b.day_last").alias("day_last"),
        (F.coalesce("a.polls", F.lit(0)) + F.coalesce("b.polls", F.lit(0))).alias("polls"))
    return merged_events, merged_days


def catalog_rows(events: DataFrame, days: DataFrame) -> DataFrame:
    """Catalog rows of a stored state, with the active flag recomputed."""
    return with_active(events, days).select(
        *EVENT_KEY, "first_seen", "last_seen", "observations", "active")
