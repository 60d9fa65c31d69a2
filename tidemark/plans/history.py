"""What the archive tells over time: status by date, capture gaps, flood episodes, absences, and places that flood again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_text
from tidemark.operators import catalog, snapshots
from tidemark.operators.polls import FEED_DAY
from tidemark.operators.snapshots import HEARTBEAT_SECONDS
from tidemark.plans import inputs
from tidemark.session import checkpoint_root

NO_CATALOG = "No archived reports were captured for this date."


def archive_date_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every feed and date, what the archive view says: counts and last change, or that there is no catalog.

    Dates run from the first to the last polled date of any feed. Without any poll there are no rows.
    """
    checkpoint_root(spark)
    reports = inputs.clustered_reports(spark, base_dir).checkpoint()
    days = catalog.catalog_daily_summary(reports).select(*FEED_DAY, "last_archive_run")
    located = catalog.event_lifecycle(reports).where("lat is not null and lon is not null")
    counts = located.groupBy(*FEED_DAY).agg(F.count("*").alias("unique"), F.count_if("active").alias("still"))
    first, last = reports.agg(F.min("local_date"), F.max("local_date")).first()
    dates = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    feeds = inputs.feeds(spark, base_dir).select("feed_id").union(days.select("feed_id")).distinct()
    has_catalog = F.col("polled").isNotNull()
    rows = (feeds.select("feed_id", dates.alias("local_date"))
            .join(days.withColumn("polled", F.lit(True)), FEED_DAY, "left").join(counts, FEED_DAY, "left")
            .withColumn("unique_events", F.when(has_catalog, F.coalesce("unique", F.lit(0))))
            .withColumn("active_events", F.when(has_catalog, F.coalesce("still", F.lit(0)))))
    shown = F.format_string("%d unique; %d still active at the last capture.", "unique_events", "active_events")
    return rows.select(*FEED_DAY, has_catalog.alias("has_catalog"), "unique_events", "active_events", "last_archive_run",
                       F.when(has_catalog, shown).otherwise(NO_CATALOG).alias("status_text"))


def capture_gaps(decisions: DataFrame, heartbeat_seconds: int = HEARTBEAT_SECONDS) -> DataFrame:
    """Per feed-day, the longest stretch without a capture that ends on it, and polls that should have been captured.

    Polls are walked within their day; only each day's last capture is carried over midnight.
    """
    day = Window.partitionBy(*FEED_DAY).orderBy("run_ts", "response_id")
    feed = Window.partitionBy("feed_id").orderBy("local_date")
    capture = F.when(F.col("captured"), F.col("run_ts"))
    days = decisions.groupBy(*FEED_DAY).agg(F.max(capture).alias("last"))
    days = days.select(*FEED_DAY, F.last("last", True).over(feed.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
                       F.lead("local_date").over(feed).isNull().alias("last_day"))
    before = F.last(capture, True).over(day.rowsBetween(Window.unboundedPreceding, -1))
    polls = (decisions.withColumn("before", before).withColumn("final", F.lead("run_ts").over(day).isNull())
             .join(days, FEED_DAY).withColumn("start", F.coalesce("before", "carried")))
    micros = F.unix_micros("run_ts") - F.unix_micros("start")
    ends = F.col("start").isNotNull() & (F.col("captured") | (F.col("final") & F.col("last_day")))
    stretch = F.when(ends, F.struct(micros.alias("micros"), (-F.unix_micros("start")).alias("earlier"), "start", F.col("run_ts").alias("end")))
    found = polls.groupBy(*FEED_DAY).agg(F.count_if("captured").alias("captures"), F.max(stretch).alias("gap"),
                                         F.count_if(~F.col("captured") & (micros >= heartbeat_seconds * 1_000_000)).alias("overdue_polls"))
    seconds = F.floor(F.col("gap.micros") / 1_000_000)
    return found.select(*FEED_DAY, "captures", F.col("gap.start").alias("gap_start"), F.col("gap.end").alias("gap_end"),
                        seconds.alias("gap_seconds"), (seconds - heartbeat_seconds).alias("over_seconds"), "overdue_polls")


def feed_capture_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """An audit of the change-only log: how long each feed went without a capture, day by day."""
    reports = inputs.clustered_reports(spark, base_dir, with_fingerprint=True)
    return capture_gaps(snapshots.capture_decisions(snapshots.poll_timeline(reports)))


def repeat_flood_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and address, how many events and days it had, ranked by days. Case and white space don't matter."""
    events = catalog.event_lifecycle(inputs.clustered_reports(spark, base_dir))
    places = (events.withColumn("place", F.lower(clean_text(F.col("address")))).where("place != ''").groupBy("feed_id", "place")
              .agg(F.countDistinct("event_id").alias("events"), F.countDistinct("local_date").alias("days"),
                   F.min("local_date").alias("first_date"), F.max("local_date").alias("last_date"),
                   F.sum("observations").cast("long").alias("observations")))
    order = Window.partitionBy("feed_id").orderBy(F.desc("days"), F.desc("events"), "place")
    return places.withColumn("place_rank", F.row_number().over(order).cast("int"))


def episodes(reports: DataFrame) -> DataFrame:
    """Unbroken runs of polls with reports, per feed and across midnights; only an empty poll ends one.

    An episode is known by the empty poll before it. Polls are walked within their day, and
    one row a day carries the empty polls nearest to midnight over to the days around it.
    """
    day = Window.partitionBy(*FEED_DAY).orderBy("run_ts", "response_id")
    feed = Window.partitionBy("feed_id").orderBy("local_date")
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    polls = reports.groupBy(*FEED_DAY, "response_id", "run_ts").agg(F.collect_set("event_id").alias("ids"))
    empty = F.when(F.size("ids") == 0, F.struct("run_ts", "response_id"))
    days = polls.groupBy(*FEED_DAY).agg(F.min(empty).alias("first"), F.max(empty).alias("last"))
    days = days.select(*FEED_DAY, F.last("last", True).over(feed.rowsBetween(*earlier)).alias("day_before"),
                       F.first("first", True).over(feed.rowsBetween(*later)).alias("day_after"))
    placed = (polls.withColumn("before", F.last(empty, True).over(day.rowsBetween(*earlier)))
              .withColumn("after", F.first(empty, True).over(day.rowsBetween(*later))).join(days, FEED_DAY))
    most_first = F.struct((-F.size("ids")).alias("fewer"), "run_ts", "response_id")
    shown = placed.select("feed_id", "run_ts", F.coalesce("before", "day_before")["response_id"].alias("since"),
                          F.coalesce("after", "day_after")["run_ts"].alias("cleared"), most_first.alias("peak"),
                          F.posexplode("ids").alias("place", "event_id"))
    spans = [F.min("started").alias("started"), F.max("last_seen").alias("last_seen"), F.max("cleared").alias("cleared"),
             F.min("peak").alias("peak")]
    events = (shown.withColumn("started", F.col("run_ts")).withColumn("last_seen", F.col("run_ts"))
              .groupBy("feed_id", "since", "event_id").agg(*spans, F.count_if(F.col("place") == 0).alias("polls")))
    found = events.groupBy("feed_id", "since").agg(*spans, F.sum("polls").alias("polls"), F.count("*").alias("events"))
    in_time = Window.partitionBy("feed_id").orderBy("started", "last_seen", "since")
    return found.select("feed_id", F.row_number().over(in_time).alias("episode"), "started", "last_seen", "cleared", "polls",
                        "events", (-F.col("peak.fewer")).cast("long").alias("peak_events"), F.col("peak.run_ts").alias("peak_ts"))


def flood_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each feed's floods began, peaked and cleared, and how many events they had."""
    return episodes(inputs.clustered_reports(spark, base_dir))


def absences(reports: DataFrame) -> DataFrame:
    """Runs of a feed-day's polls that lack an event which the polls right before and after hold.

    capped_polls counts those that the layer cut off at its row limit, where the event may
    only have been left out.
    """
    day = Window.partitionBy(*FEED_DAY).orderBy("run_ts", "response_id")
    polls = (reports.groupBy(*FEED_DAY, "response_id", "run_ts", "exceeded").agg(F.collect_set("event_id").alias("ids"))
             .withColumn("place", F.row_number().over(day)).withColumn("next_run", F.lead("run_ts").over(day))
             .withColumn("capped", F.sum(F.coalesce("exceeded", F.lit(False)).cast("long")).over(day.rowsBetween(Window.unboundedPreceding, 0))))
    event = Window.partitionBy(*FEED_DAY, "event_id").orderBy("place")
    poll = F.struct("place", "run_ts", "next_run", "capped")
    held = polls.select(*FEED_DAY, F.explode("ids").alias("event_id"), "place", "run_ts", "capped", "exceeded", poll.alias("poll"))
    gaps = held.withColumn("last", F.lag("poll").over(event)).where(F.col("place") > F.col("last.place") + 1)
    here = F.coalesce("exceeded", F.lit(False)).cast("long")
    seconds = F.floor((F.unix_micros("run_ts") - F.unix_micros("last.next_run")) / 1_000_000)
    return gaps.select(*FEED_DAY, "event_id", F.row_number().over(event).alias("absence"), F.col("last.run_ts").alias("last_present"),
                       F.col("last.next_run").alias("missing_from"), F.col("run_ts").alias("returned"),
                       (F.col("place") - F.col("last.place") - 1).cast("long").alias("absent_polls"), seconds.alias("absent_seconds"),
                       (F.col("capped") - here - F.col("last.capped")).alias("capped_polls"))


def event_reappearance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that drop out of a day's polls and return the same day, with the length of each absence."""
    return absences(inputs.clustered_reports(spark, base_dir))
