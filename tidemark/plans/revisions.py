"""What the archive's latest state hides: earlier versions of reports, missed reports, and how creation times behave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import mixed_time_ms, repair_wall_clock
from tidemark.functions.values import comparable_attributes
from tidemark.operators.ranks import lower_medians
from tidemark.operators.reports import with_archive_report
from tidemark.plans import inputs
from tidemark.plans.backfill import decode_pages
from tidemark.session import checkpoint_root, scratch_path
from tidemark.sources.tables import read_backfill_pages

REPORT = ["feed_id", "event_id"]
#: Attributes that name a row of the layer, not the report: one report can appear under two of them.
ROW_IDS = ["ESRI_OID", "OBJECTID", "ObjectId", "objectid", "FID"]
PLACE = ["title", "address", "lat", "lon"]


def _observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return inputs.observation_rows(spark, base_dir)


def revisions(states: DataFrame) -> DataFrame:
    """Number the versions of each report, given its state in every poll that showed it.

    `states` has feed_id, event_id, run_ts, response_id and state, an array of (name, value).
    A version lasts while polls show the same state, through polls that miss the report.
    """
    polls = Window.partitionBy(*REPORT).orderBy("run_ts", "response_id")
    before = F.coalesce("before", F.array().cast(states.schema["state"].dataType))
    altered = F.array_union(F.array_except("state", before), F.array_except(before, "state"))["k"]
    starts = states.withColumn("before", F.lag("state").over(polls)).withColumn("starts", ~F.col("state").eqNullSafe(F.col("before")))
    changed = F.when(F.col("starts"), F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(altered))))
    numbered = starts.select(*REPORT, "run_ts", changed.alias("changed"), F.sum(F.col("starts").cast("int")).over(polls).cast("int").alias("revision"))
    return numbered.groupBy(*REPORT, "revision").agg(
        F.min("run_ts").alias("valid_from"), F.max("run_ts").alias("last_shown"), F.count("*").alias("polls"), F.max("changed").alias("changed_keys"))


def report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every report's attributes: when it was shown and which attributes differ from the one before.

    Values travel as hashes, so long comments cost no more than short ones.
    """
    polls = inputs.decoded(spark, base_dir).where("is_poll").select("response_id", "feed_id", "run_ts", "zone", F.posexplode("features").alias("pos", "feature"))
    own = F.map_filter(F.col("feature.attributes"), lambda name, _: ~name.isin(ROW_IDS))
    state = F.transform(comparable_attributes(own), lambda e: F.struct(e["k"].alias("k"), F.xxhash64(e["v"]).alias("v")))
    rows = with_archive_report(polls.withColumn("state", F.coalesce(state, F.array().cast("array<struct<k:string,v:bigint>>"))))
    shown = rows.groupBy(*REPORT, "run_ts", "response_id").agg(F.max_by("state", "pos").alias("state"))
    return revisions(shown).select(*REPORT, "revision", "valid_from", "last_shown", "polls", "changed_keys")


def creation_time_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed, the delay from a report's creation to its first sighting, with and without the wall-clock repair.

    A report seen before it was created has a wrong creation time, so the reading with fewer of these suits the feed.
    """
    raw = mixed_time_ms(F.col("time_create_v"))
    seen = (_observations(spark, base_dir).select(*REPORT, "run_ts", "response_id", "pos", "zone", raw.alias("raw_ms"))
            .groupBy(*REPORT).agg(F.min_by(F.struct("raw_ms", "run_ts", "zone"), F.struct("run_ts", "response_id", "pos")).alias("first")))
    checkpoint_root(spark)
    run_ms = F.floor(F.unix_micros("first.run_ts") / 1000)
    delays = seen.select("feed_id", (run_ms - F.col("first.raw_ms")).alias("raw"),
                         (run_ms - repair_wall_clock(F.col("first.raw_ms"), F.col("first.zone"))).alias("repaired")).checkpoint()
    feeds = delays.groupBy("feed_id").agg(F.count("*").alias("events"), F.count("raw").alias("timed_events"),
                                          *(F.count_if(F.col(c) < 0).alias(f"{c}_negative") for c in ("raw", "repaired")))
    for c in ("raw", "repaired"):
        feeds = feeds.join(lower_medians(delays, ["feed_id"], c, f"{c}_median_ms"), "feed_id", "left")
    return feeds


def missed_reports(pages: DataFrame, archived: DataFrame) -> DataFrame:
    """The reports that backfill pages returned, each with its runs and whether the archive has it.

    `archived` has an observation's feed_id, event_id and run_ts in each row. A report returned by several queries or runs is one row.
    """
    returned = decode_pages(pages).where("not failed").select("feed_id", "run_ts", "page_id", F.posexplode("features").alias("pos", "feature"))
    place = F.struct(*PLACE)
    reports = with_archive_report(returned).groupBy(*REPORT).agg(
        F.count_distinct("run_ts").alias("runs"), F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
        F.max_by(place, F.struct("run_ts", "page_id", "pos")).alias("place"))
    seen = archived.groupBy(*REPORT).agg(F.min("run_ts").alias("first_seen"))
    return reports.join(seen, REPORT, "left").select(
        *REPORT, "runs", "first_run", "last_run", "place.*", F.col("first_seen").isNotNull().alias("archived"), "first_seen")


def recover_missed_reports(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Write the reports that only backfill runs returned to a recovery table; returns all that they returned."""
    checkpoint_root(spark)
    found = missed_reports(read_backfill_pages(spark, base_dir), _observations(spark, base_dir).select(*REPORT, "run_ts")).checkpoint()
    found.where("not archived").drop("archived", "first_seen").write.mode("overwrite").parquet(out_path)
    return found


def missed_report_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which backfill reports the archive has and which it missed; the missed ones go to a new recovery table."""
    return recover_missed_reports(spark, base_dir, scratch_path(spark, "missed-reports"))
