"""Poll reports clustered by feed and local day.

The archive work is per feed and local day: lifecycles restart at local
midnight, captures and catalog stamps are decided within a day. Responses are
dealt evenly over tasks and decoded there, each feature becomes one narrow
report row (an empty poll keeps one row with a NULL position), and only
these rows are hash-partitioned by (feed_id, local_date). Copies of a
response land in the same partition and are dropped there; every later
grouping by feed-day, by feed-day and poll, or by feed-day and event reuses
that partitioning without another shuffle. A feed-day is bounded by the poll
cadence, so even a feed holding a large share of all rows spreads over many
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.times import local_date
from tidemark.operators.reports import with_archive_report
from tidemark.sources.responses import dealt, decode_responses, with_zone

FEED_DAY = ["feed_id", "local_date"]
POLL_COLUMNS = ["response_id", "run_ts", "feature_count", "exceeded"]


def dated_responses(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landed rows with the feed zone and the poll's local date."""
    return (with_zone(responses, feeds)
            .withColumn("local_date", local_date(F.col("run_ts"), F.col("zone"))))


def feed_day_reports(responses: DataFrame, feeds: DataFrame, with_fingerprint: bool = False,
                     with_attributes: bool = False) -> DataFrame:
    """One row per report of every distinct poll (one row with NULL pos for an empty poll).

    Rows carry feed_id, local_date, zone, the poll columns (response_id,
    run_ts, feature_count, exceeded), pos and the archive report columns,
    and are clustered by feed-day.
    """
    polls = decode_responses(dealt(dated_responses(responses, feeds))).where(F.col("is_poll"))
    feats = polls.select(*FEED_DAY, "zone", *POLL_COLUMNS,
                         F.posexplode_outer("features").alias("pos", "feature"))
    reports = with_archive_report(feats.withColumn("pos", F.col("pos").cast("int")), "feature",
                                  with_attributes=with_attributes,
                                  with_fingerprint=with_fingerprint).drop("feature")
    reports = reports.withColumn("event_id", F.when(F.col("pos").isNotNull(), F.col("event_id")))
    return (reports.repartition(*FEED_DAY)
            .dropDuplicates(FEED_DAY + ["response_id", "pos"]))


def poll_rows(reports: DataFrame) -> DataFrame:
    """One row per distinct poll from clustered report rows (no shuffle)."""
    return (reports.select(*FEED_DAY, *POLL_COLUMNS)
            .dropDuplicates(FEED_DAY + ["response_id"]))


def report_rows(reports: DataFrame) -> DataFrame:
    """Only the rows that are reports (empty-poll placeholders removed)."""
    return reports.where(F.col("pos").isNotNull())


def poll_order_key():
    """Polls are ordered by run_ts, then response_id."""
    return F.struct(F.col("run_ts"), F.col("response_id"))
