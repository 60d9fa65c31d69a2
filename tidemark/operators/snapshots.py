"""Change-only snapshot history: which polls enter the snapshot log and why.

A poll is captured when its canonically ordered report list differs from the
previous poll's, when it is the first poll of its feed's local day, or when
at least six hours have passed since the last *captured* poll. The heartbeat
is recursive (it restarts at every capture), so each feed-day's polls are
folded in order with ``aggregate``. A day's first poll is always captured,
which makes feed-days independent: only the previous day's last fingerprint
crosses midnight, through a small per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.polls import FEED_DAY
from tidemark.session import stored

HEARTBEAT_SECONDS = 21_600

_OUT_TYPE = ("array<struct<response_id: bigint, run_ts: timestamp, fingerprint: string, "
             "feature_count: int, changed: boolean, new_day: boolean, captured: boolean, "
             "reason: string>>")


def poll_timeline(reports: DataFrame) -> DataFrame:
    """One row per poll with its canonical report summaries and list fingerprint.

    ``reports`` are feed-day clustered report rows with fingerprints; the
    per-poll grouping extends that clustering, so no shuffle is added. An
    empty poll keeps an empty list.
    """
    poll_cols = [*FEED_DAY, "response_id", "run_ts", "feature_count", "exceeded"]
    summary = F.when(F.col("pos").isNotNull(), F.struct(
        F.col("event_id"), F.col("pos").cast("int").alias("pos"), F.col("fingerprint")))
    return (reports.select(*poll_cols, summary.alias("r"))
            .groupBy(*poll_cols)
            .agg(F.array_sort(F.collect_list("r")).alias("reports"))
            .withColumn("_list", F.transform("reports", lambda r: F.struct(
                r.getField("event_id"), r.getField("fingerprint"))))
            .withColumn("fingerprint", F.concat_ws(
                ":", F.xxhash64(F.col("_list")).cast("string"),
                F.hash(F.col("_list")).cast("string"), F.size("_list").cast("string")))
            .drop("_list"))


def _fold_expression(heartbeat_seconds: int) -> str:
    micros = heartbeat_seconds * 1_000_000
    changed = "coalesce(acc.prev <> p.fingerprint, true)"
    new_day = "(acc.idx = 0)"
    beat = f"(acc.cap IS NULL OR unix_micros(p.run_ts) - acc.cap >= {micros}L)"
    captured = f"({changed} OR {new_day} OR {beat})"
    reason = (f"CASE WHEN {changed} THEN 'change' WHEN {new_day} THEN 'new_day' "
              f"WHEN {beat} THEN 'heartbeat' END")
    return f"""
    aggregate(
      day_polls,
      named_struct('prev', prev_day_fingerprint, 'cap', CAST(NULL AS BIGINT), 'idx', 0,
                   'out', CAST(array() AS {_OUT_TYPE})),
      (acc, p) -> named_struct(
        'prev', p.fingerprint,
        'cap', IF({captured}, unix_micros(p.run_ts), acc.cap),
        'idx', acc.idx + 1,
        'out', concat(acc.out, array(named_struct(
            'response_id', p.response_id, 'run_ts', p.run_ts, 'fingerprint', p.fingerprint,
            'feature_count', p.feature_count,
            'changed', {changed}, 'new_day', {new_day}, 'captured', {captured},
            'reason', IF({captured}, {reason}, CAST(NULL AS STRING)))))),
      acc -> acc.out)
    """


def capture_decisions(timeline: DataFrame, heartbeat_seconds: int = HEARTBEAT_SECONDS) -> DataFrame:
    """Per poll: changed, new_day, captured and reason, from a poll timeline."""
    days = timeline.groupBy(*FEED_DAY).agg(F.array_sort(F.collect_list(F.struct(
        "run_ts", "response_id", "fingerprint",
        F.col("feature_count").cast("int").alias("feature_count")))).alias("day_polls"))
    # Stored, as they are read twice: otherwise every body would be decoded twice.
    days = stored(days, "day-polls")
    # Last fingerprint of each feed-day, handed to the feed's next polled day.
    last_fp = days.select(*FEED_DAY, F.element_at("day_polls", -1)["fingerprint"].alias("last_fp"))
    prev = last_fp.select(
        *FEED_DAY,
        F.lag("last_fp").over(Window.partitionBy("feed_id").orderBy("local_date"))
        .alias("prev_day_fingerprint"))
    folded = (days.join(prev, FEED_DAY, "left")
              .select(*FEED_DAY, F.explode(F.expr(_fold_expression(heartbeat_seconds)))
                      .alias("d")))
    return folded.select("feed_id", "local_date", "d.*")


def snapshot_change_detect(decisions: DataFrame) -> DataFrame:
    return decisions.select("response_id", "feed_id", "run_ts", "changed")


def day_rollover_detect(decisions: DataFrame) -> DataFrame:
    return decisions.select("response_id", "feed_id", "run_ts", "local_date", "new_day")


def snapshot_capture(decisions: DataFrame) -> DataFrame:
    return decisions.select("response_id", "feed_id", "run_ts", "captured", "reason")


def snapshot_records(timeline: DataFrame) -> DataFrame:
    """One snapshot record per poll: provenance, report count, canonical event ids."""
    return timeline.select(
        "response_id", "feed_id", "run_ts", "local_date",
        F.col("feature_count").cast("int").alias("feature_count"),
        F.col("reports.event_id").alias("report_event_ids"),
        F.coalesce(F.col("exceeded"), F.lit(False)).alias("exceeded"))


def canonical_order(timeline: DataFrame) -> DataFrame:
    """Per report: its 1-based rank in the poll's canonical order."""
    return timeline.select("response_id", F.posexplode("reports").alias("i", "r")).select(
        "response_id", F.col("r.pos").cast("int").alias("pos"), F.col("r.event_id").alias("event_id"),
        (F.col("i") + 1).cast("int").alias("canonical_rank"))


def capture_reason_counts(decisions: DataFrame) -> DataFrame:
    return decisions.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("feature_count") == 0).alias("empty_polls"),
        F.count_if("captured").alias("captures"),
        F.count_if(F.col("reason") == "change").alias("by_change"),
        F.count_if(F.col("reason") == "new_day").alias("by_new_day"),
        F.count_if(F.col("reason") == "heartbeat").alias("by_heartbeat"))
