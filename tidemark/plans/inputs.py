"""Shared derivations of the landed tables used by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import local_date
from tidemark.operators.polls import feed_day_reports
from tidemark.operators.reports import with_archive_report
from tidemark.sources.responses import dealt, decode_responses, with_zone
from tidemark.sources.tables import read_feeds, read_responses


def feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_feeds(spark, base_dir)


def responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_responses(spark, base_dir)


def clustered_reports(spark: SparkSession, base_dir: str, with_fingerprint: bool = False,
                      with_attributes: bool = False) -> DataFrame:
    """Report rows of every distinct poll, hash-clustered by feed-day."""
    return feed_day_reports(responses(spark, base_dir), feeds(spark, base_dir),
                            with_fingerprint=with_fingerprint, with_attributes=with_attributes)


def decoded(spark: SparkSession, base_dir: str, with_local_date: bool = False) -> DataFrame:
    """Decoded landed rows (copies not yet removed), with the feed zone."""
    out = with_zone(decode_responses(dealt(responses(spark, base_dir))), feeds(spark, base_dir))
    if with_local_date:
        out = out.withColumn("local_date", local_date(F.col("run_ts"), F.col("zone")))
    return out


def observation_rows(spark: SparkSession, base_dir: str, with_attributes: bool = False) -> DataFrame:
    """Archive reports of every poll feature, one row per landed copy.

    Callers drop copies on (response_id, pos) once their output is narrow.
    """
    polls = decoded(spark, base_dir).where(F.col("is_poll"))
    feats = polls.select("response_id", "feed_id", "run_ts", "zone",
                         F.posexplode("features").alias("pos", "feature"))
    feats = feats.withColumn("pos", F.col("pos").cast("int"))
    return with_archive_report(feats, "feature", with_attributes=with_attributes)
