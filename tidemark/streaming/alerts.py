"""Streaming alerts: one for every report that a feed shows for the first time.

Responses are read in landing order. Each micro-batch writes its alerts, and each feed's newest
poll so far, under its own batch number. It reads only what earlier batches wrote, so a batch
that runs again after a restart gives the same rows in the same place, and the alerts don't
depend on how the stream is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tidemark.operators.reports import archive_reports
from tidemark.plans.audit import late_poll_flags
from tidemark.session import checkpoint_root
from tidemark.sources.responses import decode_responses
from tidemark.streaming.common import read_landed_stream, run_available

EVENT = ["feed_id", "event_id"]
ALERT = ("feed_id long, event_id string, response_id long, run_ts timestamp, landed_ts timestamp, late boolean, "
         "title string, address string, lat double, lon double")
SCHEMAS = {"alerts": f"{ALERT}, batch long", "newest": "feed_id long, newest timestamp, batch long"}


def _written(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{out_dir}/{name}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[name])


def _write(rows: DataFrame, batch_id: int, out_dir: str, name: str) -> None:
    rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")


def raise_alerts(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add the alerts of one micro-batch.

    An alert is marked late when its poll landed after a newer one of the same feed. It keeps
    the report as that poll showed it, even if a later landing shows the report earlier.
    """
    landed = ["response_id", "feed_id", "run_ts", "landed_ts"]
    polls = decode_responses(batch.select(*landed, "body").dropDuplicates(["response_id"])).where("is_poll").select(*landed, "features").checkpoint()
    before = _written(spark, out_dir, "newest").where(F.col("batch") < batch_id).groupBy("feed_id").agg(F.max("newest").alias("before"))
    late = (late_poll_flags(polls.drop("features")).join(before, "feed_id", "left")
            .select("response_id", (F.col("late") | F.coalesce(F.col("before") > F.col("run_ts"), F.lit(False))).alias("late")))
    shown = archive_reports(polls.select(*landed, F.posexplode("features").alias("pos", "feature")), landed)
    details = ["response_id", "run_ts", "landed_ts", "title", "address", "lat", "lon"]
    first = shown.groupBy(*EVENT).agg(F.min_by(F.struct(*details), F.struct("landed_ts", "response_id", -F.col("pos"))).alias("first"))
    known = _written(spark, out_dir, "alerts").where(F.col("batch") < batch_id).select(*EVENT)
    alerts = first.join(known, EVENT, "left_anti").select(*EVENT, "first.*").join(late, "response_id")
    _write(alerts.select(*(c.split()[0] for c in ALERT.split(", "))), batch_id, out_dir, "alerts")
    _write(polls.groupBy("feed_id").agg(F.max("run_ts").alias("newest")), batch_id, out_dir, "newest")


def start_alerts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1) -> None:
    """Raise the alerts of everything landed in ``source_dir`` since the last start."""
    checkpoint_root(spark)
    run_available(read_landed_stream(spark, source_dir, files_per_batch),
                  lambda batch, batch_id: raise_alerts(spark, batch, batch_id, out_dir), checkpoint_dir)


def alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts raised so far."""
    return _written(spark, out_dir, "alerts").drop("batch")
