"""Stored daily catalog kept up to date by merging new polls.

Each merge writes a new state next to the old one (never overwriting a path
that is being read) in the shared checkpoint folder; a reader switches to the
new state once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import catalog
from tidemark.plans import inputs
from tidemark.session import checkpoint_root, scratch_path


def write_state(spark: SparkSession, events: DataFrame, days: DataFrame, name: str
                ) -> tuple[DataFrame, DataFrame]:
    """Persist a catalog state as two Parquet tables partitioned by local_date."""
    base = scratch_path(spark, name)
    events.write.mode("errorifexists").partitionBy("local_date").parquet(base + "/events")
    days.write.mode("errorifexists").partitionBy("local_date").parquet(base + "/days")
    return (spark.read.parquet(base + "/events"), spark.read.parquet(base + "/days"))


def catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the catalog of the earlier half of the polls, then merge the later half twice.

    The split instant is the midpoint of the least and greatest poll time.
    The second merge replays the same polls and must change nothing.
    """
    checkpoint_root(spark)
    polls = inputs.clustered_reports(spark, base_dir).checkpoint()  # read by every merge
    bounds = polls.agg(F.min("run_ts").alias("lo"), F.max("run_ts").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        events, days = catalog.catalog_state(polls)
        return catalog.catalog_rows(events, days)
    split = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    early = polls.where(F.col("run_ts") < F.lit(split))
    late = polls.where(F.col("run_ts") >= F.lit(split))
    events, days = write_state(spark, *catalog.catalog_state(early), "catalog-base")
    events, days = write_state(spark, *catalog.merge_catalog(events, days, late), "catalog-merged")
    events, days = write_state(spark, *catalog.merge_catalog(events, days, late), "catalog-replayed")
    return catalog.catalog_rows(events, days)
