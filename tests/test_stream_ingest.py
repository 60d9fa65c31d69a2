"""Ingest of landed responses that repeat, and of batches that were stopped halfway."""

from pyspark.sql import functions as F

from tidemark.sources.tables import read_responses
from tidemark.streaming.ingest import ingest_batch, new_responses


def keys(spark, path, columns):
    return sorted(tuple(r) for r in spark.read.parquet(path).select(*columns).collect())


def test_a_stopped_batch_is_completed_and_adds_nothing_twice(spark, small_dir, tmp_path):
    batch = read_responses(spark, small_dir).orderBy("response_id").limit(40)
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    ingest_batch(spark, batch.unionAll(batch), whole)
    some = spark.read.parquet(whole + "/observations").where(F.col("pos") % 2 == 0)
    some.write.parquet(stopped + "/observations")  # as if the write had stopped halfway
    ingest_batch(spark, batch, stopped)
    assert new_responses(spark, batch, stopped).isEmpty()
    ingest_batch(spark, batch, stopped)
    for table, columns in (("polls", ["response_id"]), ("errors", ["response_id"]), ("observations", ["response_id", "pos"])):
        found = keys(spark, f"{stopped}/{table}", columns)
        assert found == keys(spark, f"{whole}/{table}", columns)
        assert len(found) == len(set(found))
