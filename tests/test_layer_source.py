"""The layer source against a made-up layer that answers from a list of rows, without a network."""

import json
import os
from datetime import timezone
from urllib.parse import parse_qs, urlparse

from pyspark.sql import functions as F

from tests.tables import feature
from tidemark.plans.backfill import scanned_features
from tidemark.sources.layer import register_layer_source

ROWS = {"/floods/0/query": 7, "/empty/1/query": 0}


def answer(address):
    """Pages of three rows at most; the layer 'down' can't be reached and another one refuses a field."""
    url = urlparse(address)
    asked = {k: v[0] for k, v in parse_qs(url.query).items()}
    if url.path.startswith("/down"):
        raise OSError("no route")
    if asked["where"].startswith("Nothing"):
        return '{"error": {"code": 400, "message": "no such field"}}'
    count = ROWS[url.path]
    if "returnCountOnly" in asked:
        return json.dumps({"count": count})
    first = int(asked["resultOffset"])
    rows = range(first, min(count, first + int(asked["resultRecordCount"])))
    return json.dumps({"features": [feature({"OBJECTID": k, "worker": os.getpid()}) for k in rows], "exceededTransferLimit": rows.stop < count})


def test_reads_every_page_on_executors(spark):
    register_layer_source(spark, answer)
    queries = [dict(feed_id=1, service_url="https://layer.test/floods/", layer_id=0), dict(feed_id=2, service_url="https://layer.test/empty", layer_id=1),
               dict(feed_id=3, service_url="https://layer.test/down", layer_id=0), dict(feed_id=1, service_url="https://layer.test/floods", layer_id=0, field_tested="Nothing")]
    pages = spark.read.format("feature_layer").options(queries=json.dumps(queries), run_ts="2024-02-01T00:00:00.5+00:00", page_rows="3").load()
    assert pages.rdd.getNumPartitions() == 6
    rows = pages.orderBy("page_id").collect()
    assert [(r.feed_id, r.field_tested, r.result_offset) for r in rows] == [
        (1, None, 0), (1, None, 3), (1, None, 6), (2, None, 0), (3, None, 0), (1, "Nothing", 0)]
    assert rows[4].body is None and rows[5].where_clause == "Nothing >= TIMESTAMP '2024-01-02 00:00:00' AND Nothing <= TIMESTAMP '2024-02-01 00:00:00'"
    assert rows[0].run_ts.replace(tzinfo=timezone.utc).isoformat() == "2024-02-01T00:00:00.500000+00:00"
    found = scanned_features(pages).select("row_index", F.try_variant_get(F.col("feature.attributes")["worker"], "$", "long").alias("worker")).collect()
    assert sorted(r.row_index for r in found) == list(range(7))
    assert os.getpid() not in {r.worker for r in found}
