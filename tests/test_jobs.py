"""Backfill and archive jobs end to end on small made-up tables and on real tables."""

import json

from pyspark.sql import functions as F

from tests.tables import FEED, feature, poll_body, utc, write, write_responses
from tidemark.functions.aliases import TIME_PROBE_FIELDS
from tidemark.plans import archive, backfill, catalog_store, inputs

ROWS = [{"attributes": {"OBJECTID": i, "TimeCreate": 1773100000000 + i, "Type": "FLOOD"},
         "geometry": {"x": -90.0, "y": 30.0}} for i in range(3)]


def page(i, query_type, field, body):
    return dict(page_id=i, feed_id=FEED["feed_id"], run_ts=utc("2026-03-12T09:26:31"),
                query_type=query_type, field_tested=field, where_clause="1=1", result_offset=0,
                result_record_count=2000, body=body)


def test_probes_collapse_case_variants(spark, tmp_path):
    ok = json.dumps({"features": ROWS})
    unknown = json.dumps({"error": {"code": 400, "message": "Unknown field"}})
    pages = [page(1, "current_live_layer", None, ok)]
    for i, field in enumerate(TIME_PROBE_FIELDS, start=2):
        # The layer matches field names ignoring case, so two probes answer.
        answered = field.lower() == "timecreate"
        pages.append(page(i, "time_filtered_lookback", field, ok if answered else unknown))
    write(spark, tmp_path, "backfill_pages", pages)
    base = str(tmp_path)
    counts = backfill.backfill_counts(backfill.read_backfill_pages(spark, base)).first()
    assert (counts.live_count, counts.before_dedupe, counts.unique_count, counts.error_count) == \
        (3, 6, 3, 6)
    kept = backfill.dedupe_keep_first(spark, base).collect()
    assert {r.probe_rank for r in kept} == {1} and {r.key_kind for r in kept} == {"object"}
    errors = backfill.time_probe_errors(backfill.read_backfill_pages(spark, base)).collect()
    assert len(errors) == 6


def test_bodies_are_decoded_once(spark, tmp_path):
    body = poll_body([feature({"OBJECTID": 1, "Type": "FLOOD"})])
    base = write_responses(spark, tmp_path, [("2026-03-12T09:00:00", body), ("2026-03-13T09:00:00", body)])
    for job in (archive.capture_reason_counts, archive.catalog_rebuild_from_log, catalog_store.catalog_upsert):
        result = job(spark, base)
        assert result.count() > 0
        assert not [f for f in result.inputFiles() if "responses.parquet" in f]


def test_one_file_is_decoded_by_several_tasks(spark, tmp_path):
    body = poll_body([feature({"OBJECTID": 1})])
    base = write_responses(spark, tmp_path, [(f"2026-03-12T09:{minute}:00", body) for minute in range(10, 60)])
    spark.read.parquet(f"{base}/responses.parquet").coalesce(1).write.parquet(f"{base}/one/responses.parquet")
    spark.read.parquet(f"{base}/feeds.parquet").write.parquet(f"{base}/one/feeds.parquet")
    tasks = inputs.decoded(spark, f"{base}/one").select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
