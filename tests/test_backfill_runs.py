"""Stored backfill runs, kept reports and declared fields; all pages are made up."""

import json

from tests.tables import FEED, feature, utc, write
from tidemark.plans import backfill, backfill_job

FIRST, SECOND = "2026-03-12T09:26:31", "2026-03-19T09:26:31"


def page(i, run, field, features):
    body = '{"error":{"code":400,"message":"no such field"}}' if features is None else json.dumps({"features": features})
    return dict(page_id=i, feed_id=FEED["feed_id"], run_ts=utc(run), field_tested=field, where_clause="1=1", result_offset=0,
                query_type="time_filtered_lookback" if field else "current_live_layer", result_record_count=2000, body=body)


def metadata(i, fetched, body):
    return dict(fetch_id=i, feed_id=FEED["feed_id"], fetched_ts=utc(fetched), body=body)


LAYER = json.dumps({"name": "Floods", "fields": [{"name": "objectid", "alias": "ID"}, {"name": "Type"}]})


def test_first_of_equal_reports_stays(spark, tmp_path):
    place = {"Type": "FLOOD", "Address": "1 A ST"}
    pages = [page(1, FIRST, "Updated", [feature({"OBJECTID": 1}), feature(place)]),
             page(2, FIRST, "TimeCreate", [feature({"OBJECTID": "1"}), feature(place), feature(place, 1, 2), feature({**place, "Type": 1})]),
             page(3, SECOND, "Updated", [feature({"OBJECTID": 1})]), page(4, FIRST, None, [feature(place)])]
    write(spark, tmp_path, "backfill_pages", pages)
    rows = backfill.dedupe_keep_first(spark, str(tmp_path)).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.key_kind) for r in rows] == [
        (2, 0, "object"), (2, 1, "composite"), (2, 2, "composite"), (2, 3, "composite"), (3, 0, "object")]
    profile = backfill.probe_profile(spark, str(tmp_path)).filter("field_tested = 'TimeCreate'").first()
    assert (profile.feature_count, profile.fields_returned) == (4, ["OBJECTID"])


def test_a_rerun_replaces_its_own_runs_only(spark, tmp_path):
    one, two, out = tmp_path / "one", tmp_path / "two", str(tmp_path / "out")
    write(spark, one, "backfill_pages", [page(1, FIRST, "Updated", None), page(2, FIRST, None, [feature({})]), page(3, SECOND, "Updated", None)])
    write(spark, two, "backfill_pages", [page(1, FIRST, "Updated", [feature({"FID": 1})]), page(2, FIRST, None, [])])
    for base in (one, two):
        write(spark, base, "layer_metadata", [metadata(1, FIRST, LAYER)])
        write(spark, base, "feeds", [FEED])
        backfill_job.run_backfill(spark, str(base), out)
    summary = backfill_job.stored(spark, out, "summary").orderBy("run_ts").collect()
    assert [(r.live_count, r.unique_count, r.error_count) for r in summary] == [(0, 1, 0), (0, 0, 1)]
    errors = backfill_job.stored(spark, out, "errors").collect()
    assert [(r.run_ts.day, r.field_tested) for r in errors] == [(19, "Updated")]
    assert backfill_job.stored(spark, out, "current_snapshot").count() == 0
