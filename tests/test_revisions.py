"""Versions of reports, alerts, missed reports, creation times and run reports on made-up polls."""

import json
from datetime import datetime, timedelta

from tests.tables import FEED, feature, poll_body, utc, write, write_responses
from tidemark.operators.ranks import lower_medians, with_global_rank
from tidemark.plans import revisions, run_report
from tidemark.session import checkpoint_root
from tidemark.streaming import alerts

HOUR = [datetime(2024, 1, 10, h) for h in range(24)]


def incident(number, **attributes):
    return feature({"Incident": number, **attributes})


def test_versions_of_a_report(spark, tmp_path):
    states = [{"Depth": 1, "OBJECTID": 1}, {"OBJECTID": 2, "Depth": 1.0}, {"Depth": None}, None, {"Depth": None}, {}, {"Depth": 1, "Note": "x"}]
    bodies = [poll_body([] if s is None else [incident("1", Other=k), incident("1", **s)]) for k, s in enumerate(states)]
    base = write_responses(spark, tmp_path, [(f"2024-01-10T{k:02}:00:00", b) for k, b in enumerate(bodies)])
    rows = revisions.report_revisions(spark, base).orderBy("revision").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (1, HOUR[0], HOUR[1], 2, []), (2, HOUR[2], HOUR[4], 2, ["Depth"]), (3, HOUR[5], HOUR[5], 1, ["Depth"]), (4, HOUR[6], HOUR[6], 1, ["Depth", "Note"])]


def test_alerts_are_the_same_for_every_split_and_restart(spark, tmp_path):
    bodies = [(3, ["1"]), (1, ["1", "2"]), (4, []), (2, ["3"]), (5, ["1", "2", "4"]), (6, ["4"])]
    rows = [dict(response_id=k, feed_id=7, run_ts=HOUR[h], landed_ts=HOUR[10 + k], http_status=200,
                 body=poll_body([incident(n, Address=f"at {h}") for n in found])) for k, (h, found) in enumerate(bodies)]
    rows.insert(3, dict(rows[1]))
    expected = [("incident-1", 0, False, "at 3"), ("incident-2", 1, True, "at 1"), ("incident-3", 3, True, "at 2"), ("incident-4", 4, False, "at 5")]
    for cuts in ([2, 7], [1, 3, 5, 7]):
        place = tmp_path / f"split-{len(cuts)}"
        for first, last in zip([0, *cuts], cuts):
            write(spark, place / f"part-{first}", "responses", rows[first:last])
            for part in (place / f"part-{first}").rglob("*.parquet"):
                if part.is_file() and part.stat().st_size:
                    (place / "landing").mkdir(exist_ok=True)
                    part.rename(place / "landing" / f"{first}-{part.name}")
            for _ in range(2):
                alerts.start_alerts(spark, str(place / "landing"), str(place / "out"), str(place / "checkpoint"), None)
        found = alerts.alerts(spark, str(place / "out")).orderBy("event_id").collect()
        assert [(r.event_id, r.response_id, r.late, r.address) for r in found] == expected


def test_missed_reports_and_run_report(spark, tmp_path):
    base = write_responses(spark, tmp_path, [("2024-01-10T08:00:00", poll_body([incident("1")]))])
    run, failed = utc("2024-02-01T00:00:00"), '{"error": {"code": 400, "message": "no such field"}}'
    page = dict(feed_id=7, run_ts=run, where_clause="1=1", result_offset=0, result_record_count=2000, query_type="time_filtered_lookback")
    write(spark, base, "backfill_pages", [
        dict(page, page_id=1, query_type="current_live_layer", body=None),
        dict(page, page_id=2, field_tested="TimeCreate", body=poll_body([incident("1"), incident("2", Address="new")])),
        dict(page, page_id=3, field_tested="Updated", body=failed), dict(page, page_id=4, field_tested="CreateDate", body=failed),
        dict(page, page_id=5, feed_id=8, query_type="current_live_layer", body=poll_body([]))])
    write(spark, base, "layer_metadata", [dict(fetch_id=1, feed_id=7, fetched_ts=run, body=json.dumps(
        {"name": "Floods", "timeInfo": {"startTimeField": "TimeCreate"}, "fields": [{"name": "TimeCreate"}, {"name": "b"}]}))])
    out = str(tmp_path / "missed")
    rows = revisions.recover_missed_reports(spark, base, out).orderBy("event_id").collect()
    assert [(r.event_id, r.runs, r.address, r.archived, r.first_seen) for r in rows] == [
        ("incident-1", 1, None, True, HOUR[8]), ("incident-2", 1, "new", False, None)]
    assert [r.event_id for r in spark.read.parquet(out).collect()] == ["incident-2"]
    one, two = run_report.backfill_run_report(spark, base).orderBy("feed_id").collect()
    assert (one.start_ts, one.layer_name, one.start_time_field, one.end_time_field, one.field_names) == (
        datetime(2024, 1, 2), "Floods", "TimeCreate", None, ["TimeCreate", "b"])
    assert one.failed_queries == ["current_live_layer_where_1_equals_1", "CreateDate", "Updated"]
    assert (one.live_count, one.before_dedupe, one.unique_count) == (0, 2, 2)
    assert (two.failed_queries, two.field_names, two.layer_name) == (["layer_metadata"], [], None)


def test_creation_times(spark, tmp_path):
    def made(number, hours):
        return incident(number, TimeCreate=int((utc("2024-01-10T12:00:00") - timedelta(hours=hours)).timestamp() * 1000))

    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body([made("1", 7), made("2", 6), made("3", -1), incident("4")])),
                                             ("2024-01-10T13:00:00", poll_body([made("1", 7), made("5", 20)]))], feeds=(FEED,))
    row, = revisions.creation_time_audit(spark, base).collect()
    hour = 3_600_000
    assert (row.events, row.timed_events, row.raw_negative, row.repaired_negative, row.raw_median_ms, row.repaired_median_ms) == (5, 4, 1, 1, 6 * hour, 0)


def test_ranks_and_medians_of_large_groups(spark):
    checkpoint_root(spark)
    rows = spark.range(1000).selectExpr("id", "id % 3 AS k", "(id * 7919) % 1000 * 9000000 AS v", "cast(null AS long) AS time_ms").repartition(4)
    ranked = with_global_rank(rows, ["time_ms", "v"], "rank").collect()
    assert [r.rank for r in sorted(ranked, key=lambda r: r.v)] == list(range(1, 1001))
    values = {k: sorted(r.v for r in ranked if r.k == k) for k in range(3)}
    assert {r.k: r.m for r in lower_medians(rows, ["k"], "v", "m").collect()} == {k: v[(len(v) - 1) // 2] for k, v in values.items()}
