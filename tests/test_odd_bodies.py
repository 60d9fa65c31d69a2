"""Bodies that are no polls, odd elements in them, and their effect on the catalog. All bodies are made up."""

import json

import pytest

from tests.tables import FEED, feature, poll_body, utc, write, write_responses
from tidemark.plans import archive, backfill

CASES = [
    (None, "missing", None, None),
    ("", "unparsable", None, None),
    ("   ", "unparsable", None, None),
    ("<html>502</html>", "unparsable", None, None),
    ('{"features":[]} <html>', "unparsable", None, None),
    ('{"features":[]}}', "unparsable", None, None),
    ('{"features":[]} {"features":[]}', "unparsable", None, None),
    ('[{"features":[]}]', "unparsable", None, None),
    ('{"features":[]}],"x":[1', "unparsable", None, None),
    ('{"features":[]}],"body":[{"features":[]}', "unparsable", None, None),
    ('{"features":[]}],"end":1} {"x":[1', "unparsable", None, None),
    ("5", "unparsable", None, None),
    ('{"features":[{"attr', "unparsable", None, None),
    ('{"error":{"code":400,"message":"bad field"}}', "service", 400, "bad field"),
    ('{"error":{"code":3000000000,"message":"large"}}', "service", None, "large"),
    ('{"error":{"code":"400"}}', "service", None, None),
    ("{}", None, None, None),
    ('{"features":null}', None, None, None),
    ('{"features":5}', None, None, None),
    (' {"features":[]}\n', None, None, None),
    ('{"features":[5]}', None, None, None),
]


def test_failures_are_no_polls(spark, tmp_path):
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", body) for body, *_ in CASES])
    rows = archive.response_quarantine(spark, base).orderBy("response_id").collect()
    assert [(r.error_kind, r.error_code, r.error_message) for r in rows] == [tuple(c[1:]) for c in CASES]
    assert [r.is_poll for r in rows] == [c[1] is None for c in CASES]
    empty = archive.response_flatten(spark, base).collect()
    assert sorted((r.response_id, r.pos, r.feature_count) for r in empty if r.pos is None) == [
        (17, None, 0), (18, None, 0), (19, None, 0), (20, None, 0)]
    assert archive.failed_responses(spark, base).count() == 16 and archive.usable_polls(spark, base).count() == 5


ODD_LIST = [feature({"b": 1, "a": None}), 5, {"attributes": 7, "geometry": None}, None]


def test_odd_elements_keep_the_others(spark, tmp_path):
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(ODD_LIST))])
    rows = archive.response_flatten(spark, base).orderBy("pos").collect()
    assert [(r.pos, r.attribute_count, r.attribute_keys, r.has_geometry, r.feature_count) for r in rows] == [
        (0, 2, ["b", "a"], True, 4), (1, 0, [], False, 4), (2, 0, [], False, 4), (3, 0, [], False, 4)]


@pytest.mark.parametrize("body", ["", "gone", '{"features":[]} trailing'])
def test_a_failure_clears_no_event(spark, tmp_path, body):
    seen = poll_body([feature({"Incident": "000001"})])
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", seen), ("2024-01-10T13:00:00", body)])
    assert [r.active for r in archive.event_active_flag(spark, base).collect()] == [True]


def page(i, field, rows, offset=0):
    return dict(page_id=i, feed_id=FEED["feed_id"], run_ts=utc("2026-03-12T09:26:31"), where_clause="1=1",
                query_type="time_filtered_lookback", field_tested=field, result_offset=offset,
                result_record_count=2000, body=json.dumps({"features": rows}) if rows is not None else "<html>")


def test_backfill_pages(spark, tmp_path):
    end = 1773307591000
    times = [end, None, end + 0.5, end - 30 * 86_400_000, end - 30 * 86_400_000 - 1, "text", end]
    rows = [feature({"TIMECREATE": t}) for t in times] + [feature({"OBJECTID": 1})]
    write(spark, tmp_path, "backfill_pages", [page(1, "TimeCreate", rows), page(2, "TimeCreate", [5, rows[0]], 1000), page(3, "TimeCreate", None)])
    base = str(tmp_path)
    scanned = backfill.feature_layer_scan(spark, base).orderBy("row_index").collect()
    assert [(r.page_id, r.pos, r.row_index, r.failed_pages) for r in scanned] == [
        *((1, k, k, 1) for k in range(8)), (2, 0, 1000, 1), (2, 1, 1001, 1)]
    kept = backfill.lookback_filter(spark, base).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos, r.value_ms) for r in kept] == [(1, 0, end), (1, 3, times[3]), (1, 6, end), (2, 1, end)]
    ranked = backfill.ordered_page(spark, base).orderBy("page_rank").collect()
    assert [(r.page_id, r.pos) for r in ranked] == [(1, 2), (1, 0), (1, 6), (2, 1), (1, 3), (1, 4), (1, 1), (1, 5), (1, 7), (2, 0)]
    assert [r.page_rank for r in backfill.ordered_page(spark, base, offset=3, count=2).collect()] == [4, 5]
