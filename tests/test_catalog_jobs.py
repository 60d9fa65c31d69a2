"""Stored catalogs, logs and audits over a made-up timeline of polls of one feed in Chicago."""

import json
from datetime import date, datetime

import pytest

from tests.tables import FEED, feature, poll_body, utc, write, write_responses
from tidemark.plans import archive, catalog_store, history, views

A = {"Incident": "000001", "Address": "1  A st", "TimeCreate": 1704880800000}
B = {"Incident": "000002", "Address": "1 a ST", "CommonName": "Low bridge"}
D10, D11, D12 = date(2024, 1, 10), date(2024, 1, 11), date(2024, 1, 12)
POLLS = [
    ("2024-01-10T08:00:00", [feature(A)]),
    ("2024-01-10T13:00:00", [feature(A)]),
    ("2024-01-10T15:00:00", [feature(A), feature(B, x=None)]),
    ("2024-01-10T16:00:00", [feature(A)]),
    ("2024-01-12T07:00:00", []),
    ("2024-01-12T08:00:00", [feature(A)]),
    ("2024-01-12T09:30:00", [feature(A)]),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    idle = dict(FEED, feed_id=8, feed_key="idle", enabled=False)
    return write_responses(spark, tmp_path_factory.mktemp("polls"), [(t, poll_body(f)) for t, f in POLLS], feeds=(FEED, idle))


CATALOG = {
    (D10, "incident-000001"): (4, True), (D10, "incident-000002"): (1, False), (D12, "incident-000001"): (2, True),
}


def test_merging_polls_gives_the_whole_catalog(spark, base):
    for job in (catalog_store.catalog_upsert, archive.event_lifecycle):
        assert {(r.local_date, r.event_id): (r.observations, r.active) for r in job(spark, base).collect()} == CATALOG


def test_status_of_every_date(spark, base):
    rows = history.archive_date_status(spark, base).orderBy("feed_id", "local_date").collect()
    missing = "No archived reports were captured for this date."
    assert [(r.feed_id, r.local_date, r.has_catalog, r.unique_events, r.active_events, r.status_text) for r in rows] == [
        (7, D10, True, 1, 1, "1 unique; 1 still active at the last capture."), (7, D11, False, None, None, missing),
        (7, D12, True, 1, 1, "1 unique; 1 still active at the last capture."), *((8, d, False, None, None, missing) for d in (D10, D11, D12))]
    assert [r.last_archive_run for r in rows if r.has_catalog] == [r.last_archive_run for r in archive.catalog_daily_summary(spark, base).orderBy("local_date").collect()]


def test_gaps_between_captures(spark, base):
    rows = history.feed_capture_gaps(spark, base).orderBy("local_date").collect()
    hour = 3600
    assert [(r.local_date, r.captures, r.gap_seconds, r.over_seconds, r.overdue_polls) for r in rows] == [
        (D10, 3, 7 * hour, hour, 0), (D12, 2, 39 * hour, 33 * hour, 0)]
    assert (rows[1].gap_start.hour, rows[1].gap_end.hour) == (16, 7)


def test_places_that_flood_again(spark, base):
    row, = history.repeat_flood_places(spark, base).collect()
    assert tuple(row) == (7, "1 a st", 2, 2, D10, D12, 7, 1)


def test_archive_view(spark, base):
    rows = views.archive_view(spark, base).orderBy("local_date").collect()
    assert [(r.local_date, r.title, r.place_text, r.observations, r.status_text) for r in rows] == [
        (D10, "1 A st", "1 A st", 4, "Active at last capture"), (D12, "1 A st", "1 A st", 2, "Active at last capture")]
    counts = views.archive_view_counts(spark, base).orderBy("local_date").collect()
    assert [tuple(r) for r in counts] == [(7, D10, 1, 1), (7, D12, 1, 1)]
    extent = views.report_extent(spark, base).first()
    assert (extent.min_lat, extent.max_lat, extent.min_lon, extent.max_lon, extent.points) == (30.25, 30.25, -90.5, -90.5, 1)
    assert {r.time_text for r in views.report_listing(spark, base).filter("event_id = 'incident-000001'").collect()} == {"1/10/2024, 10:00:00 AM"}


def test_spans_and_rebuild(spark, base):
    spans = {r.event_id: (r.first_date, r.last_date, r.days, r.observations, r.active_now) for r in archive.multi_day_event_span(spark, base).collect()}
    assert spans == {"incident-000001": (D10, D12, 2, 6, True), "incident-000002": (D10, D10, 1, 1, False)}
    rebuilt = {(r.local_date, r.event_id): (r.observations, r.full_observations) for r in archive.catalog_rebuild_from_log(spark, base).collect()}
    assert rebuilt == {(D10, "incident-000001"): (3, 4), (D10, "incident-000002"): (1, 1), (D12, "incident-000001"): (1, 2)}


def test_flood_episodes_cross_midnight(spark, base):
    rows = history.flood_episodes(spark, base).orderBy("episode").collect()
    at = datetime
    assert [tuple(r) for r in rows] == [
        (7, 1, at(2024, 1, 10, 8), at(2024, 1, 10, 16), at(2024, 1, 12, 7), 4, 2, 2, at(2024, 1, 10, 15)),
        (7, 2, at(2024, 1, 12, 8), at(2024, 1, 12, 9, 30), None, 2, 1, 1, at(2024, 1, 12, 8))]


def test_events_that_return_the_same_day(spark, tmp_path):
    cut_off = json.dumps({"features": [feature(B)], "exceededTransferLimit": True})
    bodies = [poll_body([feature(A)]), poll_body([]), poll_body([feature(A)]), poll_body([feature(B)]), cut_off, poll_body([feature(A)]), poll_body([])]
    base = write_responses(spark, tmp_path, [(f"2024-01-10T{15 + k}:00:00", body) for k, body in enumerate(bodies)])
    rows = history.event_reappearance(spark, base).orderBy("absence").collect()
    hour = [datetime(2024, 1, 10, 15 + k) for k in range(7)]
    assert [tuple(r) for r in rows] == [
        (7, D10, "incident-000001", 1, hour[0], hour[1], hour[2], 1, 3600, 0),
        (7, D10, "incident-000001", 2, hour[2], hour[3], hour[5], 2, 7200, 1)]
