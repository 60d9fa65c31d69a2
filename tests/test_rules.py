"""Hand-written cases for keys, points, times, aliases, cleaning and captures."""

import hashlib

import pytest

from tests.tables import feature, poll_body, write_responses
from tidemark.plans import archive, views

A = {"OBJECTID": 1, "Incident": "000001", "Type": "FLOOD", "Address": "1 A ST", "Dispatched": "N"}
A2 = dict(A, Dispatched="Y")
B = {"OBJECTID": 2, "Incident": "000002", "Type": "FLOOD", "Address": "2 B ST", "Dispatched": "N"}

TIMELINE = [
    ("2024-01-10T06:00:00", []),
    ("2024-01-10T10:00:00", []),
    ("2024-01-10T13:00:00", []),
    ("2024-01-10T18:30:00", []),
    ("2024-01-10T19:00:00", []),
    ("2024-01-10T20:00:00", [A, B]),
    ("2024-01-10T21:00:00", [B, A]),
    ("2024-01-10T22:00:00", []),
    ("2024-01-11T05:00:00", [A, A2]),
    ("2024-01-11T05:30:00", None),
    ("2024-01-11T06:00:00", [A, A2]),
    ("2024-01-11T07:00:00", []),
    ("2024-01-11T08:00:00", []),
]


@pytest.fixture(scope="module")
def timeline_dir(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("timeline")
    bodies = [(ts, '{"error":{"code":500,"message":"down"}}' if fs is None
               else poll_body([feature(f) for f in fs])) for ts, fs in TIMELINE]
    return write_responses(spark, base, bodies)


def test_capture_timeline(spark, timeline_dir):
    got = {r.response_id: r.reason for r in archive.snapshot_capture(spark, timeline_dir).collect()}
    assert got == {1: "change", 2: None, 3: "heartbeat", 4: None, 5: "heartbeat", 6: "change",
                   7: None, 8: "change", 9: "change", 11: "new_day", 12: "change", 13: None}


def test_catalog_timeline(spark, timeline_dir):
    rows = {(str(r.local_date), r.event_id): r
            for r in archive.event_lifecycle(spark, timeline_dir).collect()}
    a10, b10, a11 = (rows[("2024-01-10", "incident-000001")],
                     rows[("2024-01-10", "incident-000002")],
                     rows[("2024-01-11", "incident-000001")])
    assert (a10.observations, a10.active) == (4, True)
    assert (b10.observations, b10.active) == (2, False)
    assert (a11.observations, a11.active) == (2, False)
    assert len(rows) == 3
    stamps = {str(r.local_date): r for r in archive.catalog_daily_summary(spark, timeline_dir).collect()}
    assert stamps["2024-01-10"].last_archive_run.hour == 5
    assert stamps["2024-01-11"].last_archive_run.hour == 7
    assert (stamps["2024-01-10"].event_count, stamps["2024-01-10"].active_count) == (2, 1)


def test_catalog_change_flags(spark, timeline_dir):
    got = {r.response_id: r.catalog_changed
           for r in archive.catalog_change_detect(spark, timeline_dir).collect()}
    assert [got[i] for i in [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13]] == [
        True, False, False, False, False, True, True, True, True, True, True, False]


def sha_key(seed: str) -> str:
    return "fallback-" + hashlib.sha1(seed.encode("utf-8")).hexdigest()[:16]


def test_event_keys(spark, tmp_path):
    attrs = [
        {"Incident": "007", "ESRI_OID": 5},
        {"Incident": "", "incident": "0"},
        {"Incident": 0, "ESRI_OID": 0},
        {"Incident": None, "FID": 9},
        {},
        {"Address": "1 TEST ST", "TimeCreate": 1700000000000, "MapX": -90.5, "MapY": 30.25},
        {"Address": "x", "MapX": 1.0},
    ]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00",
                                              poll_body([feature(a) for a in attrs]))])
    got = [r.event_id for r in archive.event_key_assign(spark, base).orderBy("pos").collect()]
    assert got == ["incident-007", "incident-0", "oid-0", "oid-9",
                   "fallback-51711a102c772bb6", "fallback-2bc134045d3302ee",
                   sha_key("x|None|1.0|None")]


def test_coordinates(spark, tmp_path):
    points = [(-90.5, 30.25), (180, 90), (181, 0), (-10026713, 3497270), ("12", 3), (None, None)]
    feats = [feature({}, x, y) for x, y in points] + [{"attributes": {}, "geometry": {"x": 1}}]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(feats))])
    rows = archive.coordinates_normalize(spark, base).orderBy("pos").collect()
    got = [(None if r.lat is None else round(r.lat, 6), None if r.lon is None else round(r.lon, 6))
           for r in rows]
    assert got == [(30.25, -90.5), (90.0, 180.0), (0.0, 0.001626), (29.951133, -90.071495),
                   (None, None), (None, None), (None, None)]
    assert [r.units for r in rows][:4] == ["degrees", "degrees", "metres", "metres"]


def test_times(spark, tmp_path):
    values = [1783776528000, 1783776528, "2026-01-15T12:00:00Z", "2026-03-08T02:30:00Z",
              "2026-03-08T03:30:00Z", "2026-11-01T01:30:00Z", "2026-01-15 12:00:00.5",
              None, "", "junk", True]
    feats = [feature({"TimeCreate": v}) for v in values]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(feats))])
    raw = {r.pos: r.raw_ms for r in archive.mixed_time_standardize(spark, base).collect()}
    assert raw[1] == 1783776528000 and raw[7] is None and raw[9] is None and raw[10] is None
    assert raw[6] == 1768478400500
    fixed = {r.pos: r.repaired_ms for r in archive.wall_clock_repair(spark, base).collect()}
    hour = 3_600_000
    assert fixed[0] == 1783794528000 and fixed[1] == 1783794528000
    assert fixed[2] == 1768478400000 + 6 * hour
    assert fixed[3] == 1772937000000 + 5 * hour
    assert fixed[4] == 1772940600000 + 5 * hour
    assert fixed[5] == 1793496600000 + 5 * hour


def test_alias_presence_and_cleaning(spark, tmp_path):
    feats = [feature({"CommonName": None, "commonname": "", "Type": 0, "type": "x",
                      "Address": " \t1  A  ST　"})]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(feats))])
    row = archive.alias_resolve(spark, base).first()
    assert (row.title, row.title_key) == ("0", "Type")
    cleaned = archive.text_clean(spark, base).first()
    assert cleaned.address_clean == "1 A ST"
    assert cleaned.title_clean == "0"


def test_live_extra_and_counts(spark, tmp_path):
    feats = [feature({"Address": "x", "Flag": True, "Note": "", "Depth": 0}),
             feature({"OBJECTID": 3, "Depth": 1.5}),
             feature({"Type": "FLOOD"}, x=None),
             feature({"OBJECTID": 0, "Depth": 2})]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(feats))])
    extra = {r.pos: r.extra for r in views.extra_attribute_pick(spark, base).collect()}
    assert extra == {0: "Depth: 0", 1: "Depth: 1.5", 3: "Depth: 2"}
    counts = views.live_feed_counts(spark, base).first()
    assert (counts.failed, counts.layer_count, counts.located_count) == (False, 4, 3)
    live = {r.pos: r for r in views.live_view(spark, base).collect()}
    assert live[0].title == "x" and live[0].place_text == "x"
    assert live[3].title == "Test Feed" and live[3].id == "7-30.25--90.5"
    assert live[3].place_text == " Test Feed "
    assert live[1].id == "3"
