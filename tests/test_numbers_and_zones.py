"""How numbers are compared and printed, and times in any session zone."""

import hashlib

from tests.tables import feature, poll_body, write_responses
from tidemark.plans import archive, views


def test_changes_in_any_digit(spark, tmp_path):
    values = ["-90.07150523456781", "-90.07150523456789", "1", "1.0", "1e0", "1e30", "1e30", "1.5e-7", "0.00000015",
              "9007199254740993", "9007199254740992", "true", "\"1\""]
    bodies = [(f"2024-01-10T{7 + k:02d}:00:00", f'{{"features":[{{"attributes":{{"OBJECTID":1,"v":{v}}}}}]}}') for k, v in enumerate(values)]
    base = write_responses(spark, tmp_path, bodies)
    rows = archive.snapshot_change_detect(spark, base).orderBy("response_id").collect()
    assert [r.changed for r in rows] == [True, True, True, False, False, True, False, True, False, True, True, True, True]


def test_numbers_inside_nested_values(spark, tmp_path):
    values = ['{"a":1.0,"b":"1.0"}', '{"b":"1.0","a":1e0}', '{"a":1,"b":"1.0"}', '{"a":1,"b":"1"}', '[{"a":[-0.5,true]}]', '[{"a":[-5e-1,true]}]',
              '[{"a":[-5e-1,false]}]', r'["\"1.0",1.0]', r'["\"1.0",1]', r'["\"1",1]']
    bodies = [(f"2024-01-10T{7 + k:02d}:00:00", f'{{"features":[{{"attributes":{{"OBJECTID":1,"v":{v}}}}}]}}') for k, v in enumerate(values)]
    base = write_responses(spark, tmp_path, bodies)
    rows = archive.snapshot_change_detect(spark, base).orderBy("response_id").collect()
    assert [r.changed for r in rows] == [True, False, False, True, True, False, True, True, False, True]


def test_order_of_reports_and_keys_is_no_change(spark, tmp_path):
    one, two = feature({"OBJECTID": 1, "a": "x"}), feature({"a": "x", "OBJECTID": 2})
    swapped = feature({"a": "x", "OBJECTID": 1})
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body([one, two])),
                                             ("2024-01-10T13:00:00", poll_body([two, swapped])),
                                             ("2024-01-10T14:00:00", poll_body([two, swapped, two]))])
    assert [r.changed for r in archive.snapshot_change_detect(spark, base).orderBy("response_id").collect()] == [True, False, True]
    ranks = archive.snapshot_canonical_order(spark, base).filter("response_id = 3").orderBy("canonical_rank").collect()
    assert [(r.event_id, r.pos) for r in ranks] == [("oid-1", 1), ("oid-2", 0), ("oid-2", 2)]


def test_numbers_in_hashed_keys(spark, tmp_path):
    seeds = {
        '"TimeCreate":0.00001,"MapX":12345678901234567890123456789,"MapY":1.5e30': "None|1e-05|12345678901234567890123456789|1.5e+30",
        '"TimeCreate":0.00025,"MapX":1.0,"MapY":-90.07150523456781': "None|0.00025|1.0|-90.07150523456781",
        '"Address":true,"TimeCreate":123456789.5,"MapX":0,"MapY":"0"': "True|123456789.5|0|0",
        '"TimeCreate":1e16,"MapX":10000000.25': "None|1e+16|10000000.25|None",
    }
    body = '{"features":[' + ",".join(f'{{"attributes":{{{a}}}}}' for a in seeds) + "]}"
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", body)])
    got = [r.event_id for r in archive.event_key_assign(spark, base).orderBy("pos").collect()]
    assert got == ["fallback-" + hashlib.sha1(s.encode()).hexdigest()[:16] for s in seeds.values()]


def test_live_reports(spark, tmp_path):
    reports = [feature({"TimeCreate": 1773100000000, "Address": "here"}, 0.0005, 0.0002),
               feature({"TimeCreate": 1773100000, "FID": 4, "Depth": 0.00025}), feature({"FID": 5, "TimeCreate": 1773190000000, "Big": 1e30})]
    base = write_responses(spark, tmp_path, [("2024-01-10T12:00:00", poll_body(reports))])
    rows = views.live_view(spark, base).orderBy("pos").collect()
    assert [(r.id, r.extra, r.rank) for r in rows] == [("7-0.0002-0.0005", "", 2), ("4", "FID: 4", 3), ("5", "FID: 5", 1)]
    assert [(r.pos, r.rank) for r in views.live_recency_rank(spark, base).orderBy("rank").collect()] == [(2, 1), (0, 2), (1, 3)]
    found = views.report_lookup(spark, base).select("id", "feed_id", "pos", "rank").collect()
    assert sorted(map(tuple, found)) == [("4", 7, 1, 3), ("5", 7, 2, 1), ("7-0.0002-0.0005", 7, 0, 2)]


def test_export_times_in_a_zone_with_daylight_saving(spark, tmp_path):
    reports = [feature({"TimeCreate": "2026-03-08T00:30:00Z"}), feature({"TimeCreate": "soon"}), feature({})]
    base = write_responses(spark, tmp_path, [("2026-03-08T02:30:00.000123", poll_body(reports)),
                                             ("2026-11-01T18:05:09", poll_body([feature({"TimeCreate": "2026-11-01T12:05:09"})]))])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = archive.time_export_columns(spark, base).orderBy("response_id", "pos").collect()
            assert [(r.run_iso, r.run_second) for r in rows[2:]] == [
                ("2026-03-08T02:30:00.000123Z", "2026-03-08 02:30:00"), ("2026-11-01T18:05:09.000000Z", "2026-11-01 18:05:09")]
            assert [r.local_text for r in rows] == ["3/8/2026, 12:30:00 AM", "soon", "", "11/1/2026, 12:05:09 PM"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
