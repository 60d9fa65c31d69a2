"""What must hold over all landed tables, clean or odd."""

import pytest
from pyspark.sql import functions as F

from tidemark.plans import archive, backfill, history, views


@pytest.fixture(params=["small_dir", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


def test_every_response_is_a_poll_or_a_failure(spark, base):
    landed = spark.read.parquet(f"{base}/responses.parquet").dropDuplicates(["response_id"])
    rows = archive.response_quarantine(spark, base).join(landed.select("response_id", "body"), "response_id").collect()
    assert len(rows) == landed.count()
    for row in rows:
        start = None if row.body is None else row.body.strip()[:9]
        assert (row.error_kind == "missing") == (start is None)
        assert row.is_poll == (row.error_kind is None)
        if start == '{"error":':
            assert row.error_kind == "service"
        if start is not None and not start.startswith("{"):
            assert row.error_kind == "unparsable"


def test_every_report_is_counted_once(spark, base):
    reports = archive.response_flatten(spark, base).filter("pos is not null").count()
    events = archive.event_lifecycle(spark, base)
    assert events.agg(F.sum("observations")).first()[0] == reports
    assert events.filter("first_seen > last_seen").count() == 0
    assert archive.event_key_assign(spark, base).count() == reports


def test_no_capture_is_overdue(spark, base):
    days = history.feed_capture_gaps(spark, base).collect()
    assert days and all(r.overdue_polls == 0 and r.captures > 0 for r in days)
    kept = archive.snapshot_capture(spark, base).join(archive.snapshot_change_detect(spark, base).select("response_id", "changed"), "response_id")
    assert kept.filter("changed != (reason <=> 'change') or captured != (reason is not null)").count() == 0


def test_backfill_counts_agree(spark, base):
    union = backfill.time_probe_union(spark, base)
    kept = backfill.dedupe_keep_first(spark, base)
    counts = backfill.backfill_reconcile(spark, base).agg(F.sum("before_dedupe"), F.sum("unique_count")).first()
    assert tuple(counts) == (union.count(), kept.count())
    assert kept.join(union, ["page_id", "pos"], "left_anti").count() == 0


def test_live_ranks_follow_time(spark, base):
    rows = views.live_recency_rank(spark, base).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-(r.time_ms or 0), r.feed_id, r.pos) for r in rows]
    assert order == sorted(order)
