"""The streamed catalog of a made-up feed: equal to the batch one, and each batch writes only the days it touches."""

from tests.tables import FEED, feature, poll_body, utc, write
from tidemark.plans import archive, inputs
from tidemark.session import checkpoint_root
from tidemark.streaming import catalog

KEY = ["feed_id", "local_date", "event_id", "first_seen", "last_seen", "observations", "active"]


def poll(number, run, *incidents):
    return dict(response_id=number, feed_id=7, run_ts=utc(run), landed_ts=utc("2024-01-20T00:00:00"), http_status=200,
                body=poll_body([feature({"Incident": i}) for i in incidents]))


BATCHES = [[poll(1, "2024-01-10T08:00:00", "1", "2"), poll(2, "2024-01-11T08:00:00", "1")],
           [poll(3, "2024-01-11T09:00:00", "3"), poll(2, "2024-01-11T08:00:00", "1")],
           [poll(4, "2024-01-12T09:00:00"), poll(5, "2024-01-10T07:00:00", "4")]]


def test_batches_touch_only_their_days(spark, tmp_path):
    checkpoint_root(spark)
    base, out = str(tmp_path), str(tmp_path / "out")
    write(spark, base, "feeds", [FEED])
    write(spark, base, "responses", [row for batch in BATCHES for row in batch])
    feeds, landed = inputs.feeds(spark, base), inputs.responses(spark, base)
    for number, batch in enumerate(BATCHES):
        rows = landed.where(landed.response_id.isin([r["response_id"] for r in batch]))
        for _ in range(2):
            catalog.merge_batch(spark, rows, number, feeds, out)
    days = spark.read.parquet(f"{out}/days").orderBy("batch", "local_date").collect()
    assert [(r.batch, r.local_date.day) for r in days] == [(0, 10), (0, 11), (1, 11), (2, 10), (2, 12)]
    final = catalog.final_catalog(spark, out, landed, feeds).select(KEY)
    assert not [f for f in final.inputFiles() if "responses.parquet" in f]
    assert sorted(final.collect()) == sorted(archive.event_lifecycle(spark, base).select(KEY).collect())
