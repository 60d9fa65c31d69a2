"""Write small landed tables for tests (all rows are made up for the tests)."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from tidemark.sources.tables import SCHEMAS

FEED = dict(feed_id=7, feed_key="test_feed", label=" Test Feed ", color=None, enabled=True,
            timezone="America/Chicago", service_url="https://layer.example.test/0",
            layer_id=0, poll_seconds=600)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def poll_body(features) -> str:
    return json.dumps({"objectIdFieldName": "OBJECTID", "features": features})


def feature(attributes, x=-90.5, y=30.25):
    geometry = None if x is None else {"x": x, "y": y}
    return {"attributes": attributes, "geometry": geometry}


def write(spark, base, name, rows):
    schema = SCHEMAS[name]
    df = spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
    df.write.mode("overwrite").parquet(f"{base}/{name}.parquet")


def write_responses(spark, base, bodies, feeds=(FEED,)):
    """bodies: list of (run_ts text, body); response ids follow list order."""
    rows = []
    for i, (ts, body) in enumerate(bodies, start=1):
        run = utc(ts)
        rows.append(dict(response_id=i, feed_id=FEED["feed_id"], run_ts=run, landed_ts=run,
                         http_status=200, body=body))
    write(spark, base, "responses", rows)
    write(spark, base, "feeds", list(feeds))
    return str(base)
