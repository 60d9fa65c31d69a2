"""A feature layer as a Spark data source: one task reads one page of one query.

``spark.read.format("feature_layer")`` asks a layer's query address for the number of rows and
then reads the pages on the executors, each as the service sent it. How a request is sent is
up to the caller: ``register_layer_source`` takes a function from an address to the text of
its answer. It is pickled to the executors, so it can add credentials, wait between tries, or
read recorded pages from files.

Options: ``queries`` is JSON text, an array of objects with feed_id, service_url, layer_id, and
optionally field_tested (a time field to look back over). ``run_ts`` is the run's instant in
ISO form, and ``page_rows`` the rows asked for at once. The rows are those of the
``backfill_pages`` table, so every backfill job can read them. A page whose request failed
keeps its row with the answer, or none, as its body.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from urllib.parse import urlencode

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from tidemark.sources.tables import BACKFILL_PAGES_SCHEMA

LOOKBACK_DAYS = 30
PAGE_ROWS = 2000


@dataclass
class Page(InputPartition):
    """One page to read: the number of the row it returns, its query, and its first row."""

    number: int
    query: dict
    where: str
    offset: int


def where_clause(field: str | None, run_ts: datetime) -> str:
    """All rows, or those whose time field lies in the days before the run, cut to whole seconds."""
    if field is None:
        return "1=1"
    first, last = (t.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S") for t in (run_ts - timedelta(days=LOOKBACK_DAYS), run_ts))
    return f"{field} >= TIMESTAMP '{first}' AND {field} <= TIMESTAMP '{last}'"


def query_address(query: dict, where: str, **parameters) -> str:
    """The address of a layer query for rows that meet the condition."""
    return f"{query['service_url'].rstrip('/')}/{query['layer_id']}/query?" + urlencode({"f": "json", "where": where, **parameters})


class LayerReader(DataSourceReader):
    """Plans one partition a page from the row count, and reads it on an executor."""

    def __init__(self, fetch: Callable[[str], str | None], options: dict[str, str]):
        self.fetch = fetch
        self.queries = json.loads(options["queries"])
        self.run_ts = datetime.fromisoformat(options["run_ts"])
        self.page_rows = int(options.get("page_rows", PAGE_ROWS))

    def _rows(self, query: dict, where: str) -> int:
        """How many rows meet the condition; 0 if the layer doesn't tell, which leaves one page."""
        try:
            return int(json.loads(self.fetch(query_address(query, where, returnCountOnly="true")))["count"])
        except (OSError, TypeError, ValueError, KeyError):
            return 0

    def partitions(self) -> list[Page]:
        pages = []
        for query in self.queries:
            where = where_clause(query.get("field_tested"), self.run_ts)
            for offset in range(0, max(1, self._rows(query, where)), self.page_rows):
                pages.append(Page(len(pages) + 1, query, where, offset))
        return pages

    def read(self, page: Page) -> Iterator[tuple]:
        field = page.query.get("field_tested")
        order = {"orderByFields": f"{field} DESC"} if field else {}
        address = query_address(page.query, page.where, outFields="*", returnGeometry="true", outSR=4326,
                                resultOffset=page.offset, resultRecordCount=self.page_rows, **order)
        try:
            body = self.fetch(address)
        except OSError:
            body = None
        kind = "time_filtered_lookback" if field else "current_live_layer"
        yield page.number, page.query["feed_id"], self.run_ts, kind, field, page.where, page.offset, self.page_rows, body


def register_layer_source(spark: SparkSession, fetch: Callable[[str], str | None], name: str = "feature_layer") -> None:
    """Make the source known to the session, with the function that sends its requests."""

    class LayerSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            return BACKFILL_PAGES_SCHEMA

        def reader(self, schema: StructType) -> DataSourceReader:
            return LayerReader(fetch, self.options)

    spark.dataSource.register(LayerSource)
