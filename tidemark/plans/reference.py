"""Reference SQL (DuckDB) stating what some jobs return, kept beside their code.

Each ``<job>.sql`` file in this package is a plain SQL statement over the
landed tables registered as views under their names; the tests run it and
compare its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

REFERENCE_JOBS = ["response_quarantine", "local_date_bucket", "zone_offset_annotate",
                  "day_rollover_detect", "catalog_change_detect", "late_poll_divert",
                  "feed_poll_health"]


def reference_sql(job: str) -> str:
    return (HERE / f"{job}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in REFERENCE_JOBS}
