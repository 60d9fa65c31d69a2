"""tidemark: Spark jobs for archives of snapshot-only incident feeds.

Map layers that publish only their current reports leave no history unless
someone polls them. tidemark turns the landed poll responses of many such feeds
into clean reports, a change-only snapshot log, per-day event lifecycles,
deduplicated backfills and live and archived views, all as DataFrame jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
