"""DataFrame operators: reports, snapshots, catalogs, backfills, views and audits."""
