"""Table-level jobs: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` holds the landed tables as ``<name>.parquet`` (feeds, responses,
layer_metadata, backfill_pages).
"""
