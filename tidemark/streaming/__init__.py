"""Structured Streaming forms of the archive jobs.

Each job reads landed responses from a folder of Parquet files with a fixed
schema, processes them in micro-batches and keeps its results in tables
under an output folder. Restarting from the checkpoint resumes where the
last committed batch ended, and every write is keyed so that a replayed
batch adds nothing.
"""
