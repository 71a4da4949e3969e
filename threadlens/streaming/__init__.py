"""Structured Streaming variants of the incremental jobs.

Each job reads comments as a stream, keeps its progress in a checkpoint
folder so that a restart resumes where it stopped, and writes through a
sink that is exactly-once across restarts: the file sink's commit log, or
``foreachBatch`` into a snapshot table whose upsert gives the same rows when
a batch is replayed.
"""
