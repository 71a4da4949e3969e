"""Snapshot jobs: keep the most recent crawl of each comment and each post."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import job_dir
from threadlens.operators.snapshots import upsert_latest
from threadlens.schemas import COMMENT_SCHEMA, POST_SCHEMA
from threadlens.sources.tables import read_table

SUBMISSION_SNAPSHOT_COLUMNS = [
    "id", "retrieved_on", "author", "score", "num_comments", "is_self", "selftext", "subreddit", "year", "month",
]


def latest_comment_snapshots(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert every comment crawl into a snapshot table keyed by id; returns the table."""
    table = table or os.path.join(job_dir(spark, "latest_comment_snapshots"), "table")
    comments = read_table(spark, folder, "comments").select(*COMMENT_SCHEMA.fieldNames())
    return upsert_latest(spark, comments, table)


def latest_submission_snapshots(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Upsert every post crawl (all 39 fields) into a snapshot table keyed by id."""
    table = table or os.path.join(job_dir(spark, "latest_submission_snapshots"), "table")
    posts = read_table(spark, folder, "submissions").select(*POST_SCHEMA.fieldNames())
    return upsert_latest(spark, posts, table).select(*SUBMISSION_SNAPSHOT_COLUMNS)


LATEST_COMMENT_SNAPSHOTS_SQL = """
SELECT DISTINCT * FROM comments QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)
"""

LATEST_SUBMISSION_SNAPSHOTS_SQL = """
SELECT DISTINCT id, retrieved_on, author, score, num_comments, is_self, selftext, subreddit, year, month
FROM submissions QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)
"""
