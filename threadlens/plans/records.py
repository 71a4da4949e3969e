"""Jobs that write the stored posts and comments anew: cleaned for the study, or without what was deleted since."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.operators import records
from threadlens.sources.tables import read_table

# Each table's kind of record and its column of text.
TABLES = {"submissions": ("submission", "selftext"), "comments": ("comment", "body")}
CLEAN_COLUMNS = ["id", "retrieved_on", "author", "subreddit", "created", "year", "month", "score"]


def clean_study_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean tables of the study communities' posts and comments, one row per record.

    Writes ``submissions.parquet`` and ``comments.parquet`` with all fields under
    ``out``, a new folder, in folders per mended year; returns the main columns of both.
    """
    out = out or job_dir(spark, "clean_study_records")
    communities, parts = read_table(spark, folder, "communities"), []
    for name, (kind, _) in TABLES.items():
        rows, path = records.clean_records(read_table(spark, folder, name), communities), os.path.join(out, f"{name}.parquet")
        # Rows of a year meet in a few files, and a large year is split among tasks.
        rows.hint("rebalance", F.col("year")).write.partitionBy("year").parquet(path)
        stored = spark.read.schema(rows.schema).parquet(path)
        parts.append(stored.select(F.lit(kind).alias("kind"), *CLEAN_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def honour_deletions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All crawls of posts and comments, without the authors and texts deleted on the site since.

    Writes both tables with all fields under ``out``, a new folder that takes the place
    of the old one: nothing that was deleted remains once the old folder is gone.
    Returns ``kind, id, retrieved_on, author, text`` of every row.
    """
    out = out or job_dir(spark, "honour_deletions")
    parts = []
    for name, (kind, text) in TABLES.items():
        path = os.path.join(out, f"{name}.parquet")
        records.wipe_deleted(read_table(spark, folder, name), text).write.parquet(path)
        parts.append(spark.read.parquet(path).select(F.lit(kind).alias("kind"), "id", "retrieved_on", "author", F.col(text).alias("text")))
    return reduce(DataFrame.unionByName, parts)


# DuckDB statements stating what the jobs above return, over views named after the tables.
CLEAN_STUDY_RECORDS_SQL = r"""
WITH crawls AS (
  SELECT 'submission' AS kind, id, retrieved_on, author, subreddit_id, created_utc, year, month, score FROM submissions
  UNION ALL
  SELECT 'comment', id, retrieved_on, author, subreddit_id, created_utc, year, month, score FROM comments),
latest AS (SELECT DISTINCT * FROM crawls QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY kind, id)),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(created_utc, '-?[0-9]+(\.0+)?')
                 THEN TRY_CAST(split_part(created_utc, '.', 1) AS BIGINT) END AS created FROM latest)
SELECT kind, id, retrieved_on, author, c.subreddit, t.created,
       CASE WHEN t.created IS NULL THEN year ELSE year(make_timestamp(t.created * 1000000)) END AS year,
       CASE WHEN t.created IS NULL THEN month ELSE month(make_timestamp(t.created * 1000000)) END AS month, score
FROM timed t JOIN communities c USING (subreddit_id) WHERE in_study
"""

HONOUR_DELETIONS_SQL = """
WITH crawls AS (
  SELECT 'submission' AS kind, id, retrieved_on, author, selftext AS text FROM submissions
  UNION ALL
  SELECT 'comment', id, retrieved_on, author, body FROM comments),
newest AS (SELECT kind, id, arg_max(author IS NOT DISTINCT FROM '[deleted]', retrieved_on) AS no_author,
                  arg_max(text IS NOT DISTINCT FROM '[deleted]', retrieved_on) AS no_text
           FROM crawls GROUP BY kind, id)
SELECT kind, id, retrieved_on, CASE WHEN no_author THEN '[deleted]' ELSE author END AS author,
       CASE WHEN no_text THEN '[deleted]' ELSE text END AS text
FROM crawls JOIN newest USING (kind, id)
"""
