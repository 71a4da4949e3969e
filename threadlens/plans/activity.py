"""Activity jobs: yearly counts, top commenters and the top commenters' months."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.operators import activity, influence
from threadlens.operators.joins import materialize, salted_join
from threadlens.operators.snapshots import latest_by_key
from threadlens.schemas import DELETED_AUTHOR
from threadlens.sources.files import read_csv, write_csv
from threadlens.sources.tables import read_table, study_filter

TOP_LIST_SCHEMA = "author string"


def yearly_author_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per author and filing year."""
    return activity.yearly_author_counts(read_table(spark, folder, "comments"))


def write_top_list(ranked: DataFrame, path: str) -> None:
    """Write the ranked author names as one headerless CSV part, in rank order, overwriting."""
    write_csv(ranked.orderBy("rank").select("author").coalesce(1), path, mode="overwrite", header=False)


def read_top_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless top list written by ``write_top_list``."""
    return read_csv(spark, path, schema=TOP_LIST_SCHEMA, header=False)


def top_commenters(
    spark: SparkSession, folder: str, yearly_threshold: int = 100, k: int = 10, out: str | None = None
) -> DataFrame:
    """Rank authors by comments, counting only their years above the yearly threshold.

    Writes the ranked names as a headerless CSV (the input of the seasonality
    reports) and returns ``rank, author, total_comments``.  The ranking is
    materialised once by the write and read back, so the returned frame does
    not rescan the comments.
    """
    run = job_dir(spark, "top_commenters")
    out = out or os.path.join(run, "top_list")
    ranked = activity.top_commenters(read_table(spark, folder, "comments"), yearly_threshold, k)
    ranked_path = os.path.join(run, "ranked")
    ranked.write.mode("errorifexists").parquet(ranked_path)
    ranked = spark.read.parquet(ranked_path)
    write_top_list(ranked, out)
    return ranked


def top_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Compute the default top commenters list and read it back from its CSV."""
    out = out or os.path.join(job_dir(spark, "top_commenters"), "top_list")
    top_commenters(spark, folder, out=out)
    return read_top_list(spark, out)


def top_author_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment by an author on the top commenters list, repeats kept."""
    comments = read_table(spark, folder, "comments")
    rows = activity.comments_by_authors(comments, top_list(spark, folder))
    return rows.select("id", "retrieved_on", "author", "year", "month", "score")


def author_month_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Top commenters' comments per calendar month, pooling years: the activity chart table."""
    comments = read_table(spark, folder, "comments")
    return activity.author_month_activity(comments, top_list(spark, folder))


def month_activity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Top commenters' comments per calendar month, summed over authors."""
    return activity.month_activity_totals(author_month_activity(spark, folder))


def top_commenters_by_community(
    spark: SparkSession, folder: str, yearly_threshold: int = 100, k: int = 10
) -> DataFrame:
    """Per study community, the most active commenters above the yearly threshold."""
    comments = study_filter(read_table(spark, folder, "comments"), read_table(spark, folder, "communities"))
    return activity.top_commenters_by_community(comments, yearly_threshold, k)


def _latest_signed_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment once, from its latest crawl, unless that has no author or ``[deleted]``."""
    comments = read_table(spark, folder, "comments")
    latest = latest_by_key(comments.select("id", "retrieved_on", "author", "subreddit", "created_utc", "year", "month"))
    return latest.where(F.col("author").isNotNull() & (F.col("author") != F.lit(DELETED_AUTHOR)))


def author_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """When and where each author first appears: the earliest filing month, the community
    of the earliest comment by creation time, and the author's comment count.

    A comment crawled several times counts once, by its latest crawl.  ``[deleted]``
    and null authors are left out.
    """
    return activity.first_seen(_latest_signed_comments(spark, folder))


def community_newcomer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per study community and filing month: comments, and the share written by authors
    in their first filing month anywhere on the site.

    A comment crawled several times counts once.  The table is read once: both the
    first months and the counts come from the stored latest crawls.  Authors are
    joined to the comments with the salted join, so a very busy account's comments
    are spread over several tasks.
    """
    latest = materialize(_latest_signed_comments(spark, folder))
    first = activity.first_seen(latest).select("author", (F.col("first_year") * 100 + F.col("first_month")).alias("_first"))
    comments = study_filter(latest, read_table(spark, folder, "communities")).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    ).select("id", "author", "subreddit", "year", "month")
    joined = salted_join(comments, first, ["author"], ["id"])
    newcomer = (F.col("year") * 100 + F.col("month")) == F.col("_first")
    counts = joined.groupBy("subreddit", "year", "month").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(newcomer, 1)).alias("newcomer_comments"),
    )
    return counts.withColumn("newcomer_share", F.col("newcomer_comments") / F.col("comments"))


def influential_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Authors by how much they are answered by authors who are themselves answered."""
    return influence.influential_authors(read_table(spark, folder, "comments"), read_table(spark, folder, "submissions"))


# DuckDB statements stating what the jobs above return, over views named after the tables.
YEARLY_AUTHOR_COUNTS_SQL = """
SELECT year, author, count(*) AS n
FROM comments WHERE year IS NOT NULL AND author IS NOT NULL
GROUP BY year, author
"""

TOP_COMMENTERS_SQL = """
WITH yearly AS (
  SELECT author, year, count(*) AS n FROM comments
  WHERE year IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
  GROUP BY author, year),
totals AS (
  SELECT author, CAST(sum(n) AS BIGINT) AS total_comments FROM yearly WHERE n > 100 GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY total_comments DESC, author COLLATE "C") AS INTEGER) AS rank,
       author, total_comments
FROM totals ORDER BY total_comments DESC, author COLLATE "C" LIMIT 10
"""

_TOP_LIST_SQL = f"SELECT author FROM ({TOP_COMMENTERS_SQL})"

TOP_AUTHOR_COMMENTS_SQL = f"""
SELECT id, retrieved_on, author, year, month, score FROM comments
WHERE author IN ({_TOP_LIST_SQL})
"""

AUTHOR_MONTH_ACTIVITY_SQL = f"""
SELECT month, author, count(*) AS n FROM comments
WHERE author IN ({_TOP_LIST_SQL}) AND year IS NOT NULL AND month IS NOT NULL
GROUP BY month, author
"""

MONTH_ACTIVITY_TOTALS_SQL = f"""
SELECT month, CAST(sum(n) AS BIGINT) AS n FROM ({AUTHOR_MONTH_ACTIVITY_SQL}) GROUP BY month
"""

TOP_COMMENTERS_BY_COMMUNITY_SQL = """
WITH yearly AS (
  SELECT subreddit, author, year, count(*) AS n FROM comments
  WHERE year IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
    AND subreddit IN (SELECT subreddit FROM communities WHERE in_study)
  GROUP BY subreddit, author, year),
totals AS (
  SELECT subreddit, author, CAST(sum(n) AS BIGINT) AS total_comments
  FROM yearly WHERE n > 100 GROUP BY subreddit, author),
ranked AS (
  SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit
           ORDER BY total_comments DESC, author COLLATE "C") AS INTEGER) AS rank,
         author, total_comments FROM totals)
SELECT * FROM ranked WHERE rank <= 10
"""

_LATEST_COMMENTS_SQL = """
SELECT DISTINCT id, author, subreddit, created_utc, year, month FROM comments
QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)
"""

AUTHOR_FIRST_SEEN_SQL = f"""
WITH c AS (
  SELECT author, year, month, subreddit,
         CASE WHEN regexp_full_match(created_utc, '-?[0-9]+') THEN TRY_CAST(created_utc AS BIGINT) END AS e
  FROM ({_LATEST_COMMENTS_SQL}) WHERE author IS NOT NULL AND author <> '[deleted]')
SELECT author,
       CAST(min(year * 100 + month) // 100 AS INTEGER) AS first_year,
       CAST(min(year * 100 + month) % 100 AS INTEGER) AS first_month,
       first(subreddit ORDER BY e, subreddit COLLATE "C") FILTER (WHERE e IS NOT NULL AND subreddit IS NOT NULL)
         AS first_subreddit,
       count(*) AS comments
FROM c GROUP BY author
"""

COMMUNITY_NEWCOMER_SHARE_SQL = f"""
WITH f AS ({AUTHOR_FIRST_SEEN_SQL}),
c AS (SELECT author, subreddit, year, month FROM ({_LATEST_COMMENTS_SQL})
      WHERE subreddit IN (SELECT subreddit FROM communities WHERE in_study)
        AND author IS NOT NULL AND author <> '[deleted]' AND year IS NOT NULL AND month IS NOT NULL)
SELECT subreddit, year, month, count(*) AS comments,
       count(*) FILTER (WHERE year * 100 + month = first_year * 100 + first_month) AS newcomer_comments,
       (count(*) FILTER (WHERE year * 100 + month = first_year * 100 + first_month))::DOUBLE / count(*)
         AS newcomer_share
FROM c JOIN f USING (author) GROUP BY ALL
"""
