"""Per-table score reports: text vs link posts, standout rows, posting-time activity
and a per-community yearly overview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_seconds, iso_weekday, utc_hour
from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.summaries import mean_or_null


def flag_score(submissions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows, score total and ``total / rows`` per ``is_self`` value (and ``by`` keys).

    Null scores count in the row total, so they lower the average; rows with
    a null key are not reported.
    """
    keys = [*by, "is_self"]
    rows = submissions
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("score").alias("total_score"),
    ).withColumn("avg_score", mean_or_null(F.col("total_score"), F.col("n")))


def table_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Whole-table means of ``columns``, each over its own non-null values (one aggregate row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def above_means(df: DataFrame, columns: Sequence[str] = ("score", "gilded")) -> DataFrame:
    """Rows strictly above the table's mean on every column; a null fails.

    The means are one aggregate row, inlined as literals into the filter.
    """
    means = table_means(df, columns)
    cond = F.lit(True)
    for c in columns:
        m = means[c]
        cond = cond & (F.col(c) > F.lit(m)) if m is not None else F.lit(False)
    return df.where(cond)


def posting_time_activity(submissions: DataFrame) -> DataFrame:
    """Posts, mean score and mean comment count per UTC hour and ISO weekday."""
    e = epoch_seconds("created_utc")
    rows = submissions.select(e.alias("_e"), "score", "num_comments").where(F.col("_e").isNotNull())
    return rows.groupBy(iso_weekday("_e").alias("day"), utc_hour("_e").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("mean_score"),
        F.avg("num_comments").alias("mean_num_comments"),
    )


def community_year_overview(submissions: DataFrame, comments: DataFrame, communities: DataFrame) -> DataFrame:
    """Posts, comments, their mean scores and controversial comments per community id and year.

    Grouping is by ``subreddit_id``, so letter-case variants of a name fall
    together; the name comes from ``communities``.
    """
    posts = (
        submissions.where(F.col("year").isNotNull())
        .groupBy("subreddit_id", "year")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_post_score"))
    )
    comms = (
        comments.where(F.col("year").isNotNull())
        .groupBy("subreddit_id", "year")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.avg("score").alias("mean_comment_score"),
            F.count(F.when(F.col("controversiality") == 1, 1)).alias("controversial_comments"),
        )
    )
    names = broadcast_if_small(communities.select("subreddit_id", "subreddit"))
    both = posts.join(comms, ["subreddit_id", "year"], "full")
    return both.join(names, "subreddit_id", "left").select(
        "subreddit_id",
        "subreddit",
        "year",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("long").alias("comments"),
        "mean_post_score",
        "mean_comment_score",
        F.coalesce("controversial_comments", F.lit(0)).cast("long").alias("controversial_comments"),
    )
