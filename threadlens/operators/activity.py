"""Who comments how much: yearly counts, top commenter rankings and monthly activity.

Every count is a ``groupBy`` with map-side partial aggregation, so a hot
author (a bot writing a tenth of all comments) collapses to one row per
task before the shuffle.  The top-k step is ``orderBy(...).limit(k)``,
which Spark plans as a per-partition top-k merged in one small task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_seconds
from threadlens.schemas import DELETED_AUTHOR

# The top list is at most k rows, so it is safe to broadcast for k up to this.
BROADCAST_TOP_LIST_LIMIT = 100_000


def yearly_author_counts(comments: DataFrame) -> DataFrame:
    """Comments per (filing year, author); null years and authors are dropped.

    ``[deleted]`` is an ordinary author value here.  Repeated rows count again.
    """
    return (
        comments.where(F.col("year").isNotNull() & F.col("author").isNotNull())
        .groupBy("year", "author")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _active_authors(comments: DataFrame) -> DataFrame:
    return comments.where(
        F.col("year").isNotNull() & F.col("author").isNotNull() & (F.col("author") != F.lit(DELETED_AUTHOR))
    )


def qualifying_totals(comments: DataFrame, yearly_threshold: int = 100, by: tuple[str, ...] = ()) -> DataFrame:
    """Per author (and ``by`` keys), the sum of yearly counts strictly above the threshold."""
    keys = [*by, "author"]
    yearly = _active_authors(comments).groupBy(*keys, "year").agg(F.count(F.lit(1)).alias("n"))
    return (
        yearly.where(F.col("n") > F.lit(yearly_threshold))
        .groupBy(*keys)
        .agg(F.sum("n").alias("total_comments"))
    )


def top_commenters(comments: DataFrame, yearly_threshold: int = 100, k: int = 10) -> DataFrame:
    """The k authors with the most comments, counting only their years above the threshold.

    Ties on the total go to the author first in code-point order; ``rank``
    runs 1 to k.  ``[deleted]`` and null authors and null years are dropped.
    """
    return rank_counts(yearly_author_counts(comments), yearly_threshold, k)


def rank_counts(counts: DataFrame, yearly_threshold: int = 100, k: int = 10) -> DataFrame:
    """The ranking of ``top_commenters`` from counts ``n`` per author and year."""
    kept = counts.where((F.col("author") != F.lit(DELETED_AUTHOR)) & (F.col("n") > F.lit(yearly_threshold)))
    totals = kept.groupBy("author").agg(F.sum("n").alias("total_comments"))
    return rank_rows(totals.orderBy(F.desc("total_comments"), F.asc("author")).limit(k))


def rank_rows(top: DataFrame) -> DataFrame:
    """Number the (at most k) top rows 1..k by total, then author; the window sees only those rows."""
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_comments"), F.asc("author"))).cast("int")
    )
    return ranked.select("rank", "author", "total_comments")


def top_commenters_by_community(
    comments: DataFrame, yearly_threshold: int = 100, k: int = 10
) -> DataFrame:
    """Per community, the k most active authors counting only years above the threshold.

    The window ranks per-author totals, one row per (community, author), so a
    community's task holds its qualifying authors, not its comments.
    """
    totals = qualifying_totals(comments.where(F.col("subreddit").isNotNull()), yearly_threshold, by=("subreddit",))
    w = Window.partitionBy("subreddit").orderBy(F.desc("total_comments"), F.asc("author"))
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("subreddit", "rank", "author", "total_comments")
    )


def comments_by_authors(comments: DataFrame, authors: DataFrame) -> DataFrame:
    """Comments whose author is in ``authors`` (one ``author`` column), matched exactly.

    The author list is a top-k list; its size is checked before it is
    broadcast, and a longer list is joined with a shuffle instead.
    """
    listed = authors.select("author").where(F.col("author").isNotNull()).distinct()
    n = listed.limit(BROADCAST_TOP_LIST_LIMIT + 1).count()
    if n <= BROADCAST_TOP_LIST_LIMIT:
        listed = F.broadcast(listed)
    return comments.join(listed, "author", "left_semi")


def author_month_activity(comments: DataFrame, authors: DataFrame) -> DataFrame:
    """Comments per (calendar month, author) for the listed authors, pooling years.

    Rows with a null year or month are dropped; pairs without comments are absent.
    """
    rows = comments_by_authors(comments, authors).where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("month", "author").agg(F.count(F.lit(1)).alias("n"))


def month_activity_totals(activity: DataFrame) -> DataFrame:
    """Sum ``n`` of the (month, author, n) activity rows per month."""
    return activity.groupBy("month").agg(F.sum("n").alias("n"))


def first_seen(comments: DataFrame) -> DataFrame:
    """Per author: first filing year and month, community of the earliest comment, and number of comments.

    The earliest comment is the one with the smallest creation epoch, ties going to
    the community first in code-point order; comments without a valid creation time
    or community are not candidates.  One grouping by author, merged map-side, so a
    very busy account is reduced inside each task.
    """
    e = epoch_seconds("created_utc")
    filed = F.when(F.col("year").isNotNull() & F.col("month").isNotNull(), F.col("year") * 100 + F.col("month"))
    first_comment = F.when(e.isNotNull() & F.col("subreddit").isNotNull(), F.struct(e.alias("e"), F.col("subreddit")))
    grouped = comments.groupBy("author").agg(
        F.min(filed).alias("_filed"),
        F.min(first_comment).alias("_first"),
        F.count(F.lit(1)).alias("comments"),
    )
    return grouped.select(
        "author",
        (F.col("_filed") / 100).cast("int").alias("first_year"),
        (F.col("_filed") % 100).cast("int").alias("first_month"),
        F.col("_first").getField("subreddit").alias("first_subreddit"),
        "comments",
    )
