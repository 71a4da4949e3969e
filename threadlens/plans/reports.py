"""Score reports over posts and comments: community means and quartiles, histograms,
time parts, text vs link posts, standout rows, the quarterly controversy summary."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.functions.time import epoch_seconds, iso_weekday, utc_hour, utc_timestamp, year_month
from threadlens.operators import posts as post_ops
from threadlens.operators.joins import broadcast_if_small, materialize, salted_join
from threadlens.operators import summaries, threads
from threadlens.sources.files import read_json, write_csv, write_json
from threadlens.sources.tables import read_table, study_filter

OUTLIER_COMMUNITY = "quietclocks"
QUARTILE_PROBS = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("Q1", "Median", "Q3")


def study_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions of the study communities."""
    return study_filter(read_table(spark, folder, "submissions"), read_table(spark, folder, "communities"))


def timed_posts(posts: DataFrame) -> DataFrame:
    """Posts with a valid ``created_utc``, with ``ts`` as UTC wall-clock time."""
    e = epoch_seconds("created_utc")
    return posts.withColumn("_e", e).where(F.col("_e").isNotNull()).withColumn("ts", utc_timestamp(F.col("_e")))


def timed_study_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Study-community posts with a valid ``created_utc``, with ``ts`` as UTC wall-clock time."""
    return timed_posts(study_posts(spark, folder))


def comment_post_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment row paired with every row of its post."""
    return threads.comment_post_pairs(read_table(spark, folder, "comments"), read_table(spark, folder, "submissions"))


def quarterly_controversy(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarterly means of comment score, post score and post comment count, by controversy class.

    Writes each class as its own JSONL folder (``controversial`` and
    ``non_controversial``) and returns both classes.
    """
    comments = study_filter(read_table(spark, folder, "comments"), read_table(spark, folder, "communities"))
    summary = threads.quarterly_controversy(comments, read_table(spark, folder, "submissions"))
    out = out or job_dir(spark, "quarterly_controversy")
    stored = os.path.join(out, "summary")
    summary.write.mode("overwrite").parquet(stored)
    summary = spark.read.parquet(stored)
    for flag, name in ((True, "controversial"), (False, "non_controversial")):
        part = summary.where(F.col("controversial") == flag).drop("controversial")
        write_json(part, os.path.join(out, name), n_files=1)
    return summary


def monthly_mean_score(spark: SparkSession, folder: str) -> DataFrame:
    """Mean post score per study community and UTC calendar month of posting."""
    return monthly_means(timed_study_posts(spark, folder))


def monthly_means(posts: DataFrame) -> DataFrame:
    """Mean score per community and UTC calendar month of timed posts."""
    return posts.groupBy("subreddit", year_month("ts").alias("year_month")).agg(
        F.count("score").alias("n"), F.avg("score").alias("mean_score")
    )


def yearly_quartiles(posts: DataFrame, approximate: bool = False) -> DataFrame:
    """Five-number summary per community and UTC year of timed posts, over the full grid.

    The posts are read once: what is stored of them, the count of every score per
    community and year (or, for ``approximate``, the sketches' results), gives
    both the grid and the quartiles.
    """
    rows = posts.select(F.col("subreddit").alias("Subreddit"), F.year("ts").alias("Year"), "score")
    keys, quartiles = ["Subreddit", "Year"], (QUARTILE_PROBS, QUARTILE_NAMES)
    if approximate:
        stored = stats = materialize(summaries.approx_quantiles(rows, keys, "score", *quartiles))
    else:
        stored = materialize(summaries.value_counts(rows, keys, "score"))
        stats = summaries.quantiles_of_counts(stored, keys, "score", *quartiles)
    grid = summaries.dense_grid(stored, *keys)
    return grid.join(stats, keys, "left").select(*keys, "Min", *QUARTILE_NAMES, "Max")


def write_sorted_report(report: DataFrame, path: str, keys: list[str]) -> None:
    """Write a small report as one CSV part with a header, sorted by ``keys``."""
    write_csv(report.orderBy(*keys).coalesce(1), path, mode="overwrite", header=True)


def yearly_score_quartiles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Exact five-number summary of post scores per study community and UTC year, over the full grid.

    Writes the report as CSV with a header, sorted by community then year.
    """
    out = out or job_dir(spark, "yearly_score_quartiles")
    return write_yearly_quartiles(timed_study_posts(spark, folder), out)


def write_yearly_quartiles(posts: DataFrame, out: str) -> DataFrame:
    """Write the yearly quartiles of timed posts as one sorted CSV under ``out`` and return them."""
    report = materialize(yearly_quartiles(posts))
    write_sorted_report(report, os.path.join(out, "report"), ["Subreddit", "Year"])
    return report


def approx_yearly_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Five-number summary with sketch quantiles (rank error 0.1%), for very large cells."""
    return yearly_quartiles(timed_study_posts(spark, folder), approximate=True)


def score_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Comment scores counted in equal-width bins between the smallest and largest score."""
    return summaries.equal_width_histogram(read_table(spark, folder, "comments"), "score", bins)


def created_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """UTC timestamp, hour, ISO weekday, year and year-month of each comment's creation time."""
    comments = read_table(spark, folder, "comments").select("id", "retrieved_on", "created_utc")
    once = comments.dropDuplicates(["id", "retrieved_on"])
    e = epoch_seconds("created_utc")
    ts = utc_timestamp(e)
    return once.select(
        "id",
        "retrieved_on",
        ts.alias("ts"),
        utc_hour(e).alias("hour"),
        iso_weekday(e).alias("day"),
        F.year(ts).alias("year"),
        year_month(ts).alias("year_month"),
    )


def self_post_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, score total and average score of text posts and of link posts."""
    return post_ops.flag_score(read_table(spark, folder, "submissions")).select(
        "is_self", "n", "total_score", "avg_score"
    )


def self_post_score_by_community(spark: SparkSession, folder: str) -> DataFrame:
    """Text vs link post scores per community and filing year."""
    return post_ops.flag_score(read_table(spark, folder, "submissions"), by=("subreddit", "year")).select(
        "subreddit", "year", "is_self", "n", "total_score", "avg_score"
    )


def standout_authors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Post and comment rows above their own table's mean score and mean gilding.

    Writes each table's kept rows as a JSONL folder, overwriting.
    """
    out = out or job_dir(spark, "standout_authors")
    parts = []
    for table, kind in (("submissions", "submission"), ("comments", "comment")):
        kept = post_ops.above_means(read_table(spark, folder, table)).select("author", "score", "gilded")
        path = os.path.join(out, table)
        write_json(kept, path, mode="overwrite")
        stored = spark.read.schema("author string, score bigint, gilded bigint").json(path)
        parts.append(stored.select(F.lit(kind).alias("kind"), "author", "score", "gilded"))
    return parts[0].unionByName(parts[1])


def hourly_weekday_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mean outcomes per UTC hour of day and ISO weekday."""
    return post_ops.posting_time_activity(read_table(spark, folder, "submissions")).select(
        "day", "hour", "posts", "mean_score", "mean_num_comments"
    )


def community_year_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, comments, mean scores and controversial comments per community and filing year."""
    return post_ops.community_year_overview(
        read_table(spark, folder, "submissions"),
        read_table(spark, folder, "comments"),
        read_table(spark, folder, "communities"),
    )


def score_timeline(spark: SparkSession, folder: str, exclude: str | None = OUTLIER_COMMUNITY) -> DataFrame:
    """Points (id, ts, score, subreddit) of study-community posts, optionally without one community."""
    return timeline_points(timed_study_posts(spark, folder), exclude)


def timeline_points(posts: DataFrame, exclude: str | None = OUTLIER_COMMUNITY) -> DataFrame:
    """Points (id, ts, score, subreddit) of timed posts, optionally without one community."""
    rows = posts if exclude is None else posts.where(F.col("subreddit") != F.lit(exclude))
    return rows.select("id", "ts", "score", "subreddit")


def score_timeline_monthly(
    spark: SparkSession, folder: str, exclude: str | None = OUTLIER_COMMUNITY
) -> DataFrame:
    """Timeline points with their community's mean score in the same UTC month.

    The monthly means are one row per community and month; they are
    materialized and broadcast when their row count is within the limit.
    """
    points = score_timeline(spark, folder, exclude).withColumn("year_month", year_month("ts"))
    means = monthly_mean_score(spark, folder).select(
        "subreddit", "year_month", F.col("mean_score").alias("monthly_mean")
    )
    means = broadcast_if_small(materialize(means))
    return points.join(means, ["subreddit", "year_month"], "left").select(
        "id", "ts", "score", "subreddit", "year_month", "monthly_mean"
    )


def monthly_controversy_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of controversial comments per study community and filing month.

    ``rated`` counts comments whose controversiality is 0 or 1; ``rate`` is
    the controversial share of those (null when none is rated).  Each comment
    counts once, from its latest crawl.
    """
    latest = read_table(spark, folder, "comments").groupBy("id").agg(
        F.max_by(F.struct("subreddit", "year", "month", "controversiality"), "retrieved_on").alias("latest")
    )
    comments = study_filter(latest.select("latest.*"), read_table(spark, folder, "communities"))
    rows = comments.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    return rows.groupBy("subreddit", "year", "month").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(F.col("controversiality").isin(0, 1), 1)).alias("rated"),
        F.count(F.when(F.col("controversiality") == 1, 1)).alias("controversial"),
    ).withColumn("rate", summaries.mean_or_null(F.col("controversial"), F.col("rated")))


# Upper edges, in hours, of the reply-delay classes; the last class is open-ended.
DELAY_EDGES_HOURS = (1, 6, 24, 168)
DELAY_LABELS = ("under_0h", "0_1h", "1_6h", "6_24h", "1_7d", "over_7d")


def comment_delay_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its post each study-community comment was written, in delay classes.

    The post's creation time comes from its latest crawl (one row per post),
    so a post crawled often still pairs once with each comment; comments of
    very large threads are spread over several tasks by the salted join.
    Each comment counts once, from its latest crawl.  Negative delays (comment
    clocks ahead of the post) form their own class.
    """
    crawls = read_table(spark, folder, "comments").groupBy("id").agg(
        F.max_by(F.struct("subreddit", "link_id", "created_utc", "retrieved_on"), "retrieved_on").alias("latest")
    )
    comments = study_filter(crawls.select("id", "latest.*"), read_table(spark, folder, "communities"))
    c = comments.select(
        "subreddit", threads.post_id_of("link_id").alias("post_id"),
        epoch_seconds("created_utc").alias("c_e"), F.col("id").alias("comment_id"), "retrieved_on",
    ).where(F.col("post_id").isNotNull() & F.col("c_e").isNotNull())
    posts = read_table(spark, folder, "submissions").select(
        F.col("id").alias("post_id"), "retrieved_on", epoch_seconds("created_utc").alias("p_e")
    )
    latest = posts.groupBy("post_id").agg(F.max_by("p_e", "retrieved_on").alias("p_e")).where(F.col("p_e").isNotNull())
    pairs = salted_join(c, latest, ["post_id"], ["comment_id", "retrieved_on"])
    delay = (F.col("c_e") - F.col("p_e")) / 3600.0
    bucket = F.when(delay < 0, F.lit(DELAY_LABELS[0]))
    for edge, label in zip(DELAY_EDGES_HOURS, DELAY_LABELS[1:]):
        bucket = bucket.when(delay < edge, F.lit(label))
    bucket = bucket.otherwise(F.lit(DELAY_LABELS[-1]))
    return pairs.groupBy("subreddit", bucket.alias("delay")).agg(F.count(F.lit(1)).alias("n"))


def thread_reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Comments per community and depth in their thread (1 = a direct reply to the post).

    Each comment counts once, from its latest crawl; comments whose parent
    chain does not reach a post have a null depth.
    """
    depths = threads.reply_depths(read_table(spark, folder, "comments"))
    return depths.groupBy("subreddit", "depth").agg(F.count(F.lit(1)).alias("comments"))


def discussion_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Every discussion in reading order, with each comment's depth and the replies it set off."""
    return threads.discussion_threads(read_table(spark, folder, "comments"))


def troublemakers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Authors of controversial comments in the study communities, also written as JSON lines.

    Each comment counts once, from its latest crawl; the share is over all the
    author's comments there.  Comments without a known author are left out.
    """
    latest = read_table(spark, folder, "comments").groupBy("id").agg(
        F.max_by(F.struct("subreddit", "author", "controversiality"), "retrieved_on").alias("latest")
    )
    kept = study_filter(latest.select("latest.*"), read_table(spark, folder, "communities"))
    kept = kept.where("author is not null and author <> '[deleted]'")
    counts = kept.groupBy("author").agg(
        F.count_if(F.col("controversiality") == 1).alias("controversial_comments"), F.count("*").alias("comments")
    ).where("controversial_comments > 0")
    rows = counts.withColumn("controversial_share", F.col("controversial_comments") / F.col("comments"))
    out = out or os.path.join(job_dir(spark, "troublemakers"), "authors")
    write_json(rows, out)
    return read_json(spark, out, schema=rows.schema)


def discussion_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How complete posts and comments are per community and filing year.

    Posts and comments count once per id, from their latest crawl.  Comments are
    counted per post before they meet the posts, so a large thread is one row.
    ``held_comments`` belong to the posts of the row, ``orphan_comments`` to no
    known post.
    """
    names = read_table(spark, folder, "communities").select("subreddit_id", "subreddit")
    posts = read_table(spark, folder, "submissions").groupBy(F.col("id").alias("post_id")).agg(
        F.max_by(F.struct("subreddit_id", "year", "num_comments"), "retrieved_on").alias("post")
    )
    comments = read_table(spark, folder, "comments").groupBy("id").agg(
        F.max_by(F.struct("subreddit_id", "year", "link_id"), "retrieved_on").alias("latest")
    ).select("latest.*")
    threads_ = comments.groupBy(threads.post_id_of("link_id").alias("post_id"), "subreddit_id", "year").agg(
        F.count("*").alias("comments")
    )
    held = threads_.groupBy("post_id").agg(F.sum("comments").alias("held_comments"))
    zero = F.lit(0).cast("long")
    by_post = posts.join(held, "post_id", "left").select(
        "post.subreddit_id", "post.year", F.lit(1).alias("posts"), F.col("post.num_comments").alias("stated_comments"),
        "held_comments", zero.alias("comments"), zero.alias("orphan_comments"),
    )
    by_thread = threads_.join(posts.select("post_id", F.lit(True).alias("known")), "post_id", "left").select(
        "subreddit_id", "year", zero.alias("posts"), zero.alias("stated_comments"), zero.alias("held_comments"), "comments",
        F.when(F.col("known").isNull(), F.col("comments")).alias("orphan_comments"),
    )
    counted = ["posts", "stated_comments", "held_comments", "comments", "orphan_comments"]
    totals = by_post.unionByName(by_thread).where("year is not null").groupBy("subreddit_id", "year").agg(
        *[F.coalesce(F.sum(name), zero).alias(name) for name in counted]
    )
    return totals.join(names, "subreddit_id", "left").select("subreddit_id", "year", "subreddit", *counted)


# DuckDB statements stating what the jobs above return, over views named after the tables.
_EPOCH = "CASE WHEN regexp_full_match(created_utc, '-?[0-9]+') THEN TRY_CAST(created_utc AS BIGINT) END"
_STUDY = "subreddit IN (SELECT subreddit FROM communities WHERE in_study)"
_TIMED_POSTS = f"""
SELECT *, make_timestamp(e * 1000000) AS ts FROM (
  SELECT *, {_EPOCH} AS e FROM submissions WHERE {_STUDY}) WHERE e IS NOT NULL
"""

COMMENT_POST_JOIN_SQL = """
SELECT c.id AS comment_id, c.retrieved_on AS comment_retrieved_on, c.score AS comment_score,
       c.subreddit, c.year, c.month, c.controversiality,
       s.id AS post_id, s.retrieved_on AS post_retrieved_on, s.score AS post_score, s.num_comments
FROM comments c JOIN submissions s
  ON starts_with(c.link_id, 't3_') AND s.id = substr(c.link_id, 4)
"""

QUARTERLY_CONTROVERSY_SQL = f"""
SELECT c.controversiality = 1 AS controversial, CAST(c.year AS VARCHAR) AS year,
       CAST((c.month + 2) // 3 AS BIGINT) AS quarter, c.subreddit,
       sum(c.score)::DOUBLE / nullif(count(c.score), 0) AS tot_comment_score,
       sum(s.score)::DOUBLE / nullif(count(s.score), 0) AS avg_submission_score,
       sum(s.num_comments)::DOUBLE / nullif(count(s.num_comments), 0) AS avg_num_comments
FROM comments c JOIN submissions s
  ON starts_with(c.link_id, 't3_') AND s.id = substr(c.link_id, 4)
WHERE c.{_STUDY} AND c.year IS NOT NULL AND c.month IS NOT NULL AND c.controversiality IN (0, 1)
GROUP BY ALL
"""

MONTHLY_MEAN_SCORE_SQL = f"""
SELECT subreddit, strftime(ts, '%Y-%m') AS year_month, count(score) AS n, avg(score) AS mean_score
FROM ({_TIMED_POSTS}) GROUP BY ALL
"""

YEARLY_SCORE_QUARTILES_SQL = f"""
WITH k AS (SELECT subreddit AS Subreddit, CAST(year(ts) AS INTEGER) AS Year, score FROM ({_TIMED_POSTS})),
grid AS (SELECT * FROM (SELECT DISTINCT Subreddit FROM k) CROSS JOIN (SELECT DISTINCT Year FROM k)),
st AS (SELECT Subreddit, Year, min(score)::DOUBLE AS Min,
              quantile_cont(score, 0.25) AS Q1, quantile_cont(score, 0.5) AS Median,
              quantile_cont(score, 0.75) AS Q3, max(score)::DOUBLE AS Max
       FROM k WHERE score IS NOT NULL GROUP BY ALL)
SELECT grid.Subreddit, grid.Year, Min, Q1, Median, Q3, Max FROM grid LEFT JOIN st USING (Subreddit, Year)
"""

SCORE_HISTOGRAM_SQL = """
WITH v AS (SELECT score::DOUBLE AS x FROM comments WHERE score IS NOT NULL),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
bw AS (SELECT lo, (hi - lo) / 10 AS w FROM b),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower,
                lo + i * w AS upper FROM bw, range(1, 11) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= lower AND (x < upper OR (bin = 10 AND x <= upper))) AS n
FROM bins
"""

CREATED_TIME_PARTS_SQL = f"""
SELECT id, retrieved_on, make_timestamp(e * 1000000) AS ts,
       CAST(hour(make_timestamp(e * 1000000)) AS INTEGER) AS hour,
       CAST(isodow(make_timestamp(e * 1000000)) AS INTEGER) AS day,
       CAST(year(make_timestamp(e * 1000000)) AS INTEGER) AS year,
       strftime(make_timestamp(e * 1000000), '%Y-%m') AS year_month
FROM (SELECT DISTINCT id, retrieved_on, {_EPOCH} AS e FROM comments)
"""

SELF_POST_SCORE_SQL = """
SELECT is_self, count(*) AS n, CAST(sum(score) AS BIGINT) AS total_score,
       sum(score)::DOUBLE / count(*) AS avg_score
FROM submissions WHERE is_self IS NOT NULL GROUP BY is_self
"""

SELF_POST_SCORE_BY_COMMUNITY_SQL = """
SELECT subreddit, year, is_self, count(*) AS n, CAST(sum(score) AS BIGINT) AS total_score,
       sum(score)::DOUBLE / count(*) AS avg_score
FROM submissions WHERE subreddit IS NOT NULL AND year IS NOT NULL AND is_self IS NOT NULL
GROUP BY ALL
"""

STANDOUT_AUTHORS_SQL = """
SELECT 'submission' AS kind, author, score, gilded FROM submissions
WHERE score > (SELECT avg(score) FROM submissions) AND gilded > (SELECT avg(gilded) FROM submissions)
UNION ALL
SELECT 'comment' AS kind, author, score, gilded FROM comments
WHERE score > (SELECT avg(score) FROM comments) AND gilded > (SELECT avg(gilded) FROM comments)
"""

HOURLY_WEEKDAY_ACTIVITY_SQL = f"""
SELECT CAST(isodow(make_timestamp(e * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(e * 1000000)) AS INTEGER) AS hour,
       count(*) AS posts, avg(score) AS mean_score, avg(num_comments) AS mean_num_comments
FROM (SELECT *, {_EPOCH} AS e FROM submissions) WHERE e IS NOT NULL GROUP BY ALL
"""

COMMUNITY_YEAR_OVERVIEW_SQL = """
WITH p AS (SELECT subreddit_id, year, count(*) AS posts, avg(score) AS mean_post_score
           FROM submissions WHERE year IS NOT NULL GROUP BY ALL),
c AS (SELECT subreddit_id, year, count(*) AS comments, avg(score) AS mean_comment_score,
             count(*) FILTER (WHERE controversiality = 1) AS controversial_comments
      FROM comments WHERE year IS NOT NULL GROUP BY ALL)
SELECT subreddit_id, m.subreddit, year, coalesce(posts, 0) AS posts, coalesce(comments, 0) AS comments,
       mean_post_score, mean_comment_score, coalesce(controversial_comments, 0) AS controversial_comments
FROM p FULL JOIN c USING (subreddit_id, year) LEFT JOIN communities m USING (subreddit_id)
"""

SCORE_TIMELINE_SQL = f"""
SELECT id, ts, score, subreddit FROM ({_TIMED_POSTS}) WHERE subreddit <> 'quietclocks'
"""

SCORE_TIMELINE_MONTHLY_SQL = f"""
WITH t AS (SELECT id, ts, score, subreddit, strftime(ts, '%Y-%m') AS year_month
           FROM ({_TIMED_POSTS}) WHERE subreddit <> 'quietclocks'),
m AS ({MONTHLY_MEAN_SCORE_SQL})
SELECT t.id, t.ts, t.score, t.subreddit, t.year_month, m.mean_score AS monthly_mean
FROM t LEFT JOIN m USING (subreddit, year_month)
"""

MONTHLY_CONTROVERSY_RATE_SQL = f"""
WITH latest AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)
SELECT subreddit, year, month, count(*) AS comments,
       count(*) FILTER (WHERE controversiality IN (0, 1)) AS rated,
       count(*) FILTER (WHERE controversiality = 1) AS controversial,
       (count(*) FILTER (WHERE controversiality = 1))::DOUBLE
         / nullif(count(*) FILTER (WHERE controversiality IN (0, 1)), 0) AS rate
FROM latest WHERE {_STUDY} AND year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
"""

COMMENT_DELAY_BUCKETS_SQL = f"""
WITH latest AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
c AS (SELECT subreddit, substr(link_id, 4) AS post_id, {_EPOCH} AS c_e FROM latest
           WHERE {_STUDY} AND starts_with(link_id, 't3_')),
p AS (SELECT id AS post_id, e AS p_e FROM (SELECT id, retrieved_on, {_EPOCH} AS e FROM submissions)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
d AS (SELECT subreddit, (c_e - p_e) / 3600.0 AS h FROM c JOIN p USING (post_id)
      WHERE c_e IS NOT NULL AND p_e IS NOT NULL)
SELECT subreddit, CASE WHEN h < 0 THEN 'under_0h' WHEN h < 1 THEN '0_1h' WHEN h < 6 THEN '1_6h'
                       WHEN h < 24 THEN '6_24h' WHEN h < 168 THEN '1_7d' ELSE 'over_7d' END AS delay,
       count(*) AS n
FROM d GROUP BY ALL
"""

THREAD_REPLY_DEPTH_SQL = """
WITH RECURSIVE nodes AS (
  SELECT id, parent_id, subreddit FROM comments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
d(id, depth) AS (
  SELECT id, 1 FROM nodes WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT n.id, d.depth + 1 FROM nodes n JOIN d ON starts_with(n.parent_id, 't1_') AND substr(n.parent_id, 4) = d.id)
SELECT subreddit, CAST(depth AS INTEGER) AS depth, count(*) AS comments
FROM nodes LEFT JOIN d USING (id) GROUP BY ALL
"""

TROUBLEMAKERS_SQL = f"""
WITH latest AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1)
SELECT author, count(*) FILTER (WHERE controversiality = 1) AS controversial_comments, count(*) AS comments,
       (count(*) FILTER (WHERE controversiality = 1))::DOUBLE / count(*) AS controversial_share
FROM latest WHERE {_STUDY} AND author IS NOT NULL AND author <> '[deleted]'
GROUP BY author HAVING controversial_comments > 0
"""

DISCUSSION_COVERAGE_SQL = """
WITH c AS (SELECT * FROM comments QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
p AS (SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1),
a AS (SELECT subreddit_id, year, count(*) AS posts, coalesce(sum(num_comments), 0) AS stated_comments,
             sum((SELECT count(*) FROM c WHERE c.link_id = 't3_' || p.id)) AS held_comments
      FROM p WHERE year IS NOT NULL GROUP BY ALL),
b AS (SELECT subreddit_id, year, count(*) AS comments,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE 't3_' || p.id = c.link_id)) AS orphan_comments
      FROM c WHERE year IS NOT NULL GROUP BY ALL)
SELECT subreddit_id, year, m.subreddit, coalesce(posts, 0) AS posts,
       CAST(coalesce(stated_comments, 0) AS BIGINT) AS stated_comments,
       CAST(coalesce(held_comments, 0) AS BIGINT) AS held_comments,
       coalesce(comments, 0) AS comments, coalesce(orphan_comments, 0) AS orphan_comments
FROM a FULL JOIN b USING (subreddit_id, year) LEFT JOIN communities m USING (subreddit_id)
"""

DISCUSSION_THREADS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT link_id, id, parent_id, controversiality,
         coalesce(CASE WHEN regexp_full_match(created_utc, '-?[0-9]+') THEN TRY_CAST(created_utc AS BIGINT) END,
                  9223372036854775807) AS t
  FROM (SELECT * FROM comments QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id))),
tree AS (
  SELECT link_id, id, [{'t': t, 'id': id}] AS path FROM nodes WHERE parent_id = link_id
  UNION ALL
  SELECT n.link_id, n.id, list_append(path, {'t': n.t, 'id': n.id})
  FROM tree JOIN nodes n ON n.link_id = tree.link_id AND n.parent_id = 't1_' || tree.id),
below AS (SELECT id, count(*) - 1 AS replies_below FROM (SELECT unnest(path).id AS id FROM tree) GROUP BY id),
places AS (SELECT id, row_number() OVER (PARTITION BY link_id ORDER BY path) AS position, len(path) AS depth FROM tree)
SELECT link_id, position, id, CAST(depth AS INTEGER) AS depth, replies_below, controversiality
FROM nodes LEFT JOIN places USING (id) LEFT JOIN below USING (id)
"""
