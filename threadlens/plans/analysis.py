"""Analysis jobs: community comparisons, the controversy trend, the top commenters'
seasonality regression and rank tests, and record checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import job_dir
from threadlens.functions.time import year_quarter_key
from threadlens.operators import factors, quality, stats, summaries
from threadlens.operators.joins import materialize
from threadlens.plans import activity as activity_jobs
from threadlens.plans import models, reports
from threadlens.sources.files import read_json, write_json
from threadlens.sources.tables import read_table

TREND_CUTOFF = 250.0
SUMMARY_CLASSES = {True: "controversial", False: "non_controversial"}
SUMMARY_SCHEMA = (
    "year int, quarter bigint, subreddit string, tot_comment_score double, avg_submission_score double, "
    "avg_num_comments double"
)


def community_tukey_hsd(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Tukey HSD comparison of mean post score between every pair of study communities."""
    return stats.tukey_hsd(reports.study_posts(spark, folder), "subreddit", "score", alpha)


def _trend_points(summary: DataFrame, cutoff: float) -> DataFrame:
    return summary.where(F.col("avg_submission_score") < F.lit(cutoff)).select(
        "controversial", "year", "quarter", "subreddit",
        year_quarter_key("year", "quarter").alias("x"),
        F.col("avg_submission_score").alias("y"),
    )


def summary_trend(summary: DataFrame, cutoff: float = TREND_CUTOFF) -> DataFrame:
    """The trend of each controversy class in a quarterly summary, computed now or read from storage.

    A class without kept points has ``n`` 0 and no fit.
    """
    fits = stats.linear_trend(_trend_points(summary, cutoff), "x", "y", by=["controversial"])
    classes = summary.select("controversial").distinct()
    trend = classes.join(fits, "controversial", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return trend.select("controversial", "n", "slope", "intercept", "r", "stderr", "p_value")


def controversy_trend(spark: SparkSession, folder: str, cutoff: float = TREND_CUTOFF) -> DataFrame:
    """Straight-line trend of quarterly mean post score, for controversial and other comments.

    x is the year's digits followed by the quarter digit (20194, then 20201),
    so steps across a year end are wider than within a year; y is the quarterly mean post
    score, kept when below ``cutoff``.  Communities are pooled.
    """
    summary = reports.quarterly_controversy(spark, folder)
    return summary_trend(summary, cutoff)


def store_summary_year(summary: DataFrame, year: int, out: str) -> None:
    """Store one year of a quarterly summary as JSON lines, one dataset per class, replacing that year."""
    for flag, name in SUMMARY_CLASSES.items():
        rows = summary.where((F.col("controversial") == flag) & (F.col("year") == year)).drop("controversial", "year")
        write_json(rows, os.path.join(out, name, f"year={year}"), n_files=1)


def read_stored_summary(spark: SparkSession, out: str) -> DataFrame:
    """The quarterly summary stored year by year under ``out``."""
    parts = [
        read_json(spark, os.path.join(out, name), schema=SUMMARY_SCHEMA).withColumn("controversial", F.lit(flag))
        for flag, name in SUMMARY_CLASSES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def controversy_trend_by_run(
    spark: SparkSession, folder: str, cutoff: float = TREND_CUTOFF, out: str | None = None
) -> DataFrame:
    """The score trend after each yearly run: what each new year of data does to the fitted line.

    Each filing year, in order, adds its rows to the stored quarterly summary
    and the trend is fitted again from what is stored up to that year.  Two
    rows per run, one per controversy class.
    """
    out = out or os.path.join(job_dir(spark, "controversy_trend_by_run"), "summary")
    summary = reports.quarterly_controversy(spark, folder)
    filed = summary.select(F.col("year").cast("int").alias("year")).where("year is not null").distinct()
    years = [row["year"] for row in filed.orderBy("year").collect()]
    classes = spark.range(2).select((F.col("id") == 1).alias("controversial"))
    runs = []
    for year in years:
        store_summary_year(summary, year, out)
        stored = read_stored_summary(spark, out).where(F.col("year") <= year)
        trend = classes.join(summary_trend(stored, cutoff), "controversial", "left").withColumn("n", F.coalesce("n", F.lit(0)))
        runs.append(materialize(trend.select(F.lit(year).cast("int").alias("through_year"), *trend.columns)))
    empty = spark.createDataFrame([], "through_year int, controversial boolean, " + stats.TREND_SCHEMA)
    return reduce(DataFrame.unionByName, runs, empty)


def controversy_fitted_series(spark: SparkSession, folder: str, cutoff: float = TREND_CUTOFF) -> DataFrame:
    """Each kept quarterly point with its observed and fitted post score."""
    summary = reports.quarterly_controversy(spark, folder)
    points = _trend_points(summary, cutoff)
    fit = summary_trend(summary, cutoff).select("controversial", "slope", "intercept")
    return points.join(F.broadcast(fit), "controversial", "left").select(
        "controversial", "year", "quarter", "subreddit", "x", "y",
        (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted"),
    )


def controversy_residual_bins(
    spark: SparkSession, folder: str, cutoff: float = TREND_CUTOFF, bins: int = 10
) -> DataFrame:
    """Histogram of ``fitted - y`` (prediction minus actual) per controversy class."""
    series = controversy_fitted_series(spark, folder, cutoff).where(F.col("fitted").isNotNull())
    resid = series.select("controversial", (F.col("fitted") - F.col("y")).alias("residual"))
    return summaries.equal_width_histogram(resid, "residual", bins, by=["controversial"]).select(
        "controversial", "bin", "lower", "upper", "n"
    )


def _author_month_model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    activity = activity_jobs.author_month_activity(spark, folder)
    return stats.categorical_ols(activity, "n", ["month", "author"])


def author_month_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of top commenters' monthly counts regressed on month and author as categories."""
    return _author_month_model(spark, folder)[0]


def author_month_ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Overall fit of the month-and-author regression of top commenters' monthly counts."""
    return _author_month_model(spark, folder)[1]


def author_month_ols_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Tests of the residuals of the month-and-author regression, in month and author order, and its condition number."""
    return factors.residual_diagnostics(activity_jobs.author_month_activity(spark, folder), "n", ["month", "author"])


def score_factor_tests(spark: SparkSession, folder: str, year: int = models.MODEL_YEAR) -> DataFrame:
    """Which of the classifiers' features explain one year's post scores with the other three held fixed."""
    return factors.factor_tests(models.year_model_rows(spark, folder, year), "score", ["subreddit", "month", "hour", "day"])


def seasonality_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney U between the month numbers and the top commenters' monthly totals.

    This compares month numbers with counts, so it does not test
    seasonality; the seasonality report defines its rank test this way.
    """
    totals = activity_jobs.month_activity_totals(spark, folder)
    return stats.mann_whitney_u(stats.two_samples(totals.select("month"), totals.select("n")))


def self_vs_link_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney U test of text post scores against link post scores."""
    posts = read_table(spark, folder, "submissions").where(F.col("score").isNotNull() & F.col("is_self").isNotNull())
    return stats.mann_whitney_u(posts.select(F.col("is_self").alias("sample"), F.col("score").alias("value")))


def invalid_comment_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Comment records that fail the schema checks, one row per failed check.

    Writes the flagged rows to a quarantine table and returns them.
    """
    flagged = quality.invalid_comment_reasons(read_table(spark, folder, "comments"), read_table(spark, folder, "communities"))
    out = out or os.path.join(job_dir(spark, "invalid_comment_rows"), "quarantine")
    flagged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


INVALID_COMMENT_ROWS_SQL = """
WITH c AS (
  SELECT c.*, m.subreddit AS registered,
         CASE WHEN regexp_full_match(created_utc, '-?[0-9]+') THEN TRY_CAST(created_utc AS BIGINT) END AS e
  FROM comments c LEFT JOIN communities m USING (subreddit_id)),
r AS (
  SELECT id, retrieved_on, 'bad_created_utc' AS reason FROM c WHERE e IS NULL
  UNION ALL SELECT id, retrieved_on, 'null_year' FROM c WHERE year IS NULL
  UNION ALL SELECT id, retrieved_on, 'null_month' FROM c WHERE month IS NULL
  UNION ALL SELECT id, retrieved_on, 'null_author' FROM c WHERE author IS NULL
  UNION ALL SELECT id, retrieved_on, 'null_score' FROM c WHERE score IS NULL
  UNION ALL SELECT id, retrieved_on, 'year_mismatch' FROM c
    WHERE year IS NOT NULL AND e IS NOT NULL AND year <> year(make_timestamp(e * 1000000))
  UNION ALL SELECT id, retrieved_on, 'subreddit_mismatch' FROM c
    WHERE subreddit IS NULL OR subreddit IS DISTINCT FROM registered)
SELECT DISTINCT id, retrieved_on, reason FROM r
"""


def _figures(part: str, table: DataFrame, keys: dict[str, Column], measures: list[str]) -> DataFrame:
    """One row per figure of ``table``: its part, keys, the source column's name and its value."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    rows = table.select(*[column.alias(name) for name, column in keys.items()], F.explode(pairs).alias("figure"))
    return rows.select(F.lit(part).alias("part"), *keys, "figure.measure", "figure.value")


def author_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """The top commenters' seasonality report in one run, one row per figure.

    The top list is ranked once, written as its headerless CSV and read back; the
    activity table, its monthly totals, the regression on month and author and the
    rank test all derive from it.
    """
    activity = materialize(activity_jobs.author_month_activity(spark, folder))
    coefficients, fit = stats.categorical_ols(activity, "n", ["month", "author"])
    totals = activity.groupBy("month").agg(F.sum("n").alias("n"))
    rank_test = stats.mann_whitney_u(stats.two_samples(totals.select("month"), totals.select("n")))
    no_month, no_author = F.lit(None).cast("int"), F.lit(None).cast("string")
    level = F.regexp_replace("term", "^(month|author)=", "")
    term = {
        "month": F.when(F.col("term").startswith("month="), level.try_cast("int")),
        "author": F.when(F.col("term").startswith("author="), level),
    }
    alone = {"month": no_month, "author": no_author}
    parts = [
        _figures("activity", activity, {"month": F.col("month").cast("int"), "author": F.col("author")}, ["n"]),
        _figures("total", totals, {"month": F.col("month").cast("int"), "author": no_author}, ["n"]),
        _figures("coefficient", coefficients, term, ["coef", "std_err", "t", "p_value", "ci_low", "ci_high"]),
        _figures("fit", fit, alone, fit.columns),
        _figures("rank_test", rank_test, alone, ["n1", "n2", "u1", "z", "p_value"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def community_score_report(spark: SparkSession, folder: str, alpha: float = 0.05, out: str | None = None) -> DataFrame:
    """The community score report in one run, one row per figure.

    Holds the pairwise significance tests, monthly mean scores and yearly score
    distributions of the study communities.  The points of the score-over-time
    chart, with all communities and without the outlier, and the yearly
    distributions as CSV are written beside it.  The study communities' posts are
    read once and stored with the columns that all parts share.
    """
    out = out or job_dir(spark, "community_score_report")
    stored = os.path.join(out, "posts")
    reports.study_posts(spark, folder).select("id", "created_utc", "score", "subreddit").write.mode("overwrite").parquet(stored)
    posts = spark.read.parquet(stored)
    timed = reports.timed_posts(posts)
    write_json(reports.timeline_points(timed, exclude=None), os.path.join(out, "timeline_all"))
    write_json(reports.timeline_points(timed), os.path.join(out, "timeline"))
    yearly = reports.write_yearly_quartiles(timed, os.path.join(out, "yearly"))
    none = F.lit(None).cast("string")
    keys = {"subreddit": F.col("subreddit"), "versus": none, "period": none}
    tukey = stats.tukey_hsd(posts, "subreddit", "score", alpha)
    monthly = reports.monthly_means(timed)
    parts = [
        _figures("tukey", tukey, keys | {"subreddit": F.col("group1"), "versus": F.col("group2")},
                 ["meandiff", "p_adj", "lower", "upper", "reject"]),
        _figures("monthly", monthly, keys | {"period": F.col("year_month")}, ["mean_score"]),
        _figures("yearly", yearly, keys | {"subreddit": F.col("Subreddit"), "period": F.col("Year").cast("string")},
                 ["Min", "Q1", "Median", "Q3", "Max"]),
    ]
    return reduce(DataFrame.unionByName, parts)
