"""Record checks: flag comment rows that break the schema's expectations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_seconds, utc_timestamp
from threadlens.operators.joins import broadcast_if_small


def invalid_comment_reasons(comments: DataFrame, communities: DataFrame) -> DataFrame:
    """One row per (id, retrieved_on, reason) for each failed check.

    Checks: 'bad_created_utc' (text that is not an integer epoch),
    'null_year', 'null_month', 'null_author', 'null_score', 'year_mismatch'
    (filing year differs from the UTC year of creation) and
    'subreddit_mismatch' (null, or not exactly the name registered for the
    row's ``subreddit_id``).  Repeated rows give one row per reason; the
    de-duplication aggregates map-side, so many copies of one record never
    meet in one task.
    """
    names = broadcast_if_small(communities.select("subreddit_id", F.col("subreddit").alias("_registered")))
    e = epoch_seconds("created_utc")
    rows = comments.select("id", "retrieved_on", "year", "month", "author", "score", "subreddit", "subreddit_id", e.alias("_e"))
    rows = rows.join(names, "subreddit_id", "left")
    utc_year = F.year(utc_timestamp(F.col("_e")))
    checks = [
        ("bad_created_utc", F.col("_e").isNull()),
        ("null_year", F.col("year").isNull()),
        ("null_month", F.col("month").isNull()),
        ("null_author", F.col("author").isNull()),
        ("null_score", F.col("score").isNull()),
        ("year_mismatch", F.col("year").isNotNull() & F.col("_e").isNotNull() & (F.col("year") != utc_year)),
        ("subreddit_mismatch", F.col("subreddit").isNull() | ~F.col("subreddit").eqNullSafe(F.col("_registered"))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda r: r.isNotNull())
    flagged = rows.select("id", "retrieved_on", F.explode(reasons).alias("reason"))
    return flagged.dropDuplicates(["id", "retrieved_on", "reason"])
