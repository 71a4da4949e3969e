"""Upkeep of stored records: clean rows from dirty crawls, and deletions carried to every crawl."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.time import utc_timestamp
from threadlens.operators.communities import in_study
from threadlens.operators.snapshots import latest_by_key
from threadlens.schemas import DELETED_AUTHOR

DELETED_TEXT = "[deleted]"


def mended_epoch(text: str = "created_utc") -> Column:
    """The epoch second in text that holds whole digits, or digits followed by a point and zeros; else null."""
    return F.when(F.col(text).rlike(r"^-?[0-9]+(\.0+)?\z"), F.substring_index(text, ".", 1).try_cast("long"))


def clean_records(rows: DataFrame, communities: DataFrame) -> DataFrame:
    """The latest crawl of every record of a study community, with all its columns.

    ``subreddit`` becomes the listed name, ``created`` the epoch second of
    ``created_utc``, and ``year`` and ``month`` those of that second in UTC.  A record
    without a readable time keeps the year and month it was filed under.
    """
    latest = in_study(latest_by_key(rows), communities)
    created = mended_epoch()
    when = utc_timestamp(created)
    mended = latest.withColumns(
        {
            "subreddit": F.col("community"),
            "created": created,
            "year": F.when(created.isNull(), F.col("year")).otherwise(F.year(when)),
            "month": F.when(created.isNull(), F.col("month")).otherwise(F.month(when)),
        }
    )
    return mended.select(*rows.columns, *({"created"} - set(rows.columns)))


def wipe_deleted(rows: DataFrame, text: str) -> DataFrame:
    """Every stored crawl, without authors and texts that the newest crawl of the record shows as deleted.

    Only ids with a deletion travel to the rows, as two flags each.
    """
    gone = F.struct(
        F.col("author").eqNullSafe(F.lit(DELETED_AUTHOR)).alias("author"), F.col(text).eqNullSafe(F.lit(DELETED_TEXT)).alias("text")
    )
    newest = rows.groupBy("id").agg(F.max_by(gone, "retrieved_on").alias("_gone")).where("_gone.author or _gone.text")
    wiped = rows.join(newest, "id", "left").withColumns(
        {
            "author": F.when(F.col("_gone.author"), DELETED_AUTHOR).otherwise(F.col("author")),
            text: F.when(F.col("_gone.text"), DELETED_TEXT).otherwise(F.col(text)),
        }
    )
    return wiped.select(*rows.columns)
