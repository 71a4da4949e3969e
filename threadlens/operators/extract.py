"""Extraction of study communities from the yearly dumps, and folder compaction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadlens.sources.files import read_json, write_json
from threadlens.sources.tables import keep_allowed


def select_communities(df: DataFrame, allow: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Rows of the allow-listed communities (exact names), optionally of some filing years."""
    rows = df if years is None else df.where(F.col("year").isin(list(years)))
    return keep_allowed(rows, allow, "subreddit")


def extract_communities(
    posts: DataFrame, comments: DataFrame, allow: DataFrame, out: str, years: list[int] | None = None
) -> None:
    """Write the allow-listed posts and comments as gzip JSON lines to ``out/submissions`` and
    ``out/comments``, overwriting, so a rerun after a stop never duplicates rows."""
    write_json(select_communities(posts, allow, years), os.path.join(out, "submissions"), "overwrite", "gzip")
    write_json(select_communities(comments, allow, years), os.path.join(out, "comments"), "overwrite", "gzip")


def compact_records(records: DataFrame, target: str, mode: str = "append", n_files: int | None = None) -> None:
    """Write ``records`` into ``target`` as new JSON-lines parts, in one append.

    The parts are as many as the tasks that read the records, or ``n_files``.
    With ``mode='append'`` existing parts stay unchanged and repeats are kept, so
    running it twice holds the source twice; ``'overwrite'`` replaces them.
    """
    write_json(records, target, mode=mode, n_files=n_files)


def store_yearly_extracts(rows: DataFrame, out: str) -> None:
    """Write one gzip JSON-lines extract per filing year, ``out/filed=<year>/``, in one scan; rows without a year are in none."""
    filed = rows.where(F.col("year").isNotNull()).withColumn("filed", F.col("year"))
    filed.write.mode("overwrite").partitionBy("filed").option("compression", "gzip").json(out)


def consolidate_extracts(
    spark: SparkSession, paths: list[str], out: str, mode: str = "overwrite", n_files: int | None = None
) -> StructType | None:
    """Stack yearly extract folders (JSON lines) into one dataset ``out`` and return its fields.

    The fields are those that the files hold: they match by name, and one that
    an extract lacks is null in its rows.  Text stays text, repeats are kept, and
    the folders are read in one multi-path scan.  Extracts without any record
    give an empty dataset, which has no fields.
    """
    # Null fields are not written, so without a line there is nothing to take fields from.
    lines = spark.read.text(paths)
    if lines.isEmpty():
        lines.select("value").write.mode(mode).text(out)
        return None
    records = read_json(spark, paths)
    compact_records(records, out, mode=mode, n_files=n_files)
    return records.schema
