"""Readers for the forum tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# An allow-list above this many names is applied as a join instead of an IN list.
ALLOW_LIST_INLINE_LIMIT = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def study_communities(communities: DataFrame) -> DataFrame:
    """Names of the communities on the study allow-list (``in_study`` true)."""
    return communities.where(F.col("in_study")).select("subreddit").distinct()


def keep_allowed(df: DataFrame, names: DataFrame, column: str = "subreddit") -> DataFrame:
    """Keep rows whose ``column`` equals one of ``names`` exactly (case and spaces matter).

    A small allow-list becomes an IN predicate, which Parquet scans push down
    to skip row groups; a large one is applied as a left-semi join.
    """
    name_col = names.columns[0]
    few = names.select(name_col).where(F.col(name_col).isNotNull()).limit(ALLOW_LIST_INLINE_LIMIT + 1).collect()
    if len(few) <= ALLOW_LIST_INLINE_LIMIT:
        values = sorted({r[0] for r in few})
        return df.where(F.col(column).isin(values)) if values else df.where(F.lit(False))
    return df.join(names.withColumnRenamed(name_col, column), column, "left_semi")


def study_filter(df: DataFrame, communities: DataFrame, column: str = "subreddit") -> DataFrame:
    """Keep rows of the study communities, compared exactly."""
    return keep_allowed(df, study_communities(communities), column)
