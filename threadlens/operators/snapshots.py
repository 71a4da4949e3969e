"""Latest crawl per record id, and upserts of new crawls into a stored table.

The reduction is ``max_by(struct(row), retrieved_on)`` per id, which Spark
aggregates within each task before the shuffle, so an id crawled very often
reaches its task as a few rows only, and the result does not depend on row
or batch order.

A stored table is a folder holding compacted bases and change sets, each
complete once its ``_SUCCESS`` marker exists::

    <table>/changes/batch=000000000007/   rows of batch 7, reduced per key
    <table>/base=000000000007/            every change up to 7, reduced per key

A batch writes only its own rows as the next change set, so its cost follows
the batch, not the table.  Reading takes the newest complete base and the
change sets after it and reduces them per key: to the latest row of a snapshot
table, or to the sums of a table of counts.  A replayed batch replaces its
change set, or is ignored where a base holds it already, so a replay or a run
stopped part-way leaves the table correct.  Compaction folds the change sets
into a new base so reads stay short.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_BASE_RE = re.compile(r"^base=(\d{12})$")
_CHANGE_RE = re.compile(r"^batch=(\d{12})$")
# Change sets read on top of a base before a batch folds them into a new base.
COMPACT_AFTER = 32
Reduction = Callable[[DataFrame], DataFrame]


def latest_by_key(df: DataFrame, key: str | Sequence[str] = "id", order: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (columns and order kept).

    Rows with a null ``order`` lose to any crawl with a value.
    """
    cols = df.columns
    keys = [key] if isinstance(key, str) else list(key)
    # A struct is never null, so a row without an order is still found where a key has no other.
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(order)).alias("_row"))
    return best.select(*[F.col("_row").getField(c).alias(c) for c in cols])


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _complete(spark: SparkSession, folder: str, pattern: re.Pattern, after: int = -1) -> list[int]:
    jvm, fs, root = _hadoop_fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = pattern.match(status.getPath().getName())
        if m and int(m.group(1)) > after and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def complete_bases(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the finished bases of ``table``: each is the last change set it holds."""
    return _complete(spark, table, _BASE_RE)


def complete_changes(spark: SparkSession, table: str, after: int = -1) -> list[int]:
    """Numbers of the finished change sets of ``table`` above ``after``, ascending."""
    return _complete(spark, os.path.join(table, "changes"), _CHANGE_RE, after)


def _base_path(table: str, n: int) -> str:
    return os.path.join(table, f"base={n:012d}")


def _change_path(table: str, n: int) -> str:
    return os.path.join(table, "changes", f"batch={n:012d}")


def _current(spark: SparkSession, table: str, reduce: Reduction) -> DataFrame | None:
    """The newest base and later change sets, reduced; None for a table without any."""
    bases = complete_bases(spark, table)[-1:]
    changes = complete_changes(spark, table, after=bases[0] if bases else -1)
    paths = [_base_path(table, n) for n in bases] + [_change_path(table, n) for n in changes]
    if not paths:
        return None
    stored = spark.read.parquet(*paths)
    return stored if len(paths) == 1 else reduce(stored)


def _write_change(
    spark: SparkSession, batch: DataFrame, table: str, reduce: Reduction, batch_id: int | None, compact_after: int
) -> None:
    """Write a batch as a change set, and a new base once more than ``compact_after`` are pending."""
    base = max(complete_bases(spark, table), default=-1)
    if batch_id is None:
        batch_id = max(complete_changes(spark, table, after=base), default=base) + 1
    reduce(batch).write.mode("overwrite").parquet(_change_path(table, batch_id))
    pending = complete_changes(spark, table, after=base)
    if len(pending) > compact_after:
        _current(spark, table, reduce).write.mode("overwrite").parquet(_base_path(table, pending[-1]))


def read_snapshot(
    spark: SparkSession, table: str, key: str | Sequence[str] = "id", order: str = "retrieved_on"
) -> DataFrame | None:
    """The latest row of every key in a snapshot table; None for a table without any batch."""
    return _current(spark, table, lambda rows: latest_by_key(rows, key, order))


def upsert_latest(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    key: str | Sequence[str] = "id",
    order: str = "retrieved_on",
    batch_id: int | None = None,
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """Upsert ``batch`` into the snapshot ``table``: per key, the greatest ``order`` wins.

    A newer crawl replaces the stored row; an older or equal one never does.
    The batch becomes change set ``batch_id`` (the next number when not given).
    Returns the table's current rows.
    """
    _write_change(spark, batch, table, lambda rows: latest_by_key(rows, key, order), batch_id, compact_after)
    return read_snapshot(spark, table, key, order)


def _sums(keys: Sequence[str]) -> Reduction:
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def read_sums(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame | None:
    """The sums per ``keys`` over all batches added to ``table``; None for a table without any batch."""
    return _current(spark, table, _sums(keys))


def add_sums(
    spark: SparkSession, batch: DataFrame, table: str, keys: Sequence[str], batch_id: int, compact_after: int = COMPACT_AFTER
) -> None:
    """Add the counts and sums of a batch to ``table``; adding a ``batch_id`` again changes nothing."""
    _write_change(spark, batch, table, _sums(keys), batch_id, compact_after)
