"""Streaming jobs over an arriving comment stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadlens.operators import activity, threads
from threadlens.operators.joins import materialize
from threadlens.operators.snapshots import add_sums, read_sums, upsert_latest
from threadlens.schemas import COMMENT_SCHEMA
from threadlens.sources.tables import keep_allowed

MONTH_KEYS = ["subreddit", "year", "month"]
YEARLY_KEYS = ["year", "author"]


def comment_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Comments arriving as Parquet files under ``source`` (a folder or glob), as a stream."""
    reader = spark.readStream.schema(COMMENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def extract_communities_stream(
    stream: DataFrame, allow: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the allow-listed comments to ``out`` as gzip JSON lines.

    The file sink records committed files in its log, so a restart neither
    loses nor repeats rows; readers of ``out`` see committed files only.
    """
    kept = keep_allowed(stream, allow, "subreddit")
    writer = kept.writeStream.format("json").option("compression", "gzip").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def _add_batches(
    stream: DataFrame, summarise: Callable[[DataFrame], DataFrame], table: str, keys: Sequence[str], checkpoint: str,
    available_now: bool,
) -> StreamingQuery:
    """Add the sums of every batch to ``table``.

    The stream keeps no state: sums are stored per batch and added up on
    reading, so late rows count and a replayed batch replaces its own sums.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_sums(batch.sparkSession, summarise(batch), table, keys, batch_id)

    return _start(stream.writeStream.foreachBatch(sink), checkpoint, available_now)


def monthly_comment_counts_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running comment counts per (subreddit, year, month), late rows included."""

    def counts(batch: DataFrame) -> DataFrame:
        return batch.dropna(subset=MONTH_KEYS).groupBy(*MONTH_KEYS).agg(F.count("*").alias("n"))

    return _add_batches(stream, counts, table, MONTH_KEYS, checkpoint, available_now)


def read_monthly_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """The current counts kept by ``monthly_comment_counts_stream``."""
    return read_sums(spark, table, MONTH_KEYS)


def latest_snapshots_stream(
    stream: DataFrame, table: str, checkpoint: str, columns: Sequence[str] | None = None, available_now: bool = True
) -> StreamingQuery:
    """Upsert each batch of comment crawls into a snapshot table keyed by id.

    A newer ``retrieved_on`` replaces the stored row and an older one never
    does, so the table does not depend on arrival order or replays.
    """
    spark = stream.sparkSession
    rows = stream.select(*columns) if columns else stream

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, batch, table, key="id", order="retrieved_on", batch_id=batch_id)

    return _start(rows.writeStream.foreachBatch(sink), checkpoint, available_now)


def top_commenters_stream(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep every author's yearly comment counts current, from which ``read_ranking`` ranks them."""
    return _add_batches(stream, activity.yearly_author_counts, table, YEARLY_KEYS, checkpoint, available_now)


def read_ranking(spark: SparkSession, table: str, yearly_threshold: int = 100, k: int = 10) -> DataFrame | None:
    """The current top-k ranking from the counts kept by ``top_commenters_stream``.

    An author who crosses the yearly threshold late counts with the whole year.
    """
    counts = read_sums(spark, table, YEARLY_KEYS)
    return None if counts is None else activity.rank_counts(counts, yearly_threshold, k)


def quarterly_controversy_stream(
    stream: DataFrame, submissions: DataFrame, allow: DataFrame, table: str, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the quarterly controversy summary current as comments arrive, against stored posts.

    Posts do not change while the stream runs, so each batch's sums over
    comment-post pairs simply add up.
    """
    posts = materialize(threads.post_sums(submissions))

    def sums(batch: DataFrame) -> DataFrame:
        cells = threads.controversy_cells(keep_allowed(batch, allow, "subreddit"))
        return threads.cell_sums(cells.join(posts, "post_id"))

    return _add_batches(stream, sums, table, threads.GROUP_KEYS, checkpoint, available_now)


def read_summary(spark: SparkSession, table: str) -> DataFrame | None:
    """The current quarterly controversy summary kept by ``quarterly_controversy_stream``."""
    sums = read_sums(spark, table, threads.GROUP_KEYS)
    return None if sums is None else threads.means_from_sums(sums)
