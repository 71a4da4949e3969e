"""Comments joined to their posts, and the quarterly controversy summary.

A comment's post is the submissions row whose ``id`` is the comment's
``link_id`` without its ``t3_`` prefix.  Large threads put many comments on
one post id, so the summary first reduces comments to one row per (post,
group) and posts to one row per id, then joins those reduced rows: the hot
thread becomes a handful of rows before any shuffle.  The row-level pair
join is left to Spark's adaptive skew handling, which splits oversized
partitions of the comment side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_seconds, quarter_of_month
from threadlens.operators.joins import HOT_KEY_ROWS, broadcast_if_small, materialize, salted_join
from threadlens.operators.snapshots import latest_by_key
from threadlens.operators.summaries import mean_or_null

POST_PREFIX = "t3_"


def post_id_of(link_id: str | Column = "link_id") -> Column:
    """The post id a ``link_id`` refers to: the text after a leading 't3_', else null."""
    c = F.col(link_id) if isinstance(link_id, str) else link_id
    return F.when(c.startswith(POST_PREFIX), F.substring(c, len(POST_PREFIX) + 1, 1 << 30))


def comment_post_pairs(comments: DataFrame, submissions: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per (comment row, post row) pair; comments without a post give nothing.

    A post with more than ``hot_rows`` comments has its comments spread over
    several tasks (see ``salted_join``).
    """
    c = comments.select(
        F.col("id").alias("comment_id"),
        F.col("retrieved_on").alias("comment_retrieved_on"),
        F.col("score").alias("comment_score"),
        "subreddit",
        "year",
        "month",
        "controversiality",
        post_id_of("link_id").alias("post_id"),
    ).where(F.col("post_id").isNotNull())
    p = submissions.select(
        F.col("id").alias("post_id"),
        F.col("retrieved_on").alias("post_retrieved_on"),
        F.col("score").alias("post_score"),
        "num_comments",
    )
    return salted_join(c, p, ["post_id"], ["comment_id", "comment_retrieved_on"], hot_rows).select(
        "comment_id",
        "comment_retrieved_on",
        "comment_score",
        "subreddit",
        "year",
        "month",
        "controversiality",
        "post_id",
        "post_retrieved_on",
        "post_score",
        "num_comments",
    )


GROUP_KEYS = ["controversial", "year", "quarter", "subreddit"]


def controversy_cells(comments: DataFrame) -> DataFrame:
    """Comments reduced to one row per (post, controversy group) with score sums and counts.

    Keeps comments with non-null year and month and controversiality 0 or 1.
    ``year`` becomes its digits as text and ``quarter`` is ``(month + 2) div 3``.
    """
    kept = comments.where(
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("controversiality").isin(0, 1)
    ).select(
        post_id_of("link_id").alias("post_id"),
        (F.col("controversiality") == 1).alias("controversial"),
        F.col("year").cast("string").alias("year"),
        quarter_of_month("month").alias("quarter"),
        "subreddit",
        "score",
    )
    return (
        kept.where(F.col("post_id").isNotNull())
        .groupBy("post_id", *GROUP_KEYS)
        .agg(
            F.count(F.lit(1)).alias("c_rows"),
            F.sum("score").alias("c_sum"),
            F.count("score").alias("c_cnt"),
        )
    )


def post_sums(submissions: DataFrame) -> DataFrame:
    """Posts reduced to one row per id: row count, score and comment-count sums and counts."""
    return submissions.groupBy(F.col("id").alias("post_id")).agg(
        F.count(F.lit(1)).alias("p_rows"),
        F.sum("score").alias("p_sum"),
        F.count("score").alias("p_cnt"),
        F.sum("num_comments").alias("p_nc_sum"),
        F.count("num_comments").alias("p_nc_cnt"),
    )


SUM_COLUMNS = ["s_comment", "n_comment", "s_post", "n_post", "s_num_comments", "n_num_comments"]


def cell_sums(joined: DataFrame) -> DataFrame:
    """Per controversy group, the sums behind the three means over comment-post pairs.

    Every comment row pairs with every row of its post, so a comment cell
    weighs post sums by its rows and post rows weigh comment sums.  The
    sums are additive, so they can be updated by differences.
    """
    w = F.col("p_rows")
    rows = F.col("c_rows")
    return joined.groupBy(*GROUP_KEYS).agg(
        F.sum(F.coalesce(F.col("c_sum"), F.lit(0)) * w).alias("s_comment"),
        F.sum(F.col("c_cnt") * w).alias("n_comment"),
        F.sum(rows * F.coalesce(F.col("p_sum"), F.lit(0))).alias("s_post"),
        F.sum(rows * F.col("p_cnt")).alias("n_post"),
        F.sum(rows * F.coalesce(F.col("p_nc_sum"), F.lit(0))).alias("s_num_comments"),
        F.sum(rows * F.col("p_nc_cnt")).alias("n_num_comments"),
    )


def means_from_sums(sums: DataFrame) -> DataFrame:
    """The quarterly means from ``cell_sums`` rows; a mean over no values is null."""
    return sums.select(
        *GROUP_KEYS,
        mean_or_null(F.col("s_comment"), F.col("n_comment")).alias("tot_comment_score"),
        mean_or_null(F.col("s_post"), F.col("n_post")).alias("avg_submission_score"),
        mean_or_null(F.col("s_num_comments"), F.col("n_num_comments")).alias("avg_num_comments"),
    )


def summarise_cells(joined: DataFrame) -> DataFrame:
    """Group joined (cell, post) rows into the quarterly means over comment-post pairs."""
    return means_from_sums(cell_sums(joined))


def quarterly_controversy(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Mean comment score, post score and post comment count per controversy class,
    year, quarter and community, over comment-post pairs.

    ``tot_comment_score`` is a mean despite its name.  A post counts once per
    joined comment, and repeated rows multiply.  Pass comments already
    restricted to the communities of interest.
    """
    joined = controversy_cells(comments).join(post_sums(submissions), "post_id")
    return summarise_cells(joined).select(
        *GROUP_KEYS, "tot_comment_score", "avg_submission_score", "avg_num_comments"
    )


COMMENT_PREFIX = "t1_"


def reply_depths(comments: DataFrame) -> DataFrame:
    """Depth of each comment in its thread: 1 for a reply to the post, else its parent's depth + 1.

    Each comment is taken from its latest crawl.  Every comment knows an
    ancestor and how far up it is.  Each round replaces the ancestor by that
    one's own, so the distance doubles and a thread of depth n takes about
    log2(n) rounds.  Comments whose chain of parents never reaches a post (a
    missing parent, or a loop) keep a null depth.  Returns ``id, subreddit, depth``.
    """
    nodes = materialize(latest_by_key(comments.select("id", "retrieved_on", "parent_id", "subreddit")))
    parent = F.col("parent_id")
    above = F.when(parent.startswith(COMMENT_PREFIX), F.substring(parent, len(COMMENT_PREFIX) + 1, 1 << 30))
    linked = nodes.where(parent.startswith(COMMENT_PREFIX) | parent.startswith(POST_PREFIX))
    moved = linked.select("id", above.alias("ancestor"), F.lit(1).alias("depth"))
    placed = [moved.where("ancestor is null")]
    # A round that places no comment ends the search: deeper ones would have an ancestor placed in it.
    while not placed[-1].isEmpty():
        waiting = moved.where("ancestor is not null")
        known = reduce(DataFrame.unionByName, [*placed, waiting]).select(
            F.col("id").alias("ancestor"), F.col("ancestor").alias("next"), F.col("depth").alias("more")
        )
        moved = materialize(
            waiting.join(known, "ancestor").select(
                "id", F.col("next").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth")
            )
        )
        placed.append(moved.where("ancestor is null"))
    depths = reduce(DataFrame.unionByName, placed)
    return nodes.join(depths, "id", "left").select("id", "subreddit", "depth")


SECONDS_PER_DAY = 86_400
# Comments without a readable time stand after all others.
NO_TIME = (1 << 63) - 1
# Comments of one discussion that a single task puts in order.
DISCUSSION_ROWS = 50_000


def _tour_steps(nodes: DataFrame) -> DataFrame:
    """The walk through every discussion, as one row per comment entered (``up`` 0) and left again (1).

    ``before_id`` and ``before_up`` name the step before; the first step of a
    discussion has ``before_up`` -1.  Siblings are put in order day by day, so that a
    post with very many answers is never sorted in one task.
    """
    thread, last = ["link_id", "parent_id"], F.max(F.struct("time", "id"))["id"]
    within = Window.partitionBy(*thread, "day").orderBy("time", "id")
    days = nodes.groupBy(*thread, "day").agg(last.alias("day_last"))
    days = days.withColumn("day_before", F.lag("day_last").over(Window.partitionBy(*thread).orderBy("day"))).drop("day_last")
    ordered = nodes.withColumn("sibling", F.lag("id").over(within)).join(days, [*thread, "day"])
    sibling = F.when(F.col("sibling").isNull(), F.col("day_before")).otherwise(F.col("sibling"))
    parent = F.when(F.col("parent_id").startswith(COMMENT_PREFIX), F.substring("parent_id", len(COMMENT_PREFIX) + 1, 1 << 30))
    starts = sibling.isNull() & (F.col("parent_id") == F.col("link_id"))
    entered = ordered.select(
        "link_id", "id", F.lit(0).alias("up"), F.coalesce(sibling, parent).alias("before_id"),
        F.when(sibling.isNotNull(), 1).when(starts, -1).otherwise(0).alias("before_up"),
    )
    answers = nodes.groupBy("link_id", F.col("parent_id").alias("name")).agg(last.alias("child"))
    left = nodes.withColumn("name", F.concat(F.lit(COMMENT_PREFIX), "id")).join(answers, ["link_id", "name"], "left").select(
        "link_id", "id", F.lit(1).alias("up"), F.coalesce("child", "id").alias("before_id"),
        F.when(F.col("child").isNotNull(), 1).otherwise(0).alias("before_up"),
    )
    return entered.unionByName(left)


def _along_parents(values: np.ndarray, parents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``values`` over each comment and all above it, and where the chain of parents ends (below 0, or in a loop)."""
    values, above = values.copy(), parents.copy()
    for _ in range(len(values).bit_length()):
        own = np.flatnonzero(above >= 0)
        if not len(own):
            break
        values[own], above[own] = values[own] + values[above[own]], above[above[own]]
    return values, above


def _reading_order(nodes: pa.Table) -> list[np.ndarray]:
    """Position, depth and replies below of the comments of whole discussions, sorted by link_id, time and id; 0 where unknown."""
    links, names = nodes["link_id"].combine_chunks(), nodes["parent_id"].combine_chunks()
    threads = links.dictionary_encode().indices.to_numpy().astype(np.int64)
    found = pc.index_in(names, pc.binary_join_element_wise(COMMENT_PREFIX, nodes["id"].combine_chunks(), ""))
    parents = found.fill_null(-2).to_numpy().astype(np.int64)
    parents[(parents >= 0) & (threads[np.maximum(parents, 0)] != threads)] = -2
    parents[pc.equal(names, links).to_numpy(zero_copy_only=False)] = -1
    depth, top = _along_parents(np.ones(len(parents), dtype=np.int64), parents)
    depth[top != -1] = 0
    sizes = np.ones(len(parents), dtype=np.int64)
    deepest = np.argsort(-depth, kind="stable")
    levels = np.flatnonzero(np.diff(depth[deepest])) + 1
    for level in np.split(deepest, levels):
        if depth[level[0]] > 1:
            np.add.at(sizes, parents[level], sizes[level])
    # Siblings share a parent, or a discussion where they answer the post; their order is that of the rows.
    family = np.select([parents >= 0, parents == -1], [parents, -1 - threads], len(parents))
    order = np.argsort(family, kind="stable")
    before = np.cumsum(sizes[order]) - sizes[order]
    first = np.flatnonzero(np.diff(family[order], prepend=family[order[0]] - 1))
    steps = np.empty_like(sizes)
    steps[order] = 1 + before - np.repeat(before[first], np.diff(first, append=len(order)))
    return [np.where(depth, part, 0) for part in (_along_parents(steps, parents)[0], depth, sizes - 1)]


def _read_discussions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place the comments of sorted rows, as soon as their discussion is complete."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rest = pa.concat_tables([rest, rows]) if rest is not None else rows
        links = rest["link_id"].combine_chunks()
        whole = pc.index(pc.equal(links, links[-1]), True).as_py() if len(links) else 0
        if whole:
            yield from _placed(rest.slice(0, whole))
            rest = rest.slice(whole)
    if rest is not None and len(rest):
        yield from _placed(rest)


def _placed(nodes: pa.Table) -> list[pa.RecordBatch]:
    position, depth, below = _reading_order(nodes)
    unknown = depth == 0
    places = [pa.array(position, mask=unknown), pa.array(depth.astype(np.int32), mask=unknown), pa.array(below, mask=unknown)]
    columns = [nodes["link_id"], places[0], nodes["id"], *places[1:], nodes["controversiality"]]
    return pa.table(columns, ["link_id", "position", "id", "depth", "replies_below", "controversiality"]).combine_chunks().to_batches()


def discussion_threads(comments: DataFrame, most_comments: int = DISCUSSION_ROWS) -> DataFrame:
    """Every comment's place in the reading order of its discussion, its depth and the replies below it.

    Each comment is taken from its latest crawl.  Discussions of up to ``most_comments``
    comments are each put in order by one task, many in one pass; longer ones are walked
    by all tasks together (see ``_walk_discussions``).  Comments whose chain of parents
    never reaches the post have nulls.
    """
    latest = latest_by_key(comments.select("id", "retrieved_on", "link_id", "parent_id", "created_utc", "controversiality"))
    time = F.coalesce(epoch_seconds("created_utc"), F.lit(NO_TIME))
    nodes = materialize(latest.select("link_id", "id", "parent_id", "controversiality", time.alias("time")))
    sizes = nodes.groupBy("link_id").count()
    long = materialize(sizes.where(F.col("count") > most_comments).select("link_id"))
    if long.isEmpty():
        return _short_discussions(nodes)
    long = broadcast_if_small(long)
    return _short_discussions(nodes.join(long, "link_id", "left_anti")).unionByName(
        _walk_discussions(nodes.join(long, "link_id", "left_semi"))
    )


def _short_discussions(nodes: DataFrame) -> DataFrame:
    controversiality = nodes.schema["controversiality"].dataType.simpleString()
    ordered = nodes.repartition("link_id").sortWithinPartitions("link_id", "time", "id")
    return ordered.mapInArrow(
        _read_discussions,
        f"link_id string, position bigint, id string, depth int, replies_below bigint, controversiality {controversiality}",
    )


def _walk_discussions(nodes: DataFrame) -> DataFrame:
    """The reading order of discussions of any length.

    A walk enters each comment, then its answers, and leaves it: the comments entered up
    to a step give its place, those not yet left its depth.  Each round replaces a step's
    link to an earlier one by that one's own, so the distance doubles and a discussion of
    n comments takes about log2(2n) rounds, without gathering it in one task.
    """
    nodes = materialize(nodes.withColumn("day", F.floor(F.col("time") / SECONDS_PER_DAY)))
    moved = materialize(_tour_steps(nodes).withColumn("entered", 1 - F.col("up")).withColumn("left", F.col("up")))
    placed = [moved.where("before_up = -1")]
    # A round that places no step ends the search: later ones would have a step placed in it before them.
    while not placed[-1].isEmpty():
        waiting = moved.where("before_up >= 0")
        known = reduce(DataFrame.unionByName, [*placed, waiting]).select(
            "link_id", F.col("id").alias("before_id"), F.col("up").alias("before_up"), F.col("before_id").alias("next_id"),
            F.col("before_up").alias("next_up"), F.col("entered").alias("more_entered"), F.col("left").alias("more_left"),
        )
        moved = materialize(
            waiting.join(known, ["link_id", "before_id", "before_up"]).select(
                "link_id", "id", "up", F.col("next_id").alias("before_id"), F.col("next_up").alias("before_up"),
                (F.col("entered") + F.col("more_entered")).alias("entered"), (F.col("left") + F.col("more_left")).alias("left"),
            )
        )
        placed.append(moved.where("before_up = -1"))
    entering = F.max(F.when(F.col("up") == 0, F.struct("entered", "left")))
    places = reduce(DataFrame.unionByName, placed).groupBy("link_id", "id").agg(
        entering["entered"].cast("bigint").alias("position"),
        (entering["entered"] - entering["left"]).cast("int").alias("depth"),
        (F.max("entered") - entering["entered"]).cast("bigint").alias("replies_below"),
    )
    return nodes.join(places, ["link_id", "id"], "left").select(
        "link_id", "position", "id", "depth", "replies_below", "controversiality"
    )
