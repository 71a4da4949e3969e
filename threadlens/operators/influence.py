"""Influence of authors: who is answered by authors who are themselves answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import materialize
from threadlens.operators.snapshots import latest_by_key
from threadlens.operators.threads import COMMENT_PREFIX, POST_PREFIX
from threadlens.schemas import DELETED_AUTHOR

# Steps between two checks of the ranks; each block of steps is one Spark job.
STEPS_PER_BLOCK = 8


def reply_counts(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """How often each ``author`` replied to each ``answered`` author.

    Comments and posts count once per id, by their latest crawl.  Replies to
    oneself and replies by or to a null or deleted author do not count.
    """
    comments = materialize(latest_by_key(comments.select("id", "retrieved_on", "author", "parent_id")))
    posts = latest_by_key(submissions.select("id", "retrieved_on", "author"))
    targets = comments.select(F.concat(F.lit(COMMENT_PREFIX), "id").alias("parent_id"), F.col("author").alias("answered"))
    targets = targets.unionByName(
        posts.select(F.concat(F.lit(POST_PREFIX), "id").alias("parent_id"), F.col("author").alias("answered"))
    )
    # An author's replies to one comment or post travel as one row.
    given = comments.where(F.col("author") != DELETED_AUTHOR).groupBy("parent_id", "author").agg(F.count("*").alias("n"))
    named = targets.where(F.col("answered") != DELETED_AUTHOR)
    pairs = given.join(named, "parent_id").where(F.col("author") != F.col("answered"))
    return pairs.groupBy("author", "answered").agg(F.sum("n").alias("replies"))


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 4e-4) -> DataFrame:
    """PageRank over weighted ``links`` (``source``, ``target``, ``weight``): ``node`` and ``rank``, which sum to 1.

    A node passes its rank on in proportion to the weights, and one without
    outgoing links to all nodes alike; ``tolerance`` bounds the relative error.
    Every node starts with a flow of 1.  Each step sends the damped flow along
    the links, and a node's score is the sum of all flows that reached it.
    Nodes without outgoing links only scale all scores alike, so dividing by
    their sum gives the ranks.
    """
    sent = links.groupBy("source").agg(F.sum("weight").alias("sent"))
    shares = links.join(sent, "source").select(
        "source", "target", (F.lit(damping) * F.col("weight") / F.col("sent")).alias("share")
    )
    nodes = materialize(links.select(F.explode(F.array("source", "target")).alias("node")).distinct())
    # Links of each node to itself, without a share, carry its score from step to step.
    kept = nodes.select(F.col("node").alias("source"), F.col("node").alias("target"), F.lit(None).cast("double").alias("share"))
    routes = materialize(shares.unionByName(kept).repartition("source"))
    state = nodes.select("node", F.lit(1.0).alias("flow"), F.lit(1.0).alias("score"), F.lit(None).cast("double").alias("gain"))
    own = F.col("share").isNull()
    while True:
        state = state.withColumn("start", F.col("score"))
        for _ in range(STEPS_PER_BLOCK):
            state = state.join(routes, F.col("node") == F.col("source")).groupBy(F.col("target").alias("node")).agg(
                F.coalesce(F.sum(F.col("flow") * F.col("share")), F.lit(0.0)).alias("flow"),
                *[F.max(F.when(own, F.col(name))).alias(name) for name in ("score", "gain", "start")],
            ).withColumn("score", F.col("score") + F.col("flow"))
        state = materialize(
            state.select("node", "flow", "score", (F.col("score") - F.col("start")).alias("gain"), F.col("gain").alias("before"))
        )
        # All later gains are at most growth / (1 - growth) times this block's, and in total at most the
        # flow left times damping / (1 - damping); no score is below 1.
        growth, gain, flow, total = state.agg(
            F.max(F.when(F.col("before") > 0, F.col("gain") / F.col("before"))),
            F.max(F.col("gain") / F.col("score")), F.sum("flow"), F.sum("score"),
        ).first()
        settled = growth is not None and growth < 1 and growth / (1 - growth) * gain <= tolerance
        if total is None or settled or flow * damping / (1 - damping) <= tolerance:
            return state.select("node", (F.col("score") / F.lit(total)).alias("rank"))
        state = state.drop("before")


def influential_authors(comments: DataFrame, submissions: DataFrame, damping: float = 0.85) -> DataFrame:
    """``author``, ``replies_received`` and ``rank`` of everyone who gives or receives a reply."""
    replies = materialize(reply_counts(comments, submissions))
    ranks = page_rank(replies.select(F.col("author").alias("source"), F.col("answered").alias("target"), F.col("replies").alias("weight")), damping)
    received = replies.groupBy(F.col("answered").alias("node")).agg(F.sum("replies").alias("received"))
    return ranks.join(received, "node", "left").select(
        F.col("node").alias("author"), F.coalesce("received", F.lit(0)).alias("replies_received"), "rank"
    )
