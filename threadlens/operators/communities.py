"""What the study communities share and what sets them apart: common authors and typical words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_small, materialize
from threadlens.operators.snapshots import latest_by_key
from threadlens.schemas import DELETED_AUTHOR

# Texts that the site puts in place of a deleted or removed one.
PLACEHOLDERS = ("[deleted]", "[removed]")
WORD = r"(\p{L}[\p{L}\p{M}]*)"


def in_study(rows: DataFrame, communities: DataFrame) -> DataFrame:
    """The rows of the study communities by their ``subreddit_id``, with the listed name as ``community``."""
    study = communities.where("in_study").select("subreddit_id", F.col("subreddit").alias("community"))
    return rows.join(broadcast_if_small(study), "subreddit_id")


def community_pairs(communities: DataFrame) -> DataFrame:
    """Every pair of study communities once, as ``group1`` before ``group2``."""
    listed = communities.where("in_study").agg(F.sort_array(F.collect_set("subreddit")).alias("names"))
    first = listed.select("names", F.posexplode("names").alias("place", "group1"))
    return first.select("group1", F.explode(F.slice("names", F.col("place") + 2, F.size("names"))).alias("group2"))


def shared_authors(submissions: DataFrame, comments: DataFrame, communities: DataFrame) -> DataFrame:
    """Per pair of study communities: authors of each, authors of both, and the latter's share of the posts.

    An author belongs to a community with one post or comment there.  Authors are
    first counted by the set of communities they belong to; pairs are formed from
    these few counts, never from authors.
    """
    author = F.col("author").isNotNull() & (F.col("author") != DELETED_AUTHOR)
    columns = ["author", "subreddit_id"]
    latest = latest_by_key(submissions.select("id", "retrieved_on", *columns)).select(*columns, F.lit(1).alias("posts"))
    seen = submissions.select(*columns).unionByName(comments.select(*columns)).withColumn("posts", F.lit(0))
    cells = in_study(seen.unionByName(latest).where(author), communities).groupBy("author", "community").agg(F.sum("posts").alias("posts"))
    members = cells.groupBy("author").agg(F.sort_array(F.collect_list(F.struct("community", "posts"))).alias("cells"))
    counts = (
        members.select(F.col("cells.community").alias("together"), F.explode("cells").alias("cell"))
        .groupBy("together", F.col("cell.community").alias("own"))
        .agg(F.count(F.lit(1)).alias("authors"), F.sum("cell.posts").alias("posts"))
    )
    sides = [F.struct(F.col(own).alias("own"), F.col(other).alias("other")) for own, other in (("group1", "group2"), ("group2", "group1"))]
    pairs = community_pairs(communities).select("group1", "group2", F.explode(F.array(*sides)).alias("side")).select("group1", "group2", "side.*")
    both, first = F.array_contains("together", F.col("other")), F.col("own") == F.col("group1")

    def total(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    return pairs.join(counts, "own", "left").groupBy("group1", "group2").agg(
        total("authors", first).alias("authors1"),
        total("authors", ~first).alias("authors2"),
        total("authors", first & both).alias("shared"),
        (total("posts", both) / F.nullif(F.sum("posts"), F.lit(0))).alias("post_share"),
    )


def community_words(submissions: DataFrame, comments: DataFrame, communities: DataFrame) -> DataFrame:
    """How often each word occurs in each study community: ``community``, ``word`` and ``occurrences``.

    Every post and comment counts once, by its latest crawl; words are in lower case.
    """
    texts = []
    for rows, names in ((submissions, ["title", "selftext"]), (comments, ["body"])):
        latest = latest_by_key(rows.select("id", "retrieved_on", "subreddit_id", *names))
        texts.append(latest.select("subreddit_id", F.explode(F.array(*names)).alias("text")))
    kept = in_study(texts[0].unionByName(texts[1]).where(~F.col("text").isin(*PLACEHOLDERS)), communities)
    words = kept.select("community", F.explode(F.regexp_extract_all("text", F.lit(WORD))).alias("word"))
    return words.groupBy("community", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))


def typical_words(counts: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` words of each community that are most over-represented there, by the log-likelihood ratio ``g2``.

    Compares a word's share in a community with its share in all others together.
    """
    counts = materialize(counts)
    everywhere = Window.partitionBy()
    totals = counts.groupBy("community").agg(F.sum("occurrences").cast("double").alias("c"))
    totals = totals.withColumn("d", F.sum("c").over(everywhere) - F.col("c"))
    by_word = counts.groupBy("word").agg(F.sum("occurrences").alias("total"))
    a, b, c, d = (F.col(name) for name in "abcd")
    cells = counts.join(by_word, "word").join(broadcast_if_small(totals), "community").withColumns(
        {"a": F.col("occurrences").cast("double"), "b": (F.col("total") - F.col("occurrences")).cast("double")}
    )
    level = (a + b) / (c + d)
    other = F.when(b > 0, b * F.ln(b / (d * level))).otherwise(0.0)
    over = cells.where(a / c > b / F.nullif(d, F.lit(0.0))).withColumn("g2", 2 * (a * F.ln(a / (c * level)) + other))
    ranked = over.withColumn("rank", F.row_number().over(Window.partitionBy("community").orderBy(F.desc("g2"), "word")))
    return ranked.where(F.col("rank") <= k).select(F.col("community").alias("subreddit"), "rank", "word", "occurrences", "g2")
