"""Jobs that compare the study communities: the authors they share and the words that set them apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import communities
from threadlens.sources.tables import read_table


def _tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in ("submissions", "comments", "communities")]


def shared_authors(spark: SparkSession, folder: str) -> DataFrame:
    """How far each pair of study communities shares its authors, which tests between them assume it does not."""
    return communities.shared_authors(*_tables(spark, folder))


def community_keywords(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The words that set each study community apart from the others."""
    return communities.typical_words(communities.community_words(*_tables(spark, folder)), k)


# DuckDB statements stating what the jobs above return, over views named after the tables.
SHARED_AUTHORS_SQL = """
WITH study AS (SELECT subreddit_id, subreddit AS g FROM communities WHERE in_study),
latest AS (SELECT DISTINCT id, author, subreddit_id FROM submissions
           QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id)),
posts AS (SELECT id, author, g FROM latest JOIN study USING (subreddit_id)
          WHERE author IS NOT NULL AND author <> '[deleted]'),
members AS (SELECT DISTINCT author, g
            FROM (SELECT author, subreddit_id FROM submissions UNION ALL SELECT author, subreddit_id FROM comments)
            JOIN study USING (subreddit_id) WHERE author IS NOT NULL AND author <> '[deleted]'),
pairs AS (SELECT x.g AS group1, y.g AS group2 FROM study x JOIN study y ON x.g COLLATE "C" < y.g COLLATE "C")
SELECT group1, group2,
       (SELECT count(*) FROM members WHERE g = group1) AS authors1,
       (SELECT count(*) FROM members WHERE g = group2) AS authors2,
       (SELECT count(*) FROM members m JOIN members n USING (author) WHERE m.g = group1 AND n.g = group2) AS shared,
       (SELECT avg(CASE WHEN author IN (SELECT m.author FROM members m JOIN members n USING (author)
                                        WHERE m.g = group1 AND n.g = group2) THEN 1.0 ELSE 0.0 END)
        FROM posts WHERE g IN (group1, group2)) AS post_share
FROM pairs
"""

COMMUNITY_KEYWORDS_SQL = r"""
WITH texts AS (
  SELECT subreddit_id, unnest([title, selftext]) AS text FROM (
    SELECT DISTINCT id, subreddit_id, title, selftext FROM submissions
    QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id))
  UNION ALL
  SELECT subreddit_id, body FROM (
    SELECT DISTINCT id, subreddit_id, body FROM comments
    QUALIFY retrieved_on = max(retrieved_on) OVER (PARTITION BY id))),
words AS (
  SELECT subreddit, lower(unnest(regexp_extract_all(text, '\p{L}[\p{L}\p{M}]*'))) AS word
  FROM texts JOIN communities USING (subreddit_id)
  WHERE in_study AND text NOT IN ('[deleted]', '[removed]')),
counts AS (SELECT subreddit, word, count(*) AS a FROM words GROUP BY ALL),
cells AS (
  SELECT subreddit, word, a, sum(a) OVER (PARTITION BY word) - a AS b,
         sum(a) OVER (PARTITION BY subreddit) AS c, sum(a) OVER () - sum(a) OVER (PARTITION BY subreddit) AS d
  FROM counts),
scored AS (
  SELECT subreddit, word, a AS occurrences, (a + b) / (c + d) AS s,
         2 * (a * ln(a / (c * s)) + CASE WHEN b > 0 THEN b * ln(b / (d * s)) ELSE 0 END) AS g2
  FROM cells WHERE a / c > b / d)
SELECT subreddit, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY round(g2, 9) DESC, word COLLATE "C") AS INTEGER) AS rank,
       word, occurrences, g2
FROM scored QUALIFY rank <= 25
"""
