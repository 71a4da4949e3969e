import pytest

from tests.oracle import assert_same
from threadlens.operators import communities as operators
from threadlens.plans import communities as jobs


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_community_jobs_match_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same(jobs.shared_authors(spark, folder), jobs.SHARED_AUTHORS_SQL, folder)
    assert_same(jobs.community_keywords(spark, folder), jobs.COMMUNITY_KEYWORDS_SQL, folder)


def test_communities_without_authors_keep_their_pair(spark):
    listed = spark.createDataFrame([("1", "a", True), ("2", "b", True), ("3", "c", False)], "subreddit_id string, subreddit string, in_study boolean")
    schema = "id string, retrieved_on bigint, author string, subreddit_id string"
    posts = spark.createDataFrame([("p", 1, "ann", "1"), ("p", 2, "[deleted]", "1"), ("q", 1, None, "2")], schema)
    rows = operators.shared_authors(posts, posts.limit(0), listed).collect()
    assert [tuple(row) for row in rows] == [("a", "b", 1, 0, 0, None)]


def test_typical_words_of_a_single_community(spark):
    counts = spark.createDataFrame([("a", "word", 3)], "community string, word string, occurrences bigint")
    assert operators.typical_words(counts).count() == 0
