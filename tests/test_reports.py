import random

import pytest

from threadlens.operators import threads
from threadlens.plans import reports as jobs
from tests.oracle import assert_same

CASES = [
    ("comment_post_join", jobs.comment_post_join, jobs.COMMENT_POST_JOIN_SQL),
    ("quarterly_controversy", jobs.quarterly_controversy, jobs.QUARTERLY_CONTROVERSY_SQL),
    ("monthly_mean_score", jobs.monthly_mean_score, jobs.MONTHLY_MEAN_SCORE_SQL),
    ("yearly_score_quartiles", jobs.yearly_score_quartiles, jobs.YEARLY_SCORE_QUARTILES_SQL),
    ("score_histogram", jobs.score_histogram, jobs.SCORE_HISTOGRAM_SQL),
    ("created_time_parts", jobs.created_time_parts, jobs.CREATED_TIME_PARTS_SQL),
    ("self_post_score", jobs.self_post_score, jobs.SELF_POST_SCORE_SQL),
    ("self_post_score_by_community", jobs.self_post_score_by_community, jobs.SELF_POST_SCORE_BY_COMMUNITY_SQL),
    ("standout_authors", jobs.standout_authors, jobs.STANDOUT_AUTHORS_SQL),
    ("hourly_weekday_activity", jobs.hourly_weekday_activity, jobs.HOURLY_WEEKDAY_ACTIVITY_SQL),
    ("community_year_overview", jobs.community_year_overview, jobs.COMMUNITY_YEAR_OVERVIEW_SQL),
    ("score_timeline", jobs.score_timeline, jobs.SCORE_TIMELINE_SQL),
    ("score_timeline_monthly", jobs.score_timeline_monthly, jobs.SCORE_TIMELINE_MONTHLY_SQL),
    ("monthly_controversy_rate", jobs.monthly_controversy_rate, jobs.MONTHLY_CONTROVERSY_RATE_SQL),
    ("comment_delay_buckets", jobs.comment_delay_buckets, jobs.COMMENT_DELAY_BUCKETS_SQL),
    ("thread_reply_depth", jobs.thread_reply_depth, jobs.THREAD_REPLY_DEPTH_SQL),
    ("troublemakers", jobs.troublemakers, jobs.TROUBLEMAKERS_SQL),
    ("discussion_coverage", jobs.discussion_coverage, jobs.DISCUSSION_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_salted_pair_join_matches_plain_join(spark, sf01):
    from threadlens.sources.tables import read_table

    comments, posts = read_table(spark, sf01, "comments"), read_table(spark, sf01, "submissions")
    salted = threads.comment_post_pairs(comments, posts, hot_rows=5)
    assert_same(salted, jobs.COMMENT_POST_JOIN_SQL, sf01)


def test_reply_depths_on_made_up_threads(spark):

    # Made-up comments: a chain of three, a reply to a missing comment, a two-comment loop, a later crawl.
    rows = [
        ("a", 1, "t3_p", "x"), ("b", 1, "t1_a", "x"), ("c", 1, "t1_b", "x"), ("c", 2, "t1_b", "y"),
        ("d", 1, "t1_gone", "x"), ("e", 1, "t1_f", "x"), ("f", 1, "t1_e", "x"),
    ]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, parent_id string, subreddit string")
    got = {r.id: (r.subreddit, r.depth) for r in threads.reply_depths(df).collect()}
    assert got == {"a": ("x", 1), "b": ("x", 2), "c": ("y", 3), "d": ("x", None), "e": ("x", None), "f": ("x", None)}


def test_reply_depths_of_a_long_chain(spark):

    rows = [(str(i), 1, f"t1_{i - 1}" if i else "t3_p", "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "id string, retrieved_on long, parent_id string, subreddit string")
    assert {(int(r.id), r.depth) for r in threads.reply_depths(df).collect()} == {(i, i + 1) for i in range(1000)}


def test_a_comment_crawled_three_times_counts_once(spark, tmp_path):
    crawls = [("a", "pond", 2020, 1, 0, 10), ("a", "pond", 2020, 1, 1, 30), ("a", "pond", 2020, 1, 0, 20), ("b", "pond", 2020, 1, 0, 5)]
    columns = "id string, subreddit string, year int, month int, controversiality long, retrieved_on long"
    spark.createDataFrame(crawls, columns).write.parquet(str(tmp_path / "comments.parquet"))
    spark.createDataFrame([("pond", True)], "subreddit string, in_study boolean").write.parquet(str(tmp_path / "communities.parquet"))
    assert [tuple(row) for row in jobs.monthly_controversy_rate(spark, str(tmp_path)).collect()] == [("pond", 2020, 1, 2, 2, 1, 0.5)]


def test_discussions_in_reading_order(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(jobs.discussion_threads(spark, folder), jobs.DISCUSSION_THREADS_SQL, folder)


def test_loops_and_lost_parents_have_no_place_in_a_discussion(spark):
    rows = [("a", "t3_p", "9"), ("b", "t1_a", "1"), ("c", "t3_p", None), ("d", "t1_gone", "1"), ("e", "t1_f", "1"), ("f", "t1_e", "1"), ("g", "t3_q", "1"), ("h", "t1_a", "999999")]
    table = spark.createDataFrame([(i, 1, "t3_p", parent, time, 0) for i, parent, time in rows],
                                  "id string, retrieved_on bigint, link_id string, parent_id string, created_utc string, controversiality bigint")
    found = {row["id"]: (row["position"], row["depth"], row["replies_below"]) for row in threads.discussion_threads(table).collect()}
    assert found == {"a": (1, 1, 2), "b": (2, 2, 0), "h": (3, 2, 0), "c": (4, 1, 0)} | {i: (None, None, None) for i in "defg"}
    assert threads.discussion_threads(table.limit(0)).count() == 0


def test_long_and_short_discussions_have_the_same_reading_order(spark):
    loop = [("t3_x", "a", "t1_b"), ("t3_x", "b", "t1_a"), ("t3_x", "c", "t3_x"), ("t3_x", "d", "t1_c"), ("t3_y", "e", "t1_c"), ("t3_x", "f", "t3_x")]
    schema = "link_id string, id string, parent_id string, retrieved_on long, created_utc string, controversiality long"
    rows = spark.createDataFrame([(*row, 1, str(i), 0) for i, row in enumerate(loop)], schema)
    rnd, grown = random.Random(2), []
    for i in range(400):
        link, above = f"t3_{i % 7 * (i % 3)}", rnd.randrange(i + 1)
        parent = f"t1_{above}" if above < i and grown[above][0] == link else rnd.choice([link, link, "t1_lost"])
        grown.append((link, str(i), parent, 1, rnd.choice([None, str(rnd.randrange(300_000))]), i % 2))
    comments = spark.createDataFrame(grown, schema)
    found = {row["id"]: (row["position"], row["depth"], row["replies_below"]) for row in threads.discussion_threads(rows).collect()}
    assert found == {"a": (None,) * 3, "b": (None,) * 3, "c": (1, 1, 1), "d": (2, 2, 0), "e": (None,) * 3, "f": (3, 1, 0)}
    for table in (rows, comments):
        short, mixed = (threads.discussion_threads(table, most) for most in (50_000, 3))
        assert short.count() == mixed.count() and short.exceptAll(mixed).isEmpty()
