from threadlens.plans import activity as jobs
from tests.oracle import assert_same


def test_top_commenters_matches_sql(spark, sf01):
    df = jobs.top_commenters(spark, sf01)
    assert df.columns == ["rank", "author", "total_comments"]
    assert_same(df, jobs.TOP_COMMENTERS_SQL, sf01)


def test_top_commenters_writes_ranked_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    ranked = jobs.top_commenters(spark, sf001, out=out)
    names = [r.author for r in jobs.read_top_list(spark, out).collect()]
    assert names == [r.author for r in ranked.orderBy("rank").collect()]


def test_activity_queries_match_sql(spark, sf01):
    assert_same(jobs.yearly_author_counts(spark, sf01), jobs.YEARLY_AUTHOR_COUNTS_SQL, sf01)
    assert_same(jobs.top_author_comments(spark, sf01), jobs.TOP_AUTHOR_COMMENTS_SQL, sf01)
    assert_same(jobs.author_month_activity(spark, sf01), jobs.AUTHOR_MONTH_ACTIVITY_SQL, sf01)
    assert_same(jobs.month_activity_totals(spark, sf01), jobs.MONTH_ACTIVITY_TOTALS_SQL, sf01)
    assert_same(
        jobs.top_commenters_by_community(spark, sf01), jobs.TOP_COMMENTERS_BY_COMMUNITY_SQL, sf01
    )


def test_author_first_seen_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(jobs.author_first_seen(spark, folder), jobs.AUTHOR_FIRST_SEEN_SQL, folder)
        assert_same(jobs.community_newcomer_share(spark, folder), jobs.COMMUNITY_NEWCOMER_SHARE_SQL, folder)


def test_comments_crawled_again_count_once(spark, tmp_path):
    columns = "id string, retrieved_on bigint, author string, subreddit string, created_utc string, year int, month int"
    crawls = [("a", 1, "ann", "den", "100", 2020, 1), ("a", 2, "ann", "den", "100", 2020, 1), ("b", 1, "ann", "den", "200", 2020, 2)]
    crawls += [("c", 1, "bob", "den", "300", 2020, 2), ("c", 2, "[deleted]", "den", "300", 2020, 2)]
    spark.createDataFrame(crawls, columns).write.parquet(str(tmp_path / "comments.parquet"))
    spark.createDataFrame([("den", True)], "subreddit string, in_study boolean").write.parquet(str(tmp_path / "communities.parquet"))
    assert [tuple(row) for row in jobs.author_first_seen(spark, str(tmp_path)).collect()] == [("ann", 2020, 1, "den", 2)]
    share = {row["month"]: row["newcomer_share"] for row in jobs.community_newcomer_share(spark, str(tmp_path)).collect()}
    assert share == {1: 1.0, 2: 0.0}


def test_odd_rows(spark, odd):
    assert_same(jobs.top_commenters(spark, odd), jobs.TOP_COMMENTERS_SQL, odd)
    assert_same(jobs.yearly_author_counts(spark, odd), jobs.YEARLY_AUTHOR_COUNTS_SQL, odd)
    assert_same(jobs.author_month_activity(spark, odd), jobs.AUTHOR_MONTH_ACTIVITY_SQL, odd)
