import math

import pytest
from pyspark.sql import functions as F

from tests.scans import counted_rows
from tests.oracle import duck, rows_of
from threadlens.operators import stats, summaries
from threadlens.plans import analysis, reports

STUDY = "subreddit IN (SELECT subreddit FROM communities WHERE in_study)"


def test_tukey_group_statistics_match_sql(spark, sf01):
    got = {(r.group1, r.group2): r for r in analysis.community_tukey_hsd(spark, sf01).collect()}
    groups = duck(sf01).execute(
        f"SELECT subreddit, count(score), avg(score), var_samp(score) FROM submissions WHERE {STUDY} AND score IS NOT NULL GROUP BY 1"
    ).fetchall()
    info = {g: (n, m, v) for g, n, m, v in groups}
    k, total = len(info), sum(v[0] for v in info.values())
    mse = sum((n - 1) * (v or 0) for n, _, v in info.values()) / (total - k)
    names = sorted(info, key=lambda s: s.encode())
    assert len(got) == k * (k - 1) // 2
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            r = got[(a, b)]
            assert math.isclose(r.meandiff, info[b][1] - info[a][1], rel_tol=1e-9, abs_tol=1e-9)
            se = math.sqrt(mse / 2 * (1 / info[a][0] + 1 / info[b][0]))
            assert math.isclose(r.se, se, rel_tol=1e-9)
            assert 0.0 <= r.p_adj <= 1.0
            assert r.reject == (r.lower > 0 or r.upper < 0)


def test_controversy_trend_matches_sql(spark, sf01):
    got = {r.controversial: r for r in analysis.controversy_trend(spark, sf01).collect()}
    sql = f"""
    WITH q AS ({reports.QUARTERLY_CONTROVERSY_SQL})
    SELECT controversial, count(*), regr_slope(avg_submission_score, CAST(year || quarter AS BIGINT)),
           regr_intercept(avg_submission_score, CAST(year || quarter AS BIGINT)),
           corr(avg_submission_score, CAST(year || quarter AS BIGINT))
    FROM q WHERE avg_submission_score < 250 GROUP BY 1"""
    for flag, n, slope, intercept, r in duck(sf01).execute(sql).fetchall():
        row = got[flag]
        assert row.n == n
        assert math.isclose(row.slope, slope, rel_tol=1e-6)
        assert math.isclose(row.intercept, intercept, rel_tol=1e-6)
        assert math.isclose(row.r, r, rel_tol=1e-6)
        assert 0.0 <= row.p_value <= 1.0


def test_fitted_series_and_residual_bins(spark, sf01):
    series = analysis.controversy_fitted_series(spark, sf01)
    trend = {r.controversial: r for r in analysis.controversy_trend(spark, sf01).collect()}
    for r in series.collect():
        t = trend[r.controversial]
        assert r.x == int(r.year + str(r.quarter))
        assert math.isclose(r.fitted, t.slope * r.x + t.intercept, rel_tol=1e-12)
    bins = analysis.controversy_residual_bins(spark, sf01)
    per_class = {r.controversial: r.n for r in bins.groupBy("controversial").agg(F.sum("n").alias("n")).collect()}
    want = {r.controversial: r["count"] for r in series.where("fitted IS NOT NULL").groupBy("controversial").count().collect()}
    assert per_class == want
    assert bins.groupBy("controversial").count().where("count <> 10").count() == 0


def test_histogram_known_answers(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 5, 9, 10)], "v double")
    got = [r.n for r in summaries.equal_width_histogram(df, "v", 10).orderBy("bin").collect()]
    assert got == [1, 1, 1, 0, 0, 1, 0, 0, 0, 2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = summaries.equal_width_histogram(same, "v", 10).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper) == (2.5, 3.5)
    assert [r.n for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    empty = spark.createDataFrame([(None,)], "v double")
    assert summaries.equal_width_histogram(empty, "v", 10).count() == 0


def test_quartiles_known_answer_and_grid(spark):
    df = spark.createDataFrame([("a", 2020, v) for v in (1, 2, 4, 10)] + [("b", 2021, 5)], "g string, y int, v long")
    q = summaries.exact_quantiles(df, ["g", "y"], "v", (0.25, 0.5, 0.75), ("Q1", "Median", "Q3"))
    row = q.where("g = 'a'").first()
    assert (row.Min, row.Q1, row.Median, row.Q3, row.Max) == (1.0, 1.75, 3.0, 5.5, 10.0)
    grid = summaries.dense_grid(df, "g", "y").join(q, ["g", "y"], "left")
    assert grid.count() == 4 and grid.where("Min IS NULL").count() == 2


def test_approx_quartiles_within_rank_error(spark, sf01):
    approx = {(r.Subreddit, r.Year): r for r in reports.approx_yearly_quartiles(spark, sf01).collect()}
    exact = {(r.Subreddit, r.Year): r for r in reports.yearly_score_quartiles(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    rows = reports.timed_study_posts(spark, sf01).select("subreddit", F.year("ts").alias("y"), "score").collect()
    for key, a in approx.items():
        scores = sorted(r.score for r in rows if (r.subreddit, r.y) == key and r.score is not None)
        assert (a.Min, a.Max) == (exact[key].Min, exact[key].Max)
        n = len(scores)
        for p, v in ((0.25, a.Q1), (0.5, a.Median), (0.75, a.Q3)):
            if n == 0:
                assert v is None
                continue
            below = sum(s < v for s in scores)
            at_or_below = sum(s <= v for s in scores)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_rank_tests_run_on_tables(spark, sf01):
    r = analysis.self_vs_link_rank_test(spark, sf01).first()
    n1, n2 = duck(sf01).execute(
        "SELECT count(*) FILTER (WHERE is_self), count(*) FILTER (WHERE NOT is_self) FROM submissions "
        "WHERE score IS NOT NULL AND is_self IS NOT NULL"
    ).fetchone()
    assert (r.n1, r.n2) == (n1, n2)
    assert 0 <= r.u1 <= n1 * n2 and 0.0 <= r.p_value <= 1.0
    s = analysis.seasonality_rank_test(spark, sf01).first()
    assert s.n1 == s.n2


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_ranked_distinct_matches_running_total(spark, buckets):
    values = [(float(v), w) for v, w in zip(range(50), [i % 4 + 1 for i in range(50)])]
    df = spark.createDataFrame(values, "v double, w long")
    got = {r.v: r.below for r in stats.ranked_distinct(df, "v", "w", buckets).collect()}
    running = 0
    for v, w in values:
        assert got[v] == running
        running += w


def test_trend_by_run_ends_with_the_trend_over_all_years(spark, odd, tmp_path):
    runs = analysis.controversy_trend_by_run(spark, odd, out=str(tmp_path / "summary"))
    rows = [tuple(row) for row in runs.orderBy("through_year", "controversial").collect()]
    last = max(row[0] for row in rows)
    everything = rows_of([tuple(row) for row in analysis.controversy_trend(spark, odd).collect()])
    assert rows_of([row[1:] for row in rows if row[0] == last]) == everything
    assert len(rows) == 2 * len({row[0] for row in rows})
    again = analysis.controversy_trend_by_run(spark, odd, out=str(tmp_path / "summary"))
    assert rows_of([tuple(row) for row in again.collect()]) == rows_of(rows)


def test_reports_read_their_rows_once(spark, sf001):
    timed, read = counted_rows(reports.timed_study_posts(spark, sf001).select("subreddit", "ts", "score"))
    rows = reports.timed_study_posts(spark, sf001).count()
    for approximate in (False, True):
        before = read.value
        reports.yearly_quartiles(timed, approximate).collect()
        assert read.value - before == rows
    samples, read = counted_rows(spark.range(5000).selectExpr("id % 3 = 0 as sample", "cast(id * 7 % 900 as double) as value"))
    stats.mann_whitney_u(samples).collect()
    assert read.value == 5000
