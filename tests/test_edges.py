"""Rare inputs with answers worked out by hand, and the one-run reports."""

import os

import pytest
from pyspark.sql import functions as F

from threadlens.functions.time import utc_timestamp, year_month
from threadlens.operators import classify
from threadlens.plans import activity, analysis, models, reports

SPLIT = "id string, code int, month int, hour int, day int, score bigint, split string"


def test_epochs_in_milliseconds_keep_their_time(spark):
    rows = spark.createDataFrame([(1451639622000,), (-1,), (2**62,)], "e bigint")
    found = rows.select(year_month(utc_timestamp("e")).alias("month")).collect()
    assert [row["month"] for row in found] == ["47970-08", "1969-12", None]


@pytest.mark.parametrize("predict", [classify.knn_predict, classify.naive_bayes_predict, classify.random_forest_predict])
def test_no_training_rows_give_null_predictions(spark, predict):
    rows = spark.createDataFrame([("a", 1, 2, 3, 4, 5, "valid")], SPLIT)
    assert [tuple(row) for row in predict(rows).collect()] == [("a", "valid", 5, None)]
    assert predict(rows.limit(0)).count() == 0


def test_most_trees_decide(spark):
    rows = [(str(i), i % 3, 1 + i % 12, i % 24, 1 + i % 7, 10 * (i % 24 >= 12), "train" if i % 4 else "valid") for i in range(800)]
    found = classify.random_forest_predict(spark.createDataFrame(rows, SPLIT), num_trees=15, majority=True).collect()
    assert len(found) == 800 and sum(row["score"] == row["prediction"] for row in found) >= 760


def test_rerun_without_rows_empties_the_year(spark, sf001, tmp_path):
    posts = spark.read.parquet(os.path.join(sf001, "submissions.parquet")).where("year in (2018, 2019)")
    out = str(tmp_path / "features")
    for year in (2018, 2019):
        models.append_training_year(spark, posts, year, out)
    kept = posts.where("year = 2019").count()
    models.append_training_year(spark, posts.where("year = 2019"), 2018, out)
    assert {row["year"]: row["count"] for row in models.read_yearly_features(spark, out).groupBy("year").count().collect()} == {
        2019: kept
    }


def test_trend_keeps_a_class_without_points(spark):
    rows = [(True, "2019", q, "a", 10.0 * q) for q in (1, 2, 3)] + [(False, "2019", 1, "a", 900.0)]
    summary = spark.createDataFrame(
        rows, "controversial boolean, year string, quarter bigint, subreddit string, avg_submission_score double"
    )
    found = {row["controversial"]: (row["n"], row["slope"]) for row in analysis.summary_trend(summary, 250.0).collect()}
    assert found[False] == (0, None) and found[True] == (3, pytest.approx(10.0))


def test_seasonality_report_repeats_its_parts(spark, sf01):
    report = analysis.author_seasonality(spark, sf01)
    figures = {(r["part"], r["month"], r["author"], r["measure"]): r["value"] for r in report.collect()}
    assert len(figures) == report.count()
    for row in activity.author_month_activity(spark, sf01).collect():
        assert figures["activity", row["month"], row["author"], "n"] == row["n"]
    for row in analysis.author_month_ols(spark, sf01).collect():
        factor, _, level = row["term"].partition("=")
        key = (int(level) if factor == "month" else None, level if factor == "author" else None)
        assert figures[("coefficient", *key, "coef")] == pytest.approx(row["coef"])


def test_score_report_repeats_its_parts(spark, sf01, tmp_path):
    report = analysis.community_score_report(spark, sf01, out=str(tmp_path))
    parts = {row["part"]: row["count"] for row in report.groupBy("part").count().collect()}
    pairs, months = analysis.community_tukey_hsd(spark, sf01).count(), reports.monthly_mean_score(spark, sf01).count()
    assert parts == {"tukey": 5 * pairs, "monthly": months, "yearly": 5 * reports.yearly_score_quartiles(spark, sf01).count()}
    everyone, without = (spark.read.json(str(tmp_path / name)) for name in ("timeline_all", "timeline"))
    assert without.count() == everyone.where(F.col("subreddit") != reports.OUTLIER_COMMUNITY).count() < everyone.count()
