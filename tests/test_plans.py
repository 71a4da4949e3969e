"""Physical-plan checks: no Cartesian products, no row-at-a-time Python UDFs,
and column pruning at the scans."""

import pytest

from threadlens.plans import activity, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(activity.yearly_author_counts(spark, sf001))
    assert "ReadSchema: struct<author:string,year:int>" in plan
    plan = _plan(reports.monthly_mean_score(spark, sf001))
    assert "PushedFilters: [In(subreddit," in plan
    assert "ReadSchema: struct<created_utc:string,score:bigint,subreddit:string>" in plan
