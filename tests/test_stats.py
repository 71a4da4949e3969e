import math

import pytest
from pyspark.sql import functions as F

from threadlens.operators import stats


def test_tukey_known_answer(spark):
    rows = [("a", v) for v in (1, 2, 3)] + [("b", v) for v in (2, 3, 4)] + [("c", v) for v in (6, 7, 8)]
    out = {(r.group1, r.group2): r for r in stats.tukey_hsd(spark.createDataFrame(rows, "g string, v long"), "g", "v").collect()}
    assert [round(out[k].meandiff, 6) for k in [("a", "b"), ("a", "c"), ("b", "c")]] == [1, 5, 4]
    assert [round(out[k].p_adj, 6) for k in [("a", "b"), ("a", "c"), ("b", "c")]] == [0.482727, 0.002101, 0.006494]
    half = out[("a", "b")].upper - out[("a", "b")].meandiff
    assert round(half, 6) == 2.505236
    assert [out[k].reject for k in [("a", "b"), ("a", "c"), ("b", "c")]] == [False, True, True]


def test_linear_trend_known_answer(spark):
    df = spark.createDataFrame([(1, x, y) for x, y in zip(range(1, 6), [2.0, 4.0, 5.0, 4.0, 5.0])], "g int, x long, y double")
    r = stats.linear_trend(df, "x", "y", by=["g"]).first()
    assert (r.n, round(r.slope, 6), round(r.intercept, 6)) == (5, 0.6, 2.2)
    assert (round(r.r, 6), round(r.stderr, 6), round(r.p_value, 6)) == (0.774597, 0.282843, 0.124027)


def test_linear_trend_constant_x_is_null(spark):
    df = spark.createDataFrame([(1, 3, 1.0), (1, 3, 2.0), (1, 3, 5.0)], "g int, x long, y double")
    r = stats.linear_trend(df, "x", "y", by=["g"]).first()
    assert (r.slope, r.intercept, r.r, r.stderr, r.p_value) == (None,) * 5


def test_categorical_ols_known_answer(spark):
    counts = {"a": [10, 12, 17], "b": [20, 24, 25], "c": [5, 9]}
    rows = [(m + 1, a, v) for a, vs in counts.items() for m, v in enumerate(vs)]
    coefs, fit = stats.categorical_ols(spark.createDataFrame(rows, "month int, author string, n long"), "n", ["month", "author"])
    got = {r.term: round(r.coef, 6) for r in coefs.collect()}
    assert got == {"Intercept": 9.833333, "month=02": 3.333333, "month=03": 6.166667, "author=b": 10.0, "author=c": -4.5}
    f = fit.first()
    assert (round(f.r2, 6), round(f.f, 6), f.df_resid) == (0.988581, 64.932692, 3)


@pytest.mark.parametrize(
    "x,y,u1,z,p",
    [
        ([1, 2, 2, 3], [2, 3, 4, 5], 2.5, 1.488351, 0.136658),
        ([1, 2, 3], [4, 5, 6], 0.0, None, 0.1),
        (list(range(1, 13)), list(range(101, 113)), 0.0, 4.128054, 3.658455e-05),
    ],
)
def test_mann_whitney_known_answers(spark, x, y, u1, z, p):
    rows = [(True, float(v)) for v in x] + [(False, float(v)) for v in y]
    r = stats.mann_whitney_u(spark.createDataFrame(rows, "sample boolean, value double")).first()
    assert r.u1 == u1
    assert r.z == z if z is None else round(r.z, 6) == z
    assert math.isclose(r.p_value, p, rel_tol=1e-5)


def test_mann_whitney_symmetric(spark):
    rows = [(i % 3 == 0, float(i % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "sample boolean, value double")
    a = stats.mann_whitney_u(df).first()
    b = stats.mann_whitney_u(df.withColumn("sample", ~F.col("sample"))).first()
    assert math.isclose(a.p_value, b.p_value, rel_tol=1e-12)
