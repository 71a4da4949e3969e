"""Randomised checks of the numeric operators against direct computations."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadlens.operators import stats, summaries

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=0, max_size=40)


def _hist(vals, bins):
    xs = [float(v) for v in vals if v is not None]
    if not xs:
        return []
    lo, hi = min(xs), max(xs)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    counts = [0] * bins
    for x in xs:
        b = next((i for i in range(bins) if lo + i * w <= x < lo + (i + 1) * w), bins - 1)
        counts[b] += 1
    return counts


@SETTINGS
@given(vals=values, bins=st.integers(1, 12))
def test_histogram_matches_direct_binning(spark, vals, bins):
    df = spark.createDataFrame([(v,) for v in vals] or [(None,)], "v long")
    got = [r.n for r in summaries.equal_width_histogram(df, "v", bins).orderBy("bin").collect()]
    assert got == _hist(vals, bins)


def _quantile(xs, p):
    xs = sorted(xs)
    pos = (len(xs) - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@SETTINGS
@given(groups=st.dictionaries(st.sampled_from(["a", "b", "c"]), values, min_size=1))
def test_exact_quantiles_match_direct(spark, groups):
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows or [("a", None)], "g string, v long")
    got = {r.g: r for r in summaries.exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75), ("Q1", "Median", "Q3")).collect()}
    for g, vs in groups.items():
        xs = [v for v in vs if v is not None]
        if not xs:
            assert g not in got
            continue
        r = got[g]
        assert (r.Min, r.Max) == (min(xs), max(xs))
        for name, p in (("Q1", 0.25), ("Median", 0.5), ("Q3", 0.75)):
            assert math.isclose(getattr(r, name), _quantile(xs, p), abs_tol=1e-9)


def _midranks(pooled):
    order = np.argsort(pooled, kind="stable")
    ranks = np.empty(len(pooled))
    sorted_vals = np.asarray(pooled)[order]
    i = 0
    while i < len(pooled):
        j = i
        while j + 1 < len(pooled) and sorted_vals[j + 1] == sorted_vals[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2.0 + 1
        i = j + 1
    return ranks


@SETTINGS
@given(x=st.lists(st.integers(0, 30), min_size=1, max_size=30), y=st.lists(st.integers(0, 30), min_size=1, max_size=30))
def test_mann_whitney_u_matches_direct_ranks(spark, x, y):
    rows = [(True, float(v)) for v in x] + [(False, float(v)) for v in y]
    r = stats.mann_whitney_u(spark.createDataFrame(rows, "sample boolean, value double")).first()
    ranks = _midranks([float(v) for v in x + y])
    u1 = ranks[: len(x)].sum() - len(x) * (len(x) + 1) / 2
    assert math.isclose(r.u1, u1, abs_tol=1e-9)
    assert (r.n1, r.n2) == (len(x), len(y))
    assert 0.0 <= r.p_value <= 1.0
