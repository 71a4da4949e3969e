import math
import random

import numpy as np
import pytest

from threadlens.functions import distributions as dist
from threadlens.operators import factors, stats

EXAMPLE = [(m + 1, a, v) for a, own in {"a": [10, 12, 17], "b": [20, 24, 25], "c": [5, 9]}.items() for m, v in enumerate(own)]


def design(rows: list[tuple], chosen: list[int]) -> np.ndarray:
    """The 0/1 matrix with an intercept and a column for each level but a factor's first."""
    columns = [np.ones(len(rows))]
    for factor in chosen:
        levels = sorted({row[factor] for row in rows})
        columns += [np.array([row[factor] == level for row in rows], dtype=float) for level in levels[1:]]
    return np.stack(columns, axis=1)


def residuals(rows: list[tuple], chosen: list[int]) -> np.ndarray:
    y, x = np.array([row[-1] for row in rows], dtype=float), design(rows, chosen)
    return y - x @ np.linalg.lstsq(x, y, rcond=None)[0]


def test_diagnostics_known_answer(spark):
    table = spark.createDataFrame(EXAMPLE, "month int, author string, n long")
    found = factors.residual_diagnostics(table, "n", ["month", "author"]).first()
    want = (0.677889, 0.712522, -0.313554, 1.857988, 0.565818, 0.753588, 2.224359, 4.555827)
    assert tuple(round(value, 6) for value in found) == want


def test_diagnostics_match_a_dense_regression_over_many_partitions(spark):
    random_ = random.Random(1)
    # One level has a single row, which makes its term nearly dependent on others.
    rows = [(i % 12 + 1, f"author{i % 37}", random_.randint(0, 400)) for i in range(444)] + [(3, "rare", 7)]
    table = spark.createDataFrame(rows + [(None, "a", 5), (4, None, 5), (4, "b", None)], "month int, author string, n long")
    found = factors.residual_diagnostics(table.repartition(7), "n", ["month", "author"]).first()
    rows.sort()
    e = residuals(rows, [0, 1])
    assert math.isclose(found.durbin_watson, np.square(np.diff(e)).sum() / np.square(e).sum(), rel_tol=1e-9)
    assert math.isclose(found.condition_number, np.linalg.cond(design(rows, [0, 1])), rel_tol=1e-9)
    moments = [np.mean(e**power) for power in (2, 3, 4)]
    assert math.isclose(found.skew, moments[1] / moments[0] ** 1.5, rel_tol=1e-8)
    assert math.isclose(found.kurtosis, moments[2] / moments[0] ** 2, rel_tol=1e-9)


def test_diagnostics_without_a_test(spark):
    def of(rows):
        return tuple(factors.residual_diagnostics(spark.createDataFrame(rows, "month int, author string, n long"), "n", ["month", "author"]).first())

    assert of([(month, "only", month * 7 % 5) for month in range(1, 13)])[:7] == (None,) * 7
    exact = [(month, author, month + 10 * place) for month in range(1, 7) for place, author in enumerate("xyz")]
    assert of(exact)[:7] == (None,) * 7 and of(exact)[7] > 1
    # Two authors who never share a month: their effects and those of the months can't be told apart.
    assert of([(1, "x", 1), (2, "x", 5), (3, "y", 2), (4, "y", 9)] * 3)[7] is None
    assert of([]) == (None,) * 8
    few = of(EXAMPLE[:7])
    assert few[0] is None and few[1] is None and few[4] is not None


def test_successive_squares_carry_over_partition_borders(spark):
    values = [(i, float(i * i % 101)) for i in range(5000)]
    table = spark.createDataFrame(values, "at int, e double").repartition(9)
    assert factors.successive_squares(table, "e", ["at"]) == np.square(np.diff([e for _, e in values])).sum()
    assert factors.successive_squares(table.limit(0), "e", ["at"]) == 0


@pytest.mark.parametrize("seed", range(3))
def test_factor_tests_match_nested_dense_regressions(spark, seed):
    random_ = random.Random(seed)
    names = ["subreddit", "month", "hour", "day"]
    rows = []
    for _ in range(700):
        place = random_.randrange(4)
        # With seed 1 the hour follows from the day, so that it adds no terms of its own.
        day = random_.randint(1, 7)
        hour = day % 3 if seed == 1 else random_.randrange(24)
        rows.append(("ABab"[place], random_.randint(1, 12), hour, day, int(random_.gauss(0, 30)) + 10**6 + place * 9))
    table = spark.createDataFrame(rows, "subreddit string, month int, hour int, day int, score long")
    found = {row.feature: row for row in factors.factor_tests(table, "score", names).collect()}
    full, rank = np.square(residuals(rows, [0, 1, 2, 3])).sum(), np.linalg.matrix_rank(design(rows, [0, 1, 2, 3]))
    for i, name in enumerate(names):
        others = [k for k in range(4) if k != i]
        df = rank - np.linalg.matrix_rank(design(rows, others))
        assert (found[name].df, found[name].df_resid) == (df, len(rows) - rank)
        if df == 0:
            assert (found[name].sum_sq, found[name].f, found[name].p_value) == (0, None, None)
            continue
        explained = np.square(residuals(rows, others)).sum() - full
        assert math.isclose(found[name].sum_sq, explained, rel_tol=1e-6)
        assert math.isclose(found[name].p_value, dist.f_upper(explained / df / (full / (len(rows) - rank)), df, len(rows) - rank), abs_tol=1e-7)


def test_factor_tests_with_one_factor_match_the_regression(spark):
    table = spark.createDataFrame([row[1:] for row in EXAMPLE], "author string, n long")
    fit = stats.categorical_ols(table, "n", ["author"])[1].first()
    found = factors.factor_tests(table, "n", ["author"]).first()
    assert (found.df, found.df_resid) == (fit.df_model, fit.df_resid)
    assert math.isclose(found.f, fit.f, rel_tol=1e-9) and math.isclose(found.p_value, fit.f_p_value, rel_tol=1e-9)
    assert [tuple(row) for row in factors.factor_tests(table.limit(0), "n", ["author"]).collect()] == [("author", 0, 0, 0.0, None, None)]
