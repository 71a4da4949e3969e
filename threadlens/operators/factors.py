"""Regression on categories, from sums per pair of levels.

One scan counts the rows of every pair of levels and adds up the response.  These
sums are the normal equations of any model without interactions on these factors,
however many rows there are, so that models are compared without reading the rows
again.  The number of levels of all factors together must fit the driver as a square
matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.functions import distributions as dist
from threadlens.operators.joins import broadcast_if_small, materialize

FACTOR_TEST_SCHEMA = "feature string, df bigint, df_resid bigint, sum_sq double, f double, p_value double"
DIAGNOSTICS_SCHEMA = (
    "omnibus double, omnibus_p_value double, skew double, kurtosis double, jarque_bera double, jb_p_value double, "
    "durbin_watson double, condition_number double"
)
# Directions that hold less than this share of a scaled design are taken for exact dependence.
DEPENDENT = 1e-12


@dataclass(frozen=True)
class FactorSums:
    """Counts and response sums of the terms: the intercept, then every level of each factor in order."""

    terms: list[tuple[str | None, object]]
    products: np.ndarray
    sums: np.ndarray
    squares: float
    mean: float

    @property
    def rows(self) -> int:
        return int(self.products[0, 0])

    def of(self, factors: Sequence[str]) -> list[int]:
        """The places of the intercept and of all levels of some factors."""
        return [i for i, (factor, _) in enumerate(self.terms) if factor is None or factor in factors]

    def fit(self, factors: Sequence[str]) -> tuple[int, float]:
        """The number of independent terms of a model and the squares that it leaves unexplained."""
        places = self.of(factors)
        counts = np.diag(self.products)[places]
        scale = 1 / np.sqrt(np.maximum(counts, 1))
        values, vectors = np.linalg.eigh(self.products[np.ix_(places, places)] * np.outer(scale, scale))
        kept = values > DEPENDENT * len(places)
        explained = (vectors[:, kept].T @ (self.sums[places] * scale)) ** 2 / values[kept]
        return int(kept.sum()), max(0.0, self.squares - math.fsum(explained))


def factor_sums(df: DataFrame, response: str, factors: Sequence[str]) -> FactorSums:
    """Sums of an integer ``response`` about its mean, over the rows where no factor and no response is null."""
    rows = df.select(F.col(response).cast("decimal(19,0)").alias("_y"), *factors).dropna()
    sets = [[], *([factor] for factor in factors), *(list(pair) for pair in combinations(factors, 2))]
    # Sums of whole numbers are exact, in whatever order the tasks add them up.
    sums = rows.groupingSets(sets, *factors).agg(
        F.count("*").alias("_n"), F.sum("_y").alias("_s"), F.sum(F.col("_y") * F.col("_y")).alias("_q")
    )
    cells, whole = {}, (0, 0, 0)
    for row in sums.toLocalIterator():
        levels = tuple((factor, row[factor]) for factor in factors if row[factor] is not None)
        cells[levels] = row["_n"], int(row["_s"] or 0)
        if not levels:
            whole = row["_n"], int(row["_s"] or 0), int(row["_q"] or 0)
    n, total, squares = whole
    levels = [key[0] for key in cells if len(key) == 1]
    terms = [(None, None), *(level for factor in factors for level in sorted(own for own in levels if own[0] == factor))]
    place = {term: i for i, term in enumerate(terms)}
    products, about_mean = np.zeros((len(terms), len(terms))), np.zeros(len(terms))
    for key, (count, own) in cells.items():
        i, j = (place[key[0]] if key else 0), (place[key[-1]] if key else 0)
        products[i, j] = products[j, i] = count
        if len(key) == 1:
            products[0, i] = products[i, 0] = count
            about_mean[i] = (own * n - count * total) / n
    return FactorSums(terms, products, about_mean, (squares * n - total * total) / n if n else 0.0, total / n if n else 0.0)


def factor_tests(df: DataFrame, response: str, factors: Sequence[str]) -> DataFrame:
    """Which factors explain the response while the others are held fixed: an F test of each factor's effects.

    Compares the model with all factors with the one that leaves a factor out.
    ``df`` is the number of independent terms that it adds and ``sum_sq`` what
    they explain.  ``f`` and ``p_value`` are null where nothing is added, no
    degrees of freedom are left or the full model fits exactly.
    """
    sums = factor_sums(df, response, factors)
    rank, left = sums.fit(factors)
    rest, rows = sums.rows - rank, []
    for factor in factors:
        smaller, more = sums.fit([other for other in factors if other != factor])
        added = rank - smaller
        explained = max(0.0, more - left) if added else 0.0
        tested = added > 0 and rest > 0 and left > DEPENDENT * sums.squares
        f = explained / added / (left / rest) if tested else None
        rows.append((factor, added, rest, explained, f, dist.f_upper(f, added, rest) if tested else None))
    return df.sparkSession.createDataFrame(rows, FACTOR_TEST_SCHEMA)


def successive_squares(df: DataFrame, value: str, order: Sequence[str]) -> float:
    """The squared differences between neighbouring values, added up in the order of some columns.

    Each task walks one range of the order; the first and last value of every
    range then close the gaps between them.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        total = 0.0
        for batch in batches:
            values = batch.column(0).to_numpy()
            if len(values):
                first = values[0] if first is None else first
                total += float(np.square(np.diff(values, prepend=values[0] if last is None else last)).sum())
                last = values[-1]
        if first is not None:
            row = {"part": TaskContext.get().partitionId(), "first": first, "last": last, "total": total}
            yield pa.RecordBatch.from_pylist([row])

    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).select(F.col(value).cast("double"))
    ranges = ordered.mapInArrow(walk, "part bigint, first double, last double, total double").collect()
    ranges.sort(key=lambda row: row["part"])
    gaps = ((after["first"] - before["last"]) ** 2 for before, after in zip(ranges, ranges[1:]))
    return math.fsum([*gaps, *(row["total"] for row in ranges)])


def residual_diagnostics(df: DataFrame, response: str, factors: Sequence[str]) -> DataFrame:
    """Whether a regression on categories can be trusted: tests of its residuals, and its condition number.

    The model is that of ``stats.categorical_ols``.  Residuals are normal if the
    omnibus and Jarque-Bera tests don't reject it, and independent in the order
    of the factors if ``durbin_watson`` is near 2.  Without residual degrees of
    freedom, or with an exact fit, only ``condition_number`` is given; it is null
    where terms depend on each other exactly.
    """
    spark = df.sparkSession
    sums = factor_sums(df, response, factors)
    if not sums.rows:
        return spark.createDataFrame([(None,) * 8], DIAGNOSTICS_SCHEMA)
    # The first level of each factor is the baseline and has no term.
    first = {factor: next(i for i, term in enumerate(sums.terms) if term[0] == factor) for factor in factors}
    places = [i for i in range(len(sums.terms)) if i not in first.values()]
    design = sums.products[np.ix_(places, places)]
    values = np.linalg.eigvalsh(design)
    condition = math.sqrt(values[-1] / values[0]) if values[0] > DEPENDENT * values[-1] else None
    rank, left = sums.fit(factors)
    if sums.rows <= rank or left <= DEPENDENT * sums.squares:
        return spark.createDataFrame([(None,) * 7 + (condition,)], DIAGNOSTICS_SCHEMA)

    effects = np.zeros(len(sums.terms))
    effects[places] = np.linalg.lstsq(design, sums.sums[places], rcond=None)[0]
    residual = F.col(response) - F.lit(sums.mean + effects[0])
    rows = df.dropna(subset=[response, *factors])
    for factor in factors:
        own = [(level, float(effects[i])) for i, (name, level) in enumerate(sums.terms) if name == factor]
        table = spark.createDataFrame(own, f"{factor} {dict(df.dtypes)[factor]}, _effect_{factor} double")
        rows = rows.join(broadcast_if_small(table), factor)
        residual = residual - F.col(f"_effect_{factor}")
    errors = materialize(rows.select(*factors, residual.alias("_e")))
    m2, m3, m4 = errors.agg(*(F.avg(F.pow("_e", F.lit(power))) for power in (2, 3, 4))).first()
    skew, kurtosis = m3 / m2**1.5, m4 / m2**2
    jarque_bera = sums.rows / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = dist.skewness_z(skew, sums.rows) ** 2 + dist.kurtosis_z(kurtosis, sums.rows) ** 2 if sums.rows >= 8 else None
    watson = successive_squares(errors, "_e", factors) / (m2 * sums.rows)
    tails = [dist.chi_square_2_upper(value) if value is not None else None for value in (omnibus, jarque_bera)]
    row = (omnibus, tails[0], skew, kurtosis, jarque_bera, tails[1], watson, condition)
    return spark.createDataFrame([row], DIAGNOSTICS_SCHEMA)
