"""Score summaries: group means, exact and approximate quantiles, histograms, grids.

Exact quantiles never hold a group's rows in memory: rows are first counted
per distinct value (map-side combined), and a window per group then runs over
the distinct values only.  Histogram bounds are one aggregate row; rows are
binned with column arithmetic and counted with a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_small, materialize



def mean_or_null(total: Column, count: Column) -> Column:
    """``total / count`` as a double, null when ``count`` is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: min, max and linear-interpolated quantiles of the non-null ``value``; see ``quantiles_of_counts``."""
    return quantiles_of_counts(value_counts(df, keys, value), keys, value, probs, names)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows per group and distinct value, null included, as ``_c``."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def quantiles_of_counts(
    counts: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    """Per group: min, max and linear-interpolated quantiles of the non-null values in ``value_counts``.

    A quantile at p interpolates at 0-based position ``(n - 1) * p`` of the
    sorted values (1, 2, 4, 10 give 1.75 at p = 0.25).  Output columns are
    ``keys``, ``Min``, the ``names`` and ``Max``, all doubles.
    """
    keys = list(keys)
    counted = counts.where(F.col(value).isNotNull())
    ordered = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    cum = counted.withColumn("_cum", F.sum("_c").over(ordered)).withColumn("_n", F.sum("_c").over(whole))
    v = F.col(value).cast("double")
    aggs = [F.min(v).alias("Min")]
    for p, name in zip(probs, names):
        pos = (F.col("_n") - 1) * F.lit(p)
        lo_i, hi_i = F.floor(pos), F.ceil(pos)
        lo_v = F.min(F.when(F.col("_cum") > lo_i, v))
        hi_v = F.min(F.when(F.col("_cum") > hi_i, v))
        frac = F.first(pos - lo_i)
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    aggs.append(F.max(v).alias("Max"))
    return cum.groupBy(*keys).agg(*aggs)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    relative_error: float = 0.001,
) -> DataFrame:
    """Like ``exact_quantiles`` but each quantile is a mergeable-sketch estimate.

    Each estimate is an observed value whose rank is within ``relative_error``
    times n of the target rank; min and max stay exact.  The sketch is merged
    map-side, so memory per group stays fixed however large the group is.
    A group without values has nulls.
    """
    accuracy = int(round(1.0 / relative_error))
    v = F.col(value)
    q = F.percentile_approx(v, list(probs), accuracy)
    out = df.groupBy(*keys).agg(
        F.min(v).cast("double").alias("Min"), q.alias("_q"), F.max(v).cast("double").alias("Max")
    )
    cols = [*keys, "Min", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)], "Max"]
    return out.select(*cols)


def dense_grid(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Every observed ``row_key`` paired with every observed ``col_key`` value.

    ``col_key`` is the shorter axis, such as years: its distinct values form one
    array that is exploded onto the distinct values of the other.
    """
    values = df.agg(F.sort_array(F.collect_set(col_key)))
    rows = df.select(row_key).where(F.col(row_key).isNotNull()).distinct()
    return rows.withColumn("_values", values.scalar()).select(row_key, F.explode("_values").alias(col_key))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its min to its max, per ``by`` group.

    Bin b covers ``[lo + (b-1)w, lo + bw)`` and the last bin also holds the
    maximum; when min equals max the range is widened by 0.5 each way.
    Empty bins appear with ``n`` 0; a group without values has no rows.
    Without groups the bounds are one aggregate row, inlined as literals;
    with groups they are one row per group, joined by key after a size check.
    """
    keys = list(by)
    rows = df.where(F.col(value).isNotNull())
    v = F.col(value).cast("double")
    bounds = rows.groupBy(*keys).agg(F.min(v).alias("_lo0"), F.max(v).alias("_hi0")).where(F.col("_lo0").isNotNull())
    same = F.col("_lo0") == F.col("_hi0")
    bounds = bounds.select(
        *keys,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    if keys:
        bounds = materialize(bounds)
        with_bounds = rows.join(broadcast_if_small(bounds), keys)
        lo, w = F.col("_lo"), F.col("_w")
    else:
        row = bounds.first()
        if row is None:
            return df.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
        with_bounds = rows
        lo, w = F.lit(row["_lo"]), F.lit(row["_w"])
        bounds = df.sparkSession.range(1).select(lo.alias("_lo"), w.alias("_w"))

    def edge(b: Column) -> Column:
        return lo + (b - 1) * w

    guess = F.floor((v - lo) / w).cast("long") + 1
    fixed = F.when(v < edge(guess), guess - 1).when(v >= edge(guess + 1), guess + 1).otherwise(guess)
    binned = with_bounds.select(*keys, F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    all_bins = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return all_bins.join(counts, [*keys, "bin"], "left").select(
        *keys,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
