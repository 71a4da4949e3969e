"""Statistical tests whose row-level work is Spark aggregation.

Each test reduces its rows to sufficient statistics with Spark: group
counts, means and variances (Tukey HSD), regression sums (linear trend),
the normal equations (categorical OLS, through MLlib), or counts per
distinct value with their global ranks (Mann-Whitney U).  Only those few
numbers reach the driver, where tail probabilities are evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from threadlens.functions import distributions as dist
from threadlens.operators.joins import materialize

TUKEY_SCHEMA = (
    "group1 string, group2 string, meandiff double, se double, q double, p_adj double, "
    "lower double, upper double, reject boolean"
)
TREND_SCHEMA = "n bigint, slope double, intercept double, r double, stderr double, p_value double"
OLS_SCHEMA = "term string, coef double, std_err double, t double, p_value double, ci_low double, ci_high double"
OLS_FIT_SCHEMA = (
    "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f double, f_p_value double, "
    "log_likelihood double, aic double, bic double"
)
RANK_TEST_SCHEMA = "n1 bigint, n2 bigint, u1 double, z double, p_value double, method string"
# Value ranges used to rank distinct values without a single-task sort.
RANK_BUCKETS = 64


# ----------------------------------------------------------------------------- Tukey HSD

def tukey_hsd(df: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparison of the mean of ``value`` between every pair of groups.

    Per group Spark computes n, mean and sample variance; the pooled
    ``MSE = sum((n_i - 1) var_i) / (N - k)`` and the studentized range tail
    with k groups and N - k degrees of freedom give ``p_adj``; ``lower`` and
    ``upper`` are ``meandiff -/+ q_crit * se`` and ``reject`` is ``q > q_crit``.
    Pairs are ordered group1 < group2 in code-point order.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull())
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"), F.var_samp(value).alias("var")
    )
    groups = materialize(stats)
    within = F.sum((F.col("n") - 1) * F.coalesce("var", F.lit(0.0)))
    k, total, squares = groups.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), within).first()
    dof = total - k
    if k < 2 or dof <= 0:
        return df.sparkSession.createDataFrame([], TUKEY_SCHEMA)
    mse, q_crit = squares / dof, dist.studentized_range_quantile(1.0 - alpha, k, dof)

    @pandas_udf(DoubleType())
    def tail(q: pd.Series) -> pd.Series:
        return q.map(lambda value: dist.studentized_range_upper(value, k, dof), na_action="ignore").astype("float64")

    first = groups.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("mean1"))
    second = groups.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("mean2"))
    pairs = first.join(second, F.col("group1") < F.col("group2")).select(
        "group1", "group2", (F.col("mean2") - F.col("mean1")).alias("meandiff"),
        F.sqrt(F.lit(mse / 2.0) * (1.0 / F.col("n1") + 1.0 / F.col("n2"))).alias("se"),
    ).withColumn("q", F.when(F.col("se") > 0, F.abs("meandiff") / F.col("se")))
    return pairs.select(
        "group1", "group2", "meandiff", "se", "q", tail("q").alias("p_adj"),
        (F.col("meandiff") - q_crit * F.col("se")).alias("lower"),
        (F.col("meandiff") + q_crit * F.col("se")).alias("upper"),
        (F.col("q") > q_crit).alias("reject"),
    )


# ----------------------------------------------------------------------------- linear trend

@pandas_udf(DoubleType())
def _t_tail_from_r(r: pd.Series, dof: pd.Series) -> pd.Series:
    def one(rv, d):
        if rv is None or d is None or pd.isna(rv) or pd.isna(d) or d <= 0:
            return None
        if abs(rv) >= 1.0:
            return 0.0
        return dist.t_two_sided(rv * math.sqrt(d / ((1.0 - rv) * (1.0 + rv))), d)

    return pd.Series([one(a, b) for a, b in zip(r, dof)], dtype="float64")


def linear_trend(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per ``by`` group, with r, slope stderr and p-value.

    Sums come from Spark's ``regr_*`` aggregates; the p-value is two-sided
    from Student t with n - 2 degrees of freedom.  With n < 3 or constant x
    every fit column is null.  A constant y gives r = 0 and p = 1.
    """
    keys = list(by)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_syy(yy, xx).alias("syy"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.avg(xx).alias("mx"),
        F.avg(yy).alias("my"),
    )
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    r = F.when(ok, F.coalesce(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))), F.lit(0.0)))
    fit = agg.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        r.alias("r"),
        F.when(ok, F.sqrt(F.greatest(F.lit(0.0), (1 - r * r)) * F.col("syy") / F.col("sxx") / (F.col("n") - 2))).alias(
            "stderr"
        ),
        F.when(ok, F.col("n") - 2).alias("_dof"),
    )
    p_value = F.when(F.col("_dof").isNotNull(), _t_tail_from_r(F.col("r"), F.col("_dof").cast("double")))
    return fit.withColumn("p_value", p_value).drop("_dof")


# ----------------------------------------------------------------------------- categorical OLS

def _level_name(value) -> str:
    return f"{value:02d}" if isinstance(value, int) else str(value)


def categorical_ols(df: DataFrame, response: str, factors: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fit ``response ~ intercept + C(factor) + ...`` by ordinary least squares.

    Treatment coding with the first level in sorted (code-point) order as
    the baseline and no interactions.  The normal equations are accumulated
    by MLlib over the partitions.  Returns the coefficient table (one row
    per term: 'Intercept', then 'factor=LEVEL', integer levels as two
    digits) and the one-row fit table.  When the residual degrees of
    freedom are not positive, standard errors and tests are null.
    """
    spark = df.sparkSession
    rows = df.where(F.col(response).isNotNull())
    for f in factors:
        rows = rows.where(F.col(f).isNotNull())
    dummies, names = [], []
    for f in factors:
        levels = sorted(
            (r[0] for r in rows.select(f).distinct().collect()),
            key=lambda v: v.encode("utf-8") if isinstance(v, str) else v,
        )
        for level in levels[1:]:
            col = f"_d{len(dummies)}"
            dummies.append((col, f, level))
            names.append(f"{f}={_level_name(level)}")
    design = rows.select(
        F.col(response).cast("double").alias("label"),
        *[F.when(F.col(f) == F.lit(level), 1.0).otherwise(0.0).alias(col) for col, f, level in dummies],
    )
    n = design.count()
    p = len(dummies) + 1
    dof = n - p
    if n == 0:
        return spark.createDataFrame([], OLS_SCHEMA), spark.createDataFrame([], OLS_FIT_SCHEMA)
    if dummies:
        data = VectorAssembler(inputCols=[d[0] for d in dummies], outputCol="features").transform(design)
    else:
        data = design.withColumn("_zero", F.lit(0.0))
        data = VectorAssembler(inputCols=["_zero"], outputCol="features").transform(data)
    model = LinearRegression(solver="normal", regParam=0.0, fitIntercept=True, standardization=False).fit(data)
    coefs = [float(model.intercept)] + ([float(c) for c in model.coefficients] if dummies else [])
    terms = ["Intercept"] + names
    std_errs = [None] * p
    if dof > 0:
        try:
            errs = [float(e) for e in model.summary.coefficientStandardErrors]
            std_errs = [errs[-1]] + (errs[:-1] if dummies else [])
        except Py4JJavaError as error:
            # A singular design has no standard errors, and its tests stay null; any other failure is one of the job.
            if "UnsupportedOperationException" not in error.java_exception.getClass().getName():
                raise
    crit = dist.t_quantile(0.975, dof) if dof > 0 else None
    coef_rows = []
    for term, b, se in zip(terms, coefs, std_errs):
        if se is None or not se > 0:
            coef_rows.append((term, float(b), se, None, None, None, None))
        else:
            t = b / se
            coef_rows.append((term, float(b), se, t, dist.t_two_sided(t, dof), b - crit * se, b + crit * se))
    pred = model.transform(data)
    sums = pred.agg(
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
        F.var_pop("label").alias("var"),
    ).first()
    sse, sst = float(sums["sse"]), float(sums["var"]) * n
    r2 = 1.0 - sse / sst if sst > 0 else None
    df_model = p - 1
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
    f_stat = (r2 / df_model) / ((1.0 - r2) / dof) if (r2 is not None and dof > 0 and df_model > 0 and r2 < 1) else None
    f_p = dist.f_upper(f_stat, df_model, dof) if f_stat is not None else None
    ll = -n / 2.0 * (math.log(2.0 * math.pi) + math.log(sse / n) + 1.0) if (sse > 0 and dof > 0) else None
    aic = 2 * p - 2 * ll if ll is not None else None
    bic = p * math.log(n) - 2 * ll if ll is not None else None
    fit = [(n, df_model, dof, r2, adj, f_stat, f_p, ll, aic, bic)]
    return spark.createDataFrame(coef_rows, OLS_SCHEMA), spark.createDataFrame(fit, OLS_FIT_SCHEMA)


# ----------------------------------------------------------------------------- Mann-Whitney U

def ranked_distinct(df: DataFrame, value: str, weight: str, buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add ``below``: the total ``weight`` of rows with a smaller ``value``.

    The rows are dealt into ranges of the value once and stored.  Each range is
    ordered in its own task, and the totals of the ranges before it (one row per
    range) give its offset, so no task sorts all values and ``df`` is read once.
    """
    ranged = materialize(df.repartitionByRange(buckets, value).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(F.sum(weight).alias("_t"))
    offsets = totals.select("_range", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum(weight).over(within), F.lit(0)) + F.col("_offset")
    return ranged.join(F.broadcast(offsets), "_range").withColumn("below", below.cast("long")).drop("_range", "_offset")


def mann_whitney_u(samples: DataFrame, value: str = "value", sample: str = "sample") -> DataFrame:
    """Two-sided Mann-Whitney U test between rows with ``sample`` true (x) and false (y).

    Values get mid-ranks over both samples; ``u1 = R1 - n1(n1+1)/2``.  With
    min(n1, n2) <= 8 and no ties the exact null distribution gives the
    p-value ('exact', z null); otherwise the tie-corrected normal
    approximation with continuity correction ('asymptotic').
    """
    spark = samples.sparkSession
    rows = samples.where(F.col(value).isNotNull() & F.col(sample).isNotNull())
    counts = rows.groupBy(F.col(value).cast("double").alias("_v")).agg(
        F.count(F.when(F.col(sample), 1)).alias("_cx"),
        F.count(F.when(~F.col(sample), 1)).alias("_cy"),
    ).withColumn("_t", F.col("_cx") + F.col("_cy"))
    ranked = ranked_distinct(counts, "_v", "_t")
    mid = F.col("below") + (F.col("_t") + 1) / 2.0
    tot = ranked.agg(
        F.sum("_cx").alias("n1"),
        F.sum("_cy").alias("n2"),
        F.sum(F.col("_cx") * mid).alias("r1"),
        F.sum(F.col("_t").cast("double") ** 3 - F.col("_t")).alias("ties"),
        F.max("_t").alias("max_t"),
    ).first()
    n1, n2 = int(tot["n1"] or 0), int(tot["n2"] or 0)
    if n1 == 0 or n2 == 0:
        return spark.createDataFrame([(n1, n2, None, None, None, None)], RANK_TEST_SCHEMA)
    u1 = tot["r1"] - n1 * (n1 + 1) / 2.0
    big = max(u1, n1 * n2 - u1)
    if min(n1, n2) <= 8 and tot["max_t"] == 1:
        p = min(1.0, 2.0 * dist.mann_whitney_exact_upper(big, n1, n2))
        return spark.createDataFrame([(n1, n2, u1, None, p, "exact")], RANK_TEST_SCHEMA)
    big_n = n1 + n2
    var = n1 * n2 / 12.0 * (big_n + 1 - tot["ties"] / (big_n * (big_n - 1)))
    # With every value tied there is no evidence either way: z is undefined and p is 1.
    z = (big - n1 * n2 / 2.0 - 0.5) / math.sqrt(var) if var > 0 else None
    p = min(1.0, dist.normal_two_sided(z)) if z is not None else 1.0
    return spark.createDataFrame([(n1, n2, u1, z, p, "asymptotic")], RANK_TEST_SCHEMA)


def two_samples(x: DataFrame, y: DataFrame) -> DataFrame:
    """Stack two one-column frames into ``(sample, value)`` rows: x true, y false."""
    xs = x.select(F.lit(True).alias("sample"), F.col(x.columns[0]).cast("double").alias("value"))
    ys = y.select(F.lit(False).alias("sample"), F.col(y.columns[0]).cast("double").alias("value"))
    return xs.unionByName(ys)
