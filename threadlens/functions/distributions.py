"""Tail probabilities for the test statistics, applied to aggregated rows only.

Normal, Student t, F and the studentized range, plus the exact null
distribution of the Mann-Whitney U statistic.  These run on a handful of
summary numbers after Spark has reduced the rows.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np


def normal_two_sided(z: float) -> float:
    """P(|Z| >= z) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 100_000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a - 1.0 + m2) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + 1.0 + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-16:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = a * math.log(x) + b * math.log1p(-x) + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """The value t with P(T <= t) = p, by bisection (p in (0, 1))."""
    upper_tail = 1.0 - p
    target = 2.0 * min(upper_tail, p)
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
    t = (lo + hi) / 2.0
    return t if p >= 0.5 else -t


def f_upper(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0.0:
        return 1.0
    return incomplete_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi_square_2_upper(x: float) -> float:
    """P(X >= x) for the chi-square distribution with 2 degrees of freedom."""
    return math.exp(-x / 2.0)


def skewness_z(skew: float, n: int) -> float:
    """D'Agostino's normal score of a sample's skewness under normality, for n of at least 8."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2.0 * (beta - 1.0)) - 1.0
    return math.asinh(y / math.sqrt(2.0 / (w2 - 1.0))) / math.sqrt(0.5 * math.log(w2))


def kurtosis_z(kurtosis: float, n: int) -> float:
    """Anscombe and Glynn's normal score of a sample's kurtosis (3 for a normal one)."""
    mean = 3.0 * (n - 1) / (n + 1)
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    skew = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6.0 + 8.0 / skew * (2.0 / skew + math.sqrt(1.0 + 4.0 / skew**2))
    ratio = (1.0 - 2.0 / a) / (1.0 + (kurtosis - mean) / math.sqrt(variance) * math.sqrt(2.0 / (a - 4.0)))
    return (1.0 - 2.0 / (9.0 * a) - math.cbrt(ratio)) / math.sqrt(2.0 / (9.0 * a))


_erfc = np.frompyfunc(math.erfc, 1, 1)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-x / math.sqrt(2.0)).astype(np.float64)


@lru_cache(maxsize=4)
def _legendre(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(n)


def _panels(lo: float, hi: float, panels: int, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    x, w = _legendre(nodes)
    edges = np.linspace(lo, hi, panels + 1)
    half = (edges[1:] - edges[:-1]) / 2.0
    mid = (edges[1:] + edges[:-1]) / 2.0
    pts = (mid[:, None] + half[:, None] * x[None, :]).ravel()
    wts = (half[:, None] * w[None, :]).ravel()
    return pts, wts


# Beyond so many error degrees of freedom the density of s is too narrow to integrate and no longer matters.
INFINITE_DF = 1e8


def _range_cdf_infinite_df(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for each w."""
    z, zw = _panels(-8.5, 8.5, 16, 16)
    zmax = float(np.max(w)) + 8.5 if np.size(w) else 8.5
    z2, zw2 = _panels(8.5, max(zmax, 8.6), 12, 16)
    z = np.concatenate([z, z2])
    zw = np.concatenate([zw, zw2])
    dens = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    cz = _phi_cdf(z)
    shifted = _phi_cdf(z[None, :] - w[:, None])
    inner = np.clip(cz[None, :] - shifted, 0.0, 1.0) ** (k - 1)
    return np.clip(k * (inner * (dens * zw)[None, :]).sum(axis=1), 0.0, 1.0)


def studentized_range_cdf(q: float, k: int, df: float) -> float:
    """P(Q <= q) for the studentized range of k means with ``df`` error degrees of freedom.

    Integrates the infinite-df range distribution against the density of
    s = sqrt(chi2_df / df) with Gauss-Legendre panels.
    """
    if q <= 0.0:
        return 0.0
    if df > INFINITE_DF:
        return float(_range_cdf_infinite_df(np.array([q]), k)[0])
    spread = 10.0 / math.sqrt(2.0 * df)
    lo, hi = max(0.0, 1.0 - spread), 1.0 + spread
    s, sw = _panels(lo, hi, 10 if df > 10 else 40, 16)
    s = s[s > 0]
    sw = sw[-len(s):]
    log_dens = (
        (df / 2.0) * math.log(df)
        - math.lgamma(df / 2.0)
        - (df / 2.0 - 1.0) * math.log(2.0)
        + (df - 1.0) * np.log(s)
        - df * s * s / 2.0
    )
    inner = _range_cdf_infinite_df(q * s, k)
    return float(min(1.0, max(0.0, (np.exp(log_dens) * sw * inner).sum())))


def studentized_range_upper(q: float, k: int, df: float) -> float:
    """P(Q > q)."""
    return max(0.0, 1.0 - studentized_range_cdf(q, k, df))


def studentized_range_quantile(p: float, k: int, df: float) -> float:
    """The q with P(Q <= q) = p, by bisection."""
    lo, hi = 0.0, 10.0
    while studentized_range_cdf(hi, k, df) < p:
        lo, hi = hi, hi * 2.0
    for _ in range(40):
        mid = (lo + hi) / 2.0
        if studentized_range_cdf(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def mann_whitney_exact_upper(u: float, n1: int, n2: int) -> float:
    """P(U >= u) under the null for samples of sizes n1 and n2 without ties.

    The counts of U are the coefficients of the Gaussian binomial
    [n1 + n2 choose m] in q, m = min(n1, n2), built as the product over
    i = 1..m of (1 - q^(n + i)) / (1 - q^i) with n = max(n1, n2).
    """
    m, n = min(n1, n2), max(n1, n2)
    size = m * n + 1
    poly = np.zeros(size, dtype=np.float64)
    poly[0] = 1.0
    for i in range(1, m + 1):
        step = n + i
        if step < size:
            poly[step:] = poly[step:] - poly[: size - step].copy()
        pad = (-size) % i
        grid = np.concatenate([poly, np.zeros(pad)]).reshape(-1, i)
        poly = np.cumsum(grid, axis=0).ravel()[:size]
    total = poly.sum()
    start = max(0, math.ceil(u - 1e-9))
    return float(poly[start:].sum() / total) if start < size else 0.0
