"""Tail probabilities and quantiles of the normal, t, chi-square, F and Kolmogorov laws.

Spark has no ``erf`` or incomplete gamma and beta functions, so these are plain functions over
``math.erfc`` and ``math.lgamma`` with the classical series and continued fraction expansions, applied to
single results. The two that also take columns run in Arrow batches.
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship these functions to Python workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_FPMIN = 1e-300
_MAXIT = 500


def norm_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def norm_sf(x: float) -> float:
    return 0.5 * math.erfc(float(x) / math.sqrt(2.0))


def norm_pdf(x: float) -> float:
    return math.exp(-0.5 * x * x) / math.sqrt(2.0 * math.pi)


def norm_ppf(p: float) -> float:
    """Inverse standard normal CDF; infinite at 0 and 1."""
    return NormalDist().inv_cdf(p) if 0 < p < 1 else {0: -math.inf, 1: math.inf}.get(p, math.nan)


def _gamma_series(a: float, x: float) -> float:
    ap, s, d = a, 1.0 / a, 1.0 / a
    for _ in range(_MAXIT):
        ap += 1
        d *= x / ap
        s += d
        if abs(d) < abs(s) * _EPS:
            break
    return s * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _gamma_cf(a: float, x: float) -> float:
    b = x + 1 - a
    c = 1 / _FPMIN
    d = 1 / b
    h = d
    for i in range(1, _MAXIT):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = _FPMIN if abs(d) < _FPMIN else d
        c = b + an / c
        c = _FPMIN if abs(c) < _FPMIN else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x <= 0:
        return 1.0
    if x < a + 1:
        return 1.0 - _gamma_series(a, x)
    return _gamma_cf(a, x)


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1, a - 1
    c, d = 1.0, 1 - qab * x / qap
    d = _FPMIN if abs(d) < _FPMIN else d
    d = 1 / d
    h = d
    for m in range(1, _MAXIT):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1 + aa * d
        d = _FPMIN if abs(d) < _FPMIN else d
        c = 1 + aa / c
        c = _FPMIN if abs(c) < _FPMIN else c
        d = 1 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1 + aa * d
        d = _FPMIN if abs(d) < _FPMIN else d
        c = 1 + aa / c
        c = _FPMIN if abs(c) < _FPMIN else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < _EPS:
            break
    return h


def beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbt = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(1 - x)
    if x < (a + 1) / (a + b + 2):
        return math.exp(lbt) * _beta_cf(a, b, x) / a
    return 1 - math.exp(lbt) * _beta_cf(b, a, 1 - x) / b


def chi2_sf(x: float, df: float) -> float:
    return float(gamma_q(float(df) / 2.0, float(x) / 2.0))


def t_sf(t: float, df: float) -> float:
    """Upper tail P(T > t)."""
    t, df = float(t), float(df)
    p_two = beta_i(df / 2.0, 0.5, df / (df + t * t))
    return p_two / 2 if t > 0 else 1 - p_two / 2


def t_two_sided(t: float, df: float) -> float:
    t, df = float(t), float(df)
    return float(beta_i(df / 2.0, 0.5, df / (df + t * t)))


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t by bisection on the upper tail (result rows only)."""
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = (lo + hi) / 2
        if 1 - t_sf(mid, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def f_sf(f: float, d1: float, d2: float) -> float:
    f, d1, d2 = float(f), float(d1), float(d2)
    if f <= 0:
        return 1.0
    return beta_i(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def kolmogorov_sf(x: float) -> float:
    """Asymptotic P(sqrt(n)·D > x) = 2 Σ (−1)^(k−1) exp(−2k²x²)."""
    if x <= 0:
        return 1.0
    if x < 1.18:
        # Jacobi-theta form converges fast for small x.
        z = -(math.pi ** 2) / (8 * x * x)
        w = math.log(x)
        s = sum(math.exp((2 * k - 1) ** 2 * z - w) for k in range(1, 20))
        return 1 - math.sqrt(2 * math.pi) * s
    s = 0.0
    for k in range(1, 101):
        s += (-1) ** (k - 1) * math.exp(-2 * k * k * x * x)
    return min(1.0, max(0.0, 2 * s))


def hypergeom_logpmf(k: float, r1: float, c1: float, n: float) -> float:
    """log P(X = k) for the first cell of a 2×2 table with row total r1, column total c1, size n."""
    lg = math.lgamma
    return (lg(r1 + 1) - lg(k + 1) - lg(r1 - k + 1) + lg(n - r1 + 1) - lg(c1 - k + 1) - lg(n - r1 - c1 + k + 1)
            - lg(n + 1) + lg(c1 + 1) + lg(n - c1 + 1))


@pandas_udf(DoubleType())
def _norm_ppf(p: pd.Series) -> pd.Series:
    return pd.Series([*map(norm_ppf, p.tolist())], dtype="float64")


def norm_ppf_col(p: Column) -> Column:
    return _norm_ppf(p.cast("double"))


def hypergeom_logpmf_col(k: Column, r1: int, c1: int, n: int) -> Column:
    """``hypergeom_logpmf`` of a column of counts, for one table's totals."""
    @pandas_udf(DoubleType())
    def logpmf(k: pd.Series) -> pd.Series:
        k = k.to_numpy(float)
        parts = (k, r1 - k, c1 - k, n - r1 - c1 + k)
        return pd.Series(whole - sum(np.fromiter(map(math.lgamma, x + 1), float, len(k)) for x in parts))

    whole = sum(math.lgamma(x + 1) for x in (r1, n - r1, c1, n - c1)) - math.lgamma(n + 1)
    return logpmf(k)


def norm_pdf_col(x) -> Column:
    """Standard normal density as a native expression."""
    x = x.cast("double")
    return F.exp(-0.5 * x * x) / F.lit(math.sqrt(2 * math.pi))
