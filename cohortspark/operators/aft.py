"""Accelerated failure time models: log(T) = xβ + σ·ε with right censoring.

Distributions of ε: extreme value (Weibull; exponential with σ = 1), logistic (log-logistic) and
normal (log-normal). Each Newton step is one pass: every partition computes its log-likelihood,
gradient and Hessian contributions with numpy, Spark sums the (p+1)² numbers, and the driver takes
the step (with halving). The log-likelihood is on the time scale, as survival software reports it.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship the per-partition numpy code to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTRIBUTIONS = ("exponential", "weibull", "loglogistic", "lognormal")

_SQRT2 = math.sqrt(2.0)
_LOG_SQRT_2PI = 0.5 * math.log(2 * math.pi)


def _erfc(x: np.ndarray) -> np.ndarray:
    return np.frompyfunc(math.erfc, 1, 1)(x).astype(float)


def _terms(dist: str, z: np.ndarray, event: np.ndarray):
    """log density/survival of ε and the first two derivatives in z, per row."""
    if dist in ("exponential", "weibull"):
        ez = np.exp(z)
        lf, g, dg = z - ez, 1 - ez, -ez
        ls, h, dh = -ez, -ez, -ez
    elif dist == "loglogistic":
        ez = np.exp(-np.abs(z))
        log1pe = np.where(z > 0, z + np.log1p(ez), np.log1p(ez))
        p = np.where(z > 0, 1 / (1 + ez), ez / (1 + ez))
        lf, g, dg = z - 2 * log1pe, 1 - 2 * p, -2 * p * (1 - p)
        ls, h, dh = -log1pe, -p, -p * (1 - p)
    else:
        lf, g, dg = -0.5 * z * z - _LOG_SQRT_2PI, -z, -np.ones_like(z)
        sf = 0.5 * _erfc(z / _SQRT2)
        pdf = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
        with np.errstate(divide="ignore", invalid="ignore"):
            lam = np.where(sf > 1e-300, pdf / sf, z + 1 / np.maximum(z, 1e-12))
            ls = np.where(sf > 1e-300, np.log(np.maximum(sf, 1e-300)), -0.5 * z * z - _LOG_SQRT_2PI - np.log(np.maximum(z, 1e-12)))
        h, dh = -lam, -lam * (lam - z)
    ev = event == 1
    return np.where(ev, lf, ls), np.where(ev, g, h), np.where(ev, dg, dh)


@dataclass
class AftFit:
    dist: str
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    converged: bool

    @property
    def k(self) -> int:
        return len(self.coef)

    @property
    def aic(self) -> float:
        return -2 * self.loglik + 2 * self.k


def _pass(data: DataFrame, time: str, status: str, xs: list[str], dist: str, theta: list[float]) -> tuple:
    p = len(xs) + 1
    fixed_scale = dist == "exponential"

    def partials(batches):
        import pandas as pd
        q = p if fixed_scale else p + 1
        ll, grad, hess = 0.0, np.zeros(q), np.zeros((q, q))
        for pdf in batches:
            t = pdf[time].to_numpy(dtype=float)
            ev = pdf[status].to_numpy(dtype=float)
            x = np.column_stack([np.ones_like(t)] + [pdf[c].to_numpy(dtype=float) for c in xs])
            b = np.asarray(theta[:p])
            s = 0.0 if fixed_scale else theta[p]
            sig = math.exp(s)
            z = (np.log(t) - x @ b) / sig
            lv, q1, q2 = _terms(dist, z, ev)
            isev = ev == 1
            ll += float(lv.sum() - isev.sum() * s - np.log(t[isev]).sum())
            grad[:p] += (-(q1 / sig))[:, None].T.dot(x).ravel()
            hess[:p, :p] += (x * (q2 / sig ** 2)[:, None]).T.dot(x)
            if not fixed_scale:
                grad[p] += float((-q1 * z - isev).sum())
                cross = (q1 + q2 * z) / sig
                hess[:p, p] += (x * cross[:, None]).sum(axis=0)
                hess[p, :p] = hess[:p, p]
                hess[p, p] += float((q2 * z * z + q1 * z).sum())
        vals = [ll] + list(grad) + list(hess.ravel())
        yield pd.DataFrame({"idx": np.arange(len(vals)), "value": vals})

    red = data.mapInPandas(partials, "idx long, value double").groupBy("idx").agg(F.sum("value").alias("v")).collect()
    v = np.zeros(len(red))
    for r in red:
        v[r["idx"]] = r["v"]
    q = p if fixed_scale else p + 1
    return v[0], v[1:1 + q], v[1 + q:].reshape(q, q)


def _ascent_step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Newton step on −H, damped (Levenberg) until −H + μI is positive definite."""
    a = -h
    mu = 0.0
    scale = max(1e-8, float(np.abs(np.diag(a)).max()))
    for _ in range(60):
        try:
            chol = np.linalg.cholesky(a + mu * np.eye(len(g)))
            return np.linalg.solve(chol.T, np.linalg.solve(chol, g))
        except np.linalg.LinAlgError:
            mu = scale * 1e-6 if mu == 0 else mu * 10
    return g / scale


def fit_aft(df: DataFrame, time: str, status: str, xs: list[str], dist: str, max_iter: int = 50,
            tol: float = 1e-10) -> AftFit:
    data = df.select(time, status, *xs).filter(F.col(time) > 0).persist(StorageLevel.DISK_ONLY)
    if dist != "exponential":
        # The exponential fit (σ = 1) is a concave problem and a good start for the scale models.
        start = fit_aft(data, time, status, xs, "exponential", max_iter, tol)
        theta = list(start.coef) + [0.0]
    else:
        stats = data.agg(F.avg(F.log(time)).alias("m")).first()
        theta = [float(stats["m"])] + [0.0] * len(xs)
    ll, g, h = _pass(data, time, status, xs, dist, theta)
    converged = False
    for _ in range(max_iter):
        step = _ascent_step(g, h)
        new = list(np.asarray(theta) + step)
        ll_new, g_new, h_new = _pass(data, time, status, xs, dist, new)
        halv = 0
        while (not np.isfinite(ll_new) or ll_new < ll - 1e-12) and halv < 20:
            step = step / 2
            new = list(np.asarray(theta) + step)
            ll_new, g_new, h_new = _pass(data, time, status, xs, dist, new)
            halv += 1
        done = abs(ll_new - ll) < tol * (abs(ll) + tol)
        theta, ll, g, h = new, ll_new, g_new, h_new
        if done:
            converged = True
            break
    cov = np.linalg.inv(-h)
    terms = ["(Intercept)"] + list(xs) + ([] if dist == "exponential" else ["log_scale"])
    return AftFit(dist, terms, np.asarray(theta), cov, float(ll), converged)
