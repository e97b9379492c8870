"""Profile-likelihood intervals for the coefficients of a logistic model.

A bound is the value at which the best fit with this coefficient held there loses half the chi-square
quantile of log-likelihood. Each bound is sought by steps on all coefficients at once: the others
follow their own maximum while this one moves to where a quadratic model of the log-likelihood meets the target. All
bounds of a model share one pass over the rows in each step.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators import glm as G

CHI2_95 = 3.841459
LARGEST_ETA = 30.0  # beyond it fitted probabilities are 0 or 1 in double precision: there is no finite bound


def step_to_bound(loglik: float, target: float, score: np.ndarray, info: np.ndarray, j: int, side: int) -> np.ndarray:
    """Change of all coefficients that takes coefficient ``j`` towards its bound on ``side`` (-1 or 1)."""
    free = [i for i in range(len(score)) if i != j]
    if free:
        inner = np.linalg.solve(info[np.ix_(free, free)], np.column_stack([score[free], -info[free, j]]))
    else:
        inner = np.zeros((0, 2))
    base, along = np.zeros_like(score), np.zeros_like(score)
    base[free], along[free], along[j] = inner[:, 0], inner[:, 1], 1.0
    # loglik after a move by base + t * along is c + b t - a t^2.
    c = loglik + score @ base - base @ info @ base / 2
    b = score @ along - base @ info @ along
    a = along @ info @ along / 2
    root = b * b - 4 * a * (target - c)
    # Where the model's top stays below the target, go back to that top.
    t = (b + side * np.sqrt(root)) / (2 * a) if root > 0 else b / (2 * a)
    return base + t * along


def profile_intervals(df: DataFrame, y: str, xs: list[str], max_steps: int = 50, tol: float = 1e-9,
                      drop: float = CHI2_95) -> tuple[G.GlmFit, list[tuple[float | None, float | None]]]:
    """The logistic fit of ``y`` (0/1) on ``xs``, and lower and upper bound of each coefficient, the intercept first.

    A bound is None where the profile deviance never exceeds that of the fit by ``drop``. Without a finite
    maximum the fit says so (``separated``, ``converged``), a warning is raised and all bounds are None.
    Rows with a null in any of the columns don't count.
    """
    data = df.select(*[F.col(c).cast("double").alias(c) for c in [y, *xs]]).withColumn("_keep", F.lit(True)).persist(StorageLevel.DISK_ONLY)
    fit = G.fit_glm(data, y, xs, "binomial")
    p = fit.p
    if fit.separated or not fit.converged:
        data.unpersist()
        return fit, [(None, None)] * p
    target = -(fit.deviance + drop) / 2
    found: dict[tuple[int, int], float | None] = {}
    # From the Wald bounds, with the other coefficients where the fit's curvature puts them.
    at = {(j, side): fit.coef + fit.cov[:, j] / fit.cov[j, j] * side * np.sqrt(drop * fit.cov[j, j]) for j in range(p) for side in (-1, 1)}
    for _ in range(max_steps):
        if not at:
            break
        names = {f"{j}:{side}": (j, side) for j, side in at}
        sums = G._pass(data, y, {n: xs for n in names}, {n: True for n in names}, {n: "_keep" for n in names},
                       {n: at[k] for n, k in names.items()}, "binomial", None)
        for name, (j, side) in names.items():
            r, beta = sums[name], at[j, side]
            if not np.isfinite(r["dev"]) or r["eta"] > LARGEST_ETA:
                found[j, side] = None
                del at[j, side]
                continue
            try:
                move = step_to_bound(-r["dev"] / 2, target, r["v"] - r["m"] @ beta, r["m"], j, side)
            except np.linalg.LinAlgError:
                found[j, side] = None
                del at[j, side]
                continue
            # A step of many standard errors leaves the region where the quadratic model holds.
            size = np.sqrt(move @ np.linalg.solve(fit.cov, move)) / 4
            at[j, side] = beta + move / max(1.0, size)
            if np.abs(move).max() <= tol * (1 + np.abs(beta).max()):
                found[j, side] = float(at.pop((j, side))[j])
    for j, side in at:
        warnings.warn(f"no bound found for {fit.spec.terms[j]} within {max_steps} steps")
        found[j, side] = None
    data.unpersist()
    return fit, [(found[j, -1], found[j, 1]) for j in range(p)]
