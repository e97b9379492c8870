"""GLM jobs against independent numpy fits on the same rows, and known answers."""

import numpy as np
import pytest

from cohortspark.operators import glm as G
from cohortspark.plans import models as M
from cohortspark.sources.cdm import Cdm


def _design(pdf, cols):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(float) for c in cols])


def _newton_logistic(x, y, iters=50):
    b = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ b))
        w = p * (1 - p)
        b = b + np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ b))
    return b, np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))


def test_logistic_two_by_two_known_answer(spark):
    rows = [(1.0, 1)] * 20 + [(1.0, 0)] * 10 + [(0.0, 1)] * 10 + [(0.0, 0)] * 20
    df = spark.createDataFrame(rows, "x double, y int")
    fit = G.fit_glm(df, "y", ["x"], "binomial")
    assert fit.coef[1] == pytest.approx(1.3863, abs=1e-4)
    assert fit.se[1] == pytest.approx(0.5477, abs=1e-4)


def test_logistic_matches_numpy(spark, sf001):
    rows = M.death_rows(Cdm(spark, sf001)).toPandas()
    x, y = _design(rows, M.DEATH_TERMS), rows.died.to_numpy(float)
    b, cov = _newton_logistic(x, y)
    got = {r["term"]: r for r in M.logistic_regression(spark, sf001).collect()}
    for i, t in enumerate(["(Intercept)"] + M.DEATH_TERMS):
        assert got[t]["estimate"] == pytest.approx(b[i], abs=1e-6)
        assert got[t]["std_error"] == pytest.approx(np.sqrt(cov[i, i]), rel=1e-5)
    p = 1 / (1 + np.exp(-x @ b))
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert got["_fit"]["estimate"] == pytest.approx(dev, rel=1e-8)
    assert got["_fit"]["statistic"] == pytest.approx(dev + 2 * x.shape[1], rel=1e-8)


def test_linear_matches_lstsq(spark, sf001):
    m = M.model_table(Cdm(spark, sf001)).toPandas().dropna(subset=["mean_sbp", "age", "male"])
    x, y = _design(m, M.SBP_TERMS), m.mean_sbp.to_numpy()
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    rss = np.sum((y - x @ b) ** 2)
    got = {r["term"]: r for r in M.linear_regression(spark, sf001).collect()}
    assert got["age"]["estimate"] == pytest.approx(b[1], rel=1e-8)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - x.shape[1]))
    assert got["male"]["std_error"] == pytest.approx(se[2], rel=1e-8)
    assert got["_r2"]["estimate"] == pytest.approx(1 - rss / np.sum((y - y.mean()) ** 2), rel=1e-8)


def test_gamma_matches_numpy_irls(spark, sf001):
    m = M.model_table(Cdm(spark, sf001)).toPandas()
    m = m[(m.follow_days > 0) & m.age.notna() & m.male.notna()]
    x, y = _design(m, ["age", "male"]), m.follow_days.to_numpy(float)
    eta = 1 / y
    for _ in range(50):
        mu = 1 / eta
        w = mu * mu
        z = eta - (y - mu) / (mu * mu)
        b = np.linalg.solve(x.T @ (x * w[:, None]), x.T @ (w * z))
        eta = x @ b
    got = {r["term"]: r for r in M.gamma_regression(spark, sf001).collect()}
    assert got["age"]["estimate"] == pytest.approx(b[1], rel=1e-6)


def test_intercept_only_gamma(spark):
    df = spark.createDataFrame([(float(v),) for v in (2, 3, 5, 7, 11)], "y double")
    fit = G.fit_glm(df, "y", [], "gamma")
    assert 1 / fit.coef[0] == pytest.approx(5.6, rel=1e-8)


def test_batched_fits_equal_single_fits(spark, sf001):
    rows = M.death_rows(Cdm(spark, sf001))
    both = G.fit_glms(rows, "died", [G.GlmSpec("a", ["age"]), G.GlmSpec("b", M.DEATH_TERMS)], "binomial")
    single = G.fit_glm(rows, "died", ["age"], "binomial")
    assert both["a"].coef == pytest.approx(single.coef, abs=1e-10)


def test_cross_validation_folds(spark, sf001):
    got = {r["fold"]: r for r in M.cross_validation(spark, sf001).collect()}
    assert set(got) == set(range(-1, 10))
    assert sum(got[k]["n"] for k in range(10)) == got[-1]["n"]
