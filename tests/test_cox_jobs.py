"""Cox jobs on the study data: estimates must maximise a partial likelihood that is written out death by death."""

import numpy as np
import pytest

from cohortspark.operators import survival as V
from cohortspark.plans import causal
from cohortspark.plans import survival as S
from cohortspark.sources.cdm import Cdm


@pytest.fixture(scope="module")
def data(spark, odd):
    return S.cox_data(Cdm(spark, odd)).toPandas().sort_values("patid").reset_index(drop=True)


def partial_likelihood(b, data, terms, weight=None, by_time=None):
    """Log partial likelihood, Efron ties. ``by_time`` adds that column times the logarithm of the event time."""
    w = np.ones(len(data)) if weight is None else weight
    total, x = 0.0, data[terms].to_numpy(float)
    x = x - x.mean(axis=0)
    for t in sorted(data.time[data.status == 1].unique()):
        lp = x @ b[:len(terms)] + (b[-1] * data[by_time].to_numpy() * np.log(t) if by_time else 0)
        risk, dead = (data.time >= t).to_numpy(), ((data.time == t) & (data.status == 1)).to_numpy()
        e, d = w * np.exp(lp), dead.sum()
        total += (w * lp)[dead].sum() - w[dead].mean() * sum(np.log(e[risk].sum() - k / d * e[dead].sum()) for k in range(d))
    return total


def assert_maximum(f, b):
    for i in range(len(b)):
        for step in (-0.02, 0.02):
            assert f(b + step * np.eye(len(b))[i] * max(abs(b[i]), 0.05)) < f(b)


def test_treatment_effect_that_changes_with_time(spark, odd, data):
    got = S.cox_time_interaction(spark, odd).toPandas()
    b = got[~got.term.str.startswith("_")].coef.to_numpy()
    assert len(b) == len(S.COX_TERMS) + 1
    assert_maximum(lambda b: partial_likelihood(b, data, S.COX_TERMS, by_time="treat"), b)


def test_weighted_effects(spark, odd, data):
    got = causal.weighted_cox_effect(spark, odd).toPandas().set_index("method")
    weights = {"ipw": causal.propensity_scores(spark, odd).toPandas().set_index("patid").ipw,
               "matched": causal.full_matching(spark, odd).toPandas().set_index("patid").weight}
    for method, w in weights.items():
        assert_maximum(lambda b: partial_likelihood(b, data, ["treat"], data.patid.map(w).to_numpy()), np.array([got.loc[method, "coef"]]))
        assert got.loc[method, "lower"] < got.loc[method, "hr"] < got.loc[method, "upper"]


def test_proportional_hazards_statistics(spark, odd, data):
    """Residual of each death: its covariates less their weighted mean at risk, against the curve before it."""
    fit = S.cox_model(spark, odd).toPandas().set_index("term")
    b, x = fit.loc[S.COX_TERMS, "coef"].to_numpy(), data[S.COX_TERMS].to_numpy(float)
    e = np.exp((x - x.mean(axis=0)) @ b)
    info, rows, curve = 0.0, [], 1.0
    for t in sorted(data.time.unique()):
        risk, dead = (data.time >= t).to_numpy(), ((data.time == t) & (data.status == 1)).to_numpy()
        d, means = dead.sum(), []
        for k in range(d):
            w = e * risk - k / d * e * dead
            means.append(w @ x / w.sum())
            info = info + (x - means[-1]).T @ ((x - means[-1]) * (w / w.sum())[:, None])
        rows += [(1 - curve, *(xi - np.mean(means, axis=0))) for xi in x[dead]]
        curve *= 1 - d / risk.sum()
    rows, cov = np.array(rows), np.linalg.inv(info)
    g = rows[:, 0] - rows[:, 0].mean()
    u = g @ rows[:, 1:]
    got = S.ph_test(spark, odd).toPandas().set_index("term").chisq
    assert got[S.COX_TERMS].to_numpy() == pytest.approx(len(g) * (cov @ u) ** 2 / (np.diag(cov) * (g @ g)), rel=1e-3)
    assert got["GLOBAL"] == pytest.approx(len(g) * u @ cov @ u / (g @ g), rel=1e-3)


def test_numbers_at_risk(spark, odd):
    rows = S.survival_data(Cdm(spark, odd)).toPandas()
    for r in S.risk_table(spark, odd).collect():
        own = rows[rows.grp == r.grp]
        assert (r.n_risk, r.cum_events) == ((own.time >= r.t).sum(), own.status[own.time < r.t].sum())


def test_exposure_that_begins_during_follow_up(spark):
    """Estimates maximise a likelihood in which each subject's exposure is looked up at every death."""
    rng = np.random.default_rng(11)
    n = 120
    start = np.where(rng.random(n) < .6, rng.integers(-5, 60, n).astype(float), np.nan)
    rows = [(int(t), int(s), None if np.isnan(f) else int(f), float(x)) for t, s, f, x in zip(rng.integers(1, 50, n), rng.integers(0, 2, n), start, rng.normal(size=n))]
    df = spark.createDataFrame(rows, "time int, status int, start int, x double")
    fit = V.fit_cox(S.exposure_episodes(df, "time", "status", "start", "treat"), "time", "status", ["treat", "x"], weight="weight")
    time, status, x = (np.array([r[i] for r in rows]) for i in (0, 1, 3))

    def likelihood(b):
        total = 0.0
        for t in set(time[status == 1].tolist()):
            lp = b[0] * (start < t) + b[1] * x
            risk, dead = time >= t, (time == t) & (status == 1)
            e, d = np.exp(lp), dead.sum()
            total += lp[dead].sum() - sum(np.log(e[risk].sum() - k / d * e[dead].sum()) for k in range(d))
        return total
    assert fit.converged
    assert_maximum(likelihood, fit.coef)


def test_time_varying_job(spark, odd):
    got = S.time_varying_cox(spark, odd).toPandas()
    assert sorted(got.term) == sorted(S.COX_TERMS)
    found = got.dropna()
    assert (found.lower < found.hr).all() and (found.hr < found.upper).all()
