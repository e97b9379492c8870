"""Model, matching and imputation jobs against direct numpy and pandas versions of the same rules."""

import math

import numpy as np
import pandas as pd
import pytest

from cohortspark.functions import distributions as D
from cohortspark.plans import causal, statistics
from cohortspark.plans import models as M
from cohortspark.plans import survival as S
from cohortspark.sources.cdm import Cdm


@pytest.fixture(scope="module")
def patients(spark, odd):
    return M.model_table(Cdm(spark, odd)).toPandas().set_index("patid").sort_index()


def logistic(rows: pd.DataFrame, y: str, terms: list[str]) -> tuple[np.ndarray, float]:
    """Fitted probabilities and deviance by Newton steps."""
    x, y = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)]), rows[y].to_numpy(float)
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ b))
    return p, float(-2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


def test_predictions_confusion_and_likelihood_ratio(spark, odd, patients):
    rows = patients.dropna(subset=["age", "male"])
    p, deviance = logistic(rows, "died", M.DEATH_TERMS)
    y = rows.died.to_numpy()
    got = M.model_predictions(spark, odd).toPandas().set_index("patid").sort_index()
    assert got.p.to_numpy() == pytest.approx(p, abs=1e-7)
    assert got.resid_response.to_numpy() == pytest.approx(y - p, abs=1e-7)
    assert (got.resid_deviance ** 2).sum() == pytest.approx(deviance)
    assert got.resid_working.to_numpy() == pytest.approx((y - p) / (p * (1 - p)), rel=1e-5)
    cut = float(np.quantile(p, 0.6)) + 1e-6
    c = M.confusion_at_threshold(spark, odd, cut).first()
    assert (c.tp, c.fp, c.fn, c.tn) == tuple(int(np.sum(((p >= cut) == a) & (y == b))) for a, b in ((1, 1), (1, 0), (0, 1), (0, 0)))
    assert c.sensitivity == pytest.approx(c.tp / (c.tp + c.fn))
    r = M.lr_test(spark, odd).first()
    assert r.statistic == pytest.approx(logistic(rows, "died", ["age", "male"])[1] - deviance, abs=1e-5)


def test_screen_ranks_candidates_by_their_own_test(spark, odd, patients):
    got = M.univariate_screen(spark, odd).toPandas().set_index("candidate")
    for name in ("age", "bmi", "htn"):
        rows = patients.dropna(subset=[name])
        assert got.loc[name, "n"] == len(rows)
        assert got.loc[name, "statistic"] == pytest.approx(logistic(rows, "died", [])[1] - logistic(rows, "died", [name])[1], abs=1e-5)
    assert got.sort_values("rank").p_value.is_monotonic_increasing and set(got["rank"]) == set(range(1, 9))


def test_stepwise_ends_where_no_single_move_helps(spark, odd, patients):
    rows = patients.dropna(subset=["age", "male", "race", "mean_sbp", "bmi"])
    levels = sorted(rows.race.unique())[1:]
    rows = rows.assign(**{f"race_{lv}": (rows.race == lv).astype(int) for lv in levels})
    scope = {t: [t] for t in ("age", "htn", "t2dm", "mean_sbp", "bmi")} | {"sex": ["male"], "race": [f"race_{lv}" for lv in levels]}

    def aic(terms):
        cols = [c for t in terms for c in scope[t]]
        return logistic(rows, "died", cols)[1] + 2 * (len(cols) + 1)
    got = M.stepwise_aic(spark, odd).toPandas()
    for direction, steps in got.groupby("direction"):
        assert steps.sort_values("step").aic.is_monotonic_decreasing
        last = steps.sort_values("step").iloc[-1]
        terms = set(filter(None, last.terms.split(",")))
        assert last.aic == pytest.approx(aic(terms), abs=1e-4)
        moves = [terms ^ {t} for t in scope if direction == "both" or (t in terms) == (direction == "backward")]
        assert all(aic(m) >= last.aic - 1e-4 for m in moves)


def test_influence_on_the_follow_up_model(spark, odd, patients):
    rows = patients[(patients.follow_days > 0) & patients.age.notna() & patients.male.notna()]
    x, y = np.column_stack([np.ones(len(rows)), rows[["age", "male"]].to_numpy(float)]), rows.follow_days.to_numpy(float)
    eta = 1 / y
    for _ in range(60):
        mu = 1 / eta
        b = np.linalg.solve(x.T @ (x * (mu * mu)[:, None]), x.T @ (mu * mu * (2 * eta - y * eta * eta)))
        eta = x @ b
    mu = 1 / eta
    h = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ (x * (mu * mu)[:, None])), x) * mu * mu
    r = (y - mu) / mu
    cooks = r * r * h / ((r * r).sum() / (len(y) - 3) * 3 * (1 - h) ** 2)
    got = M.cooks_distance(spark, odd).toPandas().set_index("patid").sort_index()
    assert got.leverage.to_numpy() == pytest.approx(h, rel=1e-5)
    assert got.cooks.to_numpy() == pytest.approx(cooks, rel=1e-4, abs=1e-12)
    assert (got.follow_days_masked.isna() == (got.cooks > 0.1)).all()


def test_regression_imputation(spark, odd, patients):
    xs = ["age", "mean_sbp", "male", "htn", "t2dm"]
    can = patients.dropna(subset=xs)
    x = pd.DataFrame({"one": 1.0}, can.index).join(can[xs].astype(float))
    seen = can.bmi.notna()
    b, *_ = np.linalg.lstsq(x[seen].to_numpy(), can.bmi[seen].to_numpy(), rcond=None)
    want = patients.bmi.fillna(x @ b)
    got = M.regression_imputation(spark, odd).toPandas().set_index("patid").sort_index()
    assert got.bmi_filled.to_numpy() == pytest.approx(want.to_numpy(), rel=1e-7, nan_ok=True)
    assert got.imputed.sum() == (~seen).sum()


def test_treatment_weights_and_balance(spark, odd):
    d = S.cox_data(Cdm(spark, odd)).toPandas().set_index("patid").sort_index()
    p, _ = logistic(d, "treat", causal.PS_TERMS)
    got = causal.propensity_scores(spark, odd).toPandas().set_index("patid").sort_index()
    assert got.ps.to_numpy() == pytest.approx(p, abs=1e-6)
    w = np.where(d.treat == 1, 1 / p, 1 / (1 - p))
    assert got.ipw.to_numpy() == pytest.approx(w, rel=1e-5)
    balance = causal.covariate_balance(spark, odd).toPandas().set_index(["covariate", "adjustment"])
    t, age = (d.treat == 1).to_numpy(), d.age_at_dx.to_numpy(float)
    for name, weight in (("none", np.ones(len(d))), ("ipw", w)):
        smd = (np.average(age[t], weights=weight[t]) - np.average(age[~t], weights=weight[~t])) / age[t].std(ddof=1)
        assert balance.loc[("age_at_dx", name), "smd"] == pytest.approx(smd, abs=1e-6)


def test_table_one(spark, odd, patients):
    got = statistics.table_one(spark, odd).toPandas()
    for (level, stratum), n in patients.assign(race=patients.race.fillna("missing")).groupby(["race", "htn"]).size().items():
        row = got[(got.variable == "race") & (got.level == level) & (got.stratum == stratum)].iloc[0]
        assert row.n == n and row.pct == pytest.approx(100 * n / (patients.htn == stratum).sum())
    for stratum, ages in patients.dropna(subset=["age"]).groupby("htn").age:
        row = got[(got.variable == "age") & (got.stratum == stratum)].iloc[0]
        assert (row.n, row["mean"], row.sd) == (len(ages), pytest.approx(ages.mean()), pytest.approx(ages.std()))


def test_correlation_statistics(spark, odd):
    v = Cdm(spark, odd).vital.select("systolic", "diastolic").toPandas().dropna()
    got = {r.method: r for r in statistics.correlation_tests(spark, odd).collect()}
    for method, rows in (("pearson", v), ("spearman", v.rank())):
        r, n = np.corrcoef(rows.systolic, rows.diastolic)[0, 1], len(v)
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert (got[method].estimate, got[method].statistic) == (pytest.approx(r), pytest.approx(t))
        assert got[method].p_value == pytest.approx(D.t_two_sided(t, n - 2), abs=1e-12)
    assert math.atanh(got["pearson"].upper) - math.atanh(got["pearson"].lower) == pytest.approx(2 * 1.959964 / math.sqrt(len(v) - 3))
