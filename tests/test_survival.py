"""Survival operators against published answers on the leukaemia remission data
(Freireich et al. 1963) and against brute-force pair counting."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import survival as V
from cohortspark.plans import survival as P
from cohortspark.sources.cdm import Cdm

# Remission weeks; a trailing '+' marks a censored time.
TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


def leukaemia(spark):
    rows = []
    pid = 0
    for grp, txt in ((1, TREATED), (0, CONTROL)):
        for tok in txt.split():
            pid += 1
            rows.append((pid, int(tok.rstrip("+")), 0 if tok.endswith("+") else 1, grp, 1 - grp))
    return spark.createDataFrame(rows, "patid long, time int, status int, grp int, control int")


def test_kaplan_meier(spark):
    km = {(r["grp"], r["time"]): r for r in V.km_curve(leukaemia(spark), "time", "status", ["grp"]).collect()}
    assert km[(1, 6)]["surv"] == pytest.approx(0.8571, abs=1e-4)
    assert km[(1, 10)]["surv"] == pytest.approx(0.7529, abs=1e-4)
    assert km[(1, 23)]["surv"] == pytest.approx(0.4482, abs=1e-4)
    assert km[(1, 6)]["n_risk"] == 21 and km[(1, 6)]["n_event"] == 3 and km[(1, 6)]["n_censor"] == 1


def test_median_and_logrank(spark):
    d = leukaemia(spark)
    km = V.km_curve(d, "time", "status", ["grp"])
    med = {r["grp"]: r["median"] for r in V.median_survival(km, d, "status", ["grp"]).collect()}
    assert med == {1: 23.0, 0: 8.0}
    lr = V.logrank(d, "time", "status", "grp").first()
    assert lr["statistic"] == pytest.approx(16.7929, abs=1e-4)


def test_cox_efron_and_breslow(spark):
    d = leukaemia(spark)
    efron = V.fit_cox(d, "time", "status", ["control"])
    assert efron.coef[0] == pytest.approx(1.5721, abs=1e-4)
    assert efron.se[0] == pytest.approx(0.4124, abs=1e-4)
    breslow = V.fit_cox(d, "time", "status", ["control"], ties="breslow")
    assert breslow.coef[0] == pytest.approx(1.5092, abs=1e-4)
    assert breslow.se[0] == pytest.approx(0.4096, abs=1e-4)


@pytest.mark.parametrize("m", [1, 2, 64, 65, 1000, 100_000])
@pytest.mark.parametrize("ratio", [1.0, 1.3, 1e4])
def test_tie_sums_equal_the_sum_over_deaths(m, ratio):
    e0 = 0.7 * m
    s = np.arange(m) / m
    d = ratio * e0 - s * e0
    lg, d1, s1, d2, s2, ss2 = V.tie_sums(ratio * e0, e0, m)
    assert [lg, d1, d2] == pytest.approx([np.log(d).sum(), (1 / d).sum(), (1 / d ** 2).sum()], rel=1e-10)
    # Sums with s enter the fit times e0, beside terms of the size of m.
    assert [s1 * e0, s2 * e0 ** 2, ss2 * e0 ** 2] == pytest.approx(
        [(s / d).sum() * e0, (s / d ** 2).sum() * e0 ** 2, (s ** 2 / d ** 2).sum() * e0 ** 2], rel=1e-9, abs=1e-7 * m)


def test_robust_error_and_score_residuals(spark):
    d = leukaemia(spark)
    fit = V.fit_cox(d, "time", "status", ["control"])
    total = V.score_residuals(d, fit, "time", "status", ["control"], None).agg(F.sum("l0")).first()[0]
    assert total == pytest.approx(0, abs=1e-6)
    assert V.robust_cox_se(d, fit, "time", "status", ["control"], None, "patid")[0, 0] ** 0.5 == pytest.approx(0.3774, abs=1e-4)


def test_a_fit_without_a_maximum_says_so(spark):
    # Made-up patients: everyone with x = 1 dies before anyone else, and y repeats x.
    d = spark.createDataFrame([(t, 1, int(t < 4), int(t < 4)) for t in range(1, 8)], "time int, status int, x int, y int")
    fit = V.fit_cox(d, "time", "status", ["x", "y"])
    assert not fit.converged
    assert "_warning" in [r["term"] for r in fit.tidy(spark).collect()]


def test_weights_of_one_change_nothing(spark):
    d = leukaemia(spark).withColumn("w", F.lit(1.0))
    a = V.fit_cox(d, "time", "status", ["control"])
    b = V.fit_cox(d, "time", "status", ["control"], weight="w")
    assert a.coef[0] == pytest.approx(b.coef[0], abs=1e-10)


def test_concordance_matches_pairs(spark, sf001):
    d, fit = P._fit(Cdm(spark, sf001))
    lp = V.cox_linear_predictor(d, fit, P.COX_TERMS).withColumn("lp", F.round("lp", 12))
    rows = [(r["time"], r["status"], r["lp"]) for r in lp.collect()]
    conc = disc = tied = 0
    for i, (ti, si, ri) in enumerate(rows):
        for j, (tj, sj, rj) in enumerate(rows):
            if i == j or si != 1:
                continue
            if tj > ti or (tj == ti and sj == 0):
                conc += ri > rj
                disc += ri < rj
                tied += ri == rj
    got = P.concordance(lp, "time", "status", "lp").first()
    assert (got["concordant"], got["discordant"], got["tied_risk"]) == (conc, disc, tied)


def test_aft_exponential_and_weibull(spark):
    from cohortspark.operators.aft import fit_aft
    d = leukaemia(spark)
    fit = fit_aft(d, "time", "status", ["control"], "exponential")
    assert fit.coef[0] == pytest.approx(3.6861, abs=1e-4)
    assert fit.coef[1] == pytest.approx(-1.5266, abs=1e-4)
    for dist in ("weibull", "loglogistic", "lognormal"):
        f = fit_aft(d, "time", "status", ["control"], dist)
        assert f.converged and f.coef[1] < 0
        assert f.loglik >= fit.loglik - 1e-6 or dist != "weibull"


def test_survival_at_grid(spark):
    d = leukaemia(spark)
    km = V.km_curve(d, "time", "status", ["grp"])
    got = {(r["grp"], r["t"]): r for r in V.survival_at(km, d, "time", ["grp"], [5, 10, 40]).collect()}
    assert got[(1, 10)]["n_risk"] == 15
    assert got[(1, 10)]["surv"] == pytest.approx(0.7529, abs=1e-4)
    assert got[(1, 5)]["surv"] == 1.0 and got[(1, 5)]["n_risk"] == 21
    assert got[(1, 40)]["n_risk"] == 0
