"""Statistics jobs against brute-force Python versions on the same rows, and known answers."""

import math
from itertools import combinations

import numpy as np
import pytest

from cohortspark.functions import distributions as D
from cohortspark.operators import describe as X
from cohortspark.operators import hypothesis as H
from cohortspark.plans import statistics as S
from cohortspark.plans.patients import patient_table
from cohortspark.sources.cdm import Cdm


def test_distribution_tails():
    assert D.chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-6)
    assert D.t_two_sided(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    assert D.f_sf(4.964603, 1, 10) == pytest.approx(0.05, abs=1e-6)
    assert D.norm_ppf(0.975) == pytest.approx(1.959964, abs=1e-6)
    assert D.t_ppf(0.975, 10) == pytest.approx(2.228139, abs=1e-5)
    assert D.kolmogorov_sf(1.358099) == pytest.approx(0.05, abs=1e-5)


def _table(spark, cells):
    rows = [(a, b) for (a, b), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "a string, b int")


def test_two_by_two_known_answers(spark):
    df = _table(spark, {("x", 1): 20, ("x", 0): 10, ("y", 1): 10, ("y", 0): 20})
    c = H.chi_square_test(df, "a", "b").first()
    assert c["statistic"] == pytest.approx(6.6667, abs=1e-4)
    assert c["yates"] == pytest.approx(5.4, abs=1e-4)
    f = H.fisher_exact(df, "a", "b").first()
    assert f["p_fisher"] == pytest.approx(0.01938, abs=1e-5)
    o = H.odds_ratios(df, "a", "b").first()
    assert o["odds_ratio"] == pytest.approx(0.25) or o["odds_ratio"] == pytest.approx(4.0)
    n, x2, _, _ = H.association_strength(df, "a", "b")
    assert math.sqrt(x2 / n) == pytest.approx(1 / 3, abs=1e-4)


def test_moments_known_answer(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    r = X.shape(df, ["x"]).first()
    assert r["skewness"] == pytest.approx(0.848321, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(2.070769, abs=1e-6)
    d = X.describe(df, "x").first()
    assert d["median"] == pytest.approx(3.0) and d["q1"] == pytest.approx(1.75)


def _bp(spark, data):
    v = Cdm(spark, data).vital.select("systolic", "diastolic").toPandas().dropna()
    return v["systolic"].to_numpy(), v["diastolic"].to_numpy()


def _avg_rank(a):
    order = np.argsort(a, kind="mergesort")
    ranks = np.empty(len(a))
    sa = a[order]
    i = 0
    while i < len(a):
        j = i
        while j + 1 < len(a) and sa[j + 1] == sa[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def test_kendall_matches_pair_enumeration(spark, sf001):
    x, y = _bp(spark, sf001)
    c = d = 0
    for i, j in combinations(range(len(x)), 2):
        s = np.sign(x[i] - x[j]) * np.sign(y[i] - y[j])
        c += s > 0
        d += s < 0
    n = len(x)
    n0 = n * (n - 1) / 2
    _, tx = np.unique(x, return_counts=True)
    _, ty = np.unique(y, return_counts=True)
    tau = (c - d) / math.sqrt((n0 - (tx * (tx - 1) / 2).sum()) * (n0 - (ty * (ty - 1) / 2).sum()))
    got = S.kendall_tau(spark, sf001).first()
    assert got["n"] == n
    assert got["tau_b"] == pytest.approx(tau, abs=1e-9)


def test_spearman_and_pearson(spark, sf001):
    x, y = _bp(spark, sf001)
    got = S.correlation(spark, sf001).first()
    assert got["pearson"] == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert got["spearman"] == pytest.approx(np.corrcoef(_avg_rank(x), _avg_rank(y))[0, 1], abs=1e-9)


def test_ks_statistic(spark, sf001):
    cdm = Cdm(spark, sf001)
    v = cdm.vital.select("patid", "systolic").join(cdm.demographic.select("patid", "sex"), "patid").toPandas()
    v = v.dropna(subset=["systolic"])
    a = np.sort(v[v.sex == "F"].systolic.to_numpy())
    b = np.sort(v[v.sex == "M"].systolic.to_numpy())
    grid = np.union1d(a, b)
    d = np.max(np.abs(np.searchsorted(a, grid, "right") / len(a) - np.searchsorted(b, grid, "right") / len(b)))
    got = S.ks_two_sample(spark, sf001).first()
    assert got["d"] == pytest.approx(d, abs=1e-12)
    assert (got["n_f"], got["n_m"]) == (len(a), len(b))


def test_auc_and_delong(spark, sf001):
    pat = patient_table(Cdm(spark, sf001)).filter("age IS NOT NULL").select("age", "died").toPandas()
    pos = pat[pat.died == 1].age.to_numpy(float)
    neg = pat[pat.died == 0].age.to_numpy(float)
    psi = (pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])
    auc = psi.mean()
    v10, v01 = psi.mean(axis=1), psi.mean(axis=0)
    se = math.sqrt(v10.var(ddof=1) / len(pos) + v01.var(ddof=1) / len(neg))
    got = {r["grp"]: r for r in S.auc_with_ci(spark, sf001).collect()}["all"]
    assert got["auc"] == pytest.approx(auc, abs=1e-12)
    assert got["lower"] == pytest.approx(max(0.0, auc - 1.959964 * se), abs=1e-9)


def test_kernel_density_matches_direct_sum(spark, sf001):
    pat = patient_table(Cdm(spark, sf001)).toPandas()
    got = S.kernel_density(spark, sf001).toPandas()
    for sex in ("F", "M"):
        v = pat[(pat.sex == sex) & pat.bmi.notna()].bmi.to_numpy()
        q1, q3 = np.percentile(v, [25, 75])
        h = 0.9 * min(v.std(ddof=1), (q3 - q1) / 1.34) * len(v) ** -0.2
        g = got[got.sex == sex].sort_values("point")
        xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 512)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert np.allclose(g.x.to_numpy(), xs, rtol=1e-9)
        peak = dens.max()
        assert np.all(np.abs(g.density.to_numpy() - dens) <= 1e-4 * peak)


def test_loess_matches_direct_fit(spark, sf001):
    pat = patient_table(Cdm(spark, sf001)).toPandas().dropna(subset=["age", "mean_sbp"])
    x, y = pat.age.to_numpy(float), pat.mean_sbp.to_numpy()
    q = math.ceil(0.75 * len(x))
    got = S.loess_smooth(spark, sf001).toPandas().set_index("age")
    for g in (0, 30, 60, int(x.max())):
        d = np.abs(x - g)
        dmax = np.sort(d)[q - 1]
        w = np.where(d < dmax, (1 - (d / dmax) ** 3) ** 3, 0.0)
        xm = np.vstack([np.ones_like(x), x - g, (x - g) ** 2]).T
        beta = np.linalg.solve(xm.T @ (w[:, None] * xm), xm.T @ (w * y))
        assert got.loc[g, "loess"] == pytest.approx(beta[0], rel=1e-8)


def test_qq_points(spark, sf001):
    pat = patient_table(Cdm(spark, sf001)).toPandas()
    v = np.sort(pat.bmi.dropna().to_numpy())
    got = S.qq_points(spark, sf001).toPandas().sort_values("i")
    assert got["sample"].tolist() == pytest.approx(v.tolist())
    n = len(v)
    a = 0.375 if n <= 10 else 0.5
    assert got.theoretical.iloc[0] == pytest.approx(D.norm_ppf((1 - a) / (n + 1 - 2 * a)), abs=1e-9)


def test_kruskal_and_anova(spark, sf001):
    cdm = Cdm(spark, sf001)
    v = cdm.vital.select("patid", "systolic").join(cdm.demographic.select("patid", "race"), "patid", "left").toPandas()
    v = v.dropna(subset=["systolic"])
    v["race"] = v.race.fillna("<null>")
    r = _avg_rank(v.systolic.to_numpy())
    n = len(r)
    h = 12 / (n * (n + 1)) * sum(r[(v.race == g).to_numpy()].sum() ** 2 / (v.race == g).sum()
                                 for g in v.race.unique()) - 3 * (n + 1)
    _, t = np.unique(v.systolic, return_counts=True)
    h /= 1 - (t ** 3 - t).sum() / (n ** 3 - n)
    got = S.kruskal_wallis(spark, sf001).first()
    assert got["statistic"] == pytest.approx(h, rel=1e-10)
    grand = v.systolic.mean()
    ssb = sum(((v.race == g).sum()) * (v[v.race == g].systolic.mean() - grand) ** 2 for g in v.race.unique())
    a = {row["source"]: row for row in S.one_way_anova(spark, sf001).collect()}
    assert a["between"]["ss"] == pytest.approx(ssb, rel=1e-9)


def test_welch(spark, sf001):
    cdm = Cdm(spark, sf001)
    v = cdm.vital.select("patid", "systolic").join(cdm.demographic.select("patid", "sex"), "patid").toPandas()
    v = v.dropna(subset=["systolic"])
    a, b = v[v.sex == "F"].systolic, v[v.sex == "M"].systolic
    se = math.sqrt(a.var() / len(a) + b.var() / len(b))
    got = {r["alternative"]: r for r in S.welch_t_test(spark, sf001).collect()}
    assert got["two.sided"]["t"] == pytest.approx((a.mean() - b.mean()) / se, rel=1e-10)
    assert got["less"]["p_value"] + got["greater"]["p_value"] == pytest.approx(1.0)
