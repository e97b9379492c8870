"""Survival analysis: Kaplan–Meier curves, risk tables, the log-rank test and Cox models.

Rows are reduced to counts (or, for Cox, weighted moment sums) per distinct time — whole days, so
at most a few tens of thousands of rows however many subjects there are. Curves come from
bucketed prefix sums over those times. The Cox fitter runs one Spark aggregate per Newton step;
only the per-time sums (O(times · p²) numbers) reach the driver, which forms the risk-set sums,
Efron's tie correction and the p × p Newton system.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import ranks as R

Z975 = 1.959964


# --- Kaplan–Meier ------------------------------------------------------------------------------

def km_curve(df: DataFrame, time: str, status: str, by: Sequence[str] = ()) -> DataFrame:
    """Product-limit estimate per group and distinct time, with Greenwood SE and log-scale 95% bounds."""
    by = list(by)
    counts = df.groupBy(*by, time).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(status).cast("long")).alias("d"))
    p = R.prefix_sums(counts, time, ["n"], by)
    p = p.withColumn("n_risk", F.col("n_total") - F.col("n_before"))
    frac = F.col("d") / F.col("n_risk")
    p = p.withColumn("_lg", F.when(F.col("d") < F.col("n_risk"), F.log1p(-frac)).otherwise(F.lit(0.0))) \
        .withColumn("_zero", F.when((F.col("d") > 0) & (F.col("d") >= F.col("n_risk")), 1).otherwise(0)) \
        .withColumn("_gw", F.when(F.col("d") < F.col("n_risk"),
                                  F.col("d") / (F.col("n_risk") * (F.col("n_risk") - F.col("d")))).otherwise(F.lit(0.0)))
    c = R.prefix_sums(p.select(*by, time, "n", "d", "n_risk", "_lg", "_zero", "_gw"), time, ["_lg", "_zero", "_gw"], by)
    surv = F.when(F.col("_zero_before") + F.col("_zero") > 0, F.lit(0.0)) \
        .otherwise(F.exp(F.col("_lg_before") + F.col("_lg")))
    gw = F.col("_gw_before") + F.col("_gw")
    out = c.select(*by, F.col(time).cast("int").alias("time"), F.col("n_risk").cast("long"),
                   F.col("d").cast("long").alias("n_event"), (F.col("n") - F.col("d")).cast("long").alias("n_censor"),
                   surv.alias("surv"), gw.alias("_gw"))
    se = F.when(F.col("surv") > 0, F.col("surv") * F.sqrt("_gw"))
    half = Z975 * F.sqrt("_gw")
    return out.select(*by, "time", "n_risk", "n_event", "n_censor", "surv", se.alias("se"),
                      F.when(F.col("surv") > 0, F.exp(F.log("surv") - half)).alias("lower"),
                      F.when(F.col("surv") > 0, F.least(F.lit(1.0), F.exp(F.log("surv") + half))).alias("upper"))


def survival_at(km: DataFrame, data: DataFrame, time: str, by: Sequence[str], times: Sequence[int]) -> DataFrame:
    """Curve value at the last time ≤ t (1 before the first) and the number at risk at t."""
    by = list(by)
    spark = km.sparkSession
    grid = spark.createDataFrame([(int(t),) for t in times], "t int")
    groups = data.select(*by).distinct()
    g = groups.join(F.broadcast(grid), F.lit(True))
    j = g.join(km.select(*by, F.col("time").alias("_kt"), "surv"), by, "left").filter(
        F.col("_kt").isNull() | (F.col("_kt") <= F.col("t")))
    last = j.groupBy(*by, "t").agg(F.max_by("surv", "_kt").alias("surv"))
    # At-risk counts from per-day counts (bounded by distinct days), not from subject rows.
    counts = data.groupBy(*by, F.col(time).alias("_dt")).agg(F.count(F.lit(1)).alias("_n"))
    risk = g.join(counts, by).groupBy(*by, "t") \
        .agg(F.sum(F.when(F.col("_dt") >= F.col("t"), F.col("_n")).otherwise(0)).cast("long").alias("n_risk"))
    out = risk.join(last, [*by, "t"], "left")
    return out.select(*by, "t", "n_risk", F.coalesce("surv", F.lit(1.0)).alias("surv"))


def median_survival(km: DataFrame, data: DataFrame, status: str, by: Sequence[str], p: float = 0.5) -> DataFrame:
    """First time the curve reaches ≤ p (midpoint to the next event time on an exact plateau at p),
    and the first times the upper and lower bounds reach ≤ p."""
    by = list(by)
    ev = km.filter(F.col("n_event") > 0)
    first = ev.filter(F.col("surv") <= p).groupBy(*by).agg(F.min("time").alias("_t"))
    nxt = ev.join(first, by).filter(F.col("time") > F.col("_t")).groupBy(*by).agg(F.min("time").alias("_next"))
    at = ev.join(first, by).filter(F.col("time") == F.col("_t")).select(*by, F.col("surv").alias("_s"))
    med = first.join(at, by).join(nxt, by, "left").select(
        *by, F.when((F.abs(F.col("_s") - p) < 1e-12) & F.col("_next").isNotNull(),
                    (F.col("_t") + F.col("_next")) / 2.0).otherwise(F.col("_t").cast("double")).alias("median"))
    lo = ev.filter(F.col("upper") <= p).groupBy(*by).agg(F.min("time").cast("double").alias("lower"))
    hi = ev.filter(F.col("lower") <= p).groupBy(*by).agg(F.min("time").cast("double").alias("upper"))
    n = data.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(status).cast("long")).alias("events"))
    return n.join(med, by, "left").join(lo, by, "left").join(hi, by, "left") \
        .select(*by, "n", "events", "median", "lower", "upper")


def risk_table(data: DataFrame, time: str, status: str, by: Sequence[str], step: int) -> DataFrame:
    """Number at risk and cumulative events at 0, step, 2·step, … up to the largest time."""
    by = list(by)
    spark = data.sparkSession
    tmax = data.agg(F.max(time)).first()[0]
    grid = spark.range(0, int(tmax) + 1, step).select(F.col("id").cast("int").alias("t"))
    counts = data.groupBy(*by, time).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(status).cast("long")).alias("d"))
    g = data.select(*by).distinct().join(F.broadcast(grid), F.lit(True))
    # Grid points × distinct times of a group: bounded by (max time / step) × distinct days.
    j = g.join(counts, by)
    agg = j.groupBy(*by, "t").agg(
        F.sum(F.when(F.col(time) >= F.col("t"), F.col("n")).otherwise(0)).cast("long").alias("n_risk"),
        F.sum(F.when(F.col(time) < F.col("t"), F.col("d")).otherwise(0)).cast("long").alias("cum_events"))
    return agg


def logrank(data: DataFrame, time: str, status: str, group: str) -> DataFrame:
    """Log-rank test of two groups (coded 0 and 1): observed and expected events and the chi-square."""
    c = data.groupBy(time).agg(
        *[F.sum(F.when(F.col(group) == g, 1).otherwise(0)).alias(f"n{g}") for g in (0, 1)],
        *[F.sum(F.when((F.col(group) == g) & (F.col(status) == 1), 1).otherwise(0)).alias(f"d{g}") for g in (0, 1)])
    p = R.prefix_sums(c, time, ["n0", "n1"])
    r0 = F.col("n0_total") - F.col("n0_before")
    r1 = F.col("n1_total") - F.col("n1_before")
    n, d = r0 + r1, F.col("d0") + F.col("d1")
    e1 = d * r1 / n
    v = F.when(n > 1, d * (r1 / n) * (1 - r1 / n) * (n - d) / (n - 1)).otherwise(0.0)
    s = p.filter(d > 0).agg(F.sum("d0").alias("o0"), F.sum("d1").alias("o1"), F.sum(e1).alias("e1"),
                            F.sum(d).alias("dt"), F.sum(v).alias("v")).first()
    tot = data.agg(F.count(F.lit(1))).first()[0]
    o1, e1v = float(s["o1"]), float(s["e1"])
    stat = (o1 - e1v) ** 2 / s["v"]
    row = (tot, float(s["o0"]), float(s["dt"]) - e1v, o1, e1v, stat, D.chi2_sf(stat, 1))
    return data.sparkSession.createDataFrame([row], "n long, obs_0 double, exp_0 double, obs_1 double, exp_1 double, "
                                                    "statistic double, p_value double")


# --- Cox proportional hazards ------------------------------------------------------------------

@dataclass
class CoxFit:
    terms: list[str]
    coef: np.ndarray
    cov: np.ndarray
    loglik: float
    loglik0: float
    score: float
    wald: float
    iterations: int
    converged: bool
    means: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def tidy(self, spark: SparkSession) -> DataFrame:
        """One row per term and '_tests'; a '_warning' row (0, steps taken) when the fit did not converge."""
        rows = []
        for i, t in enumerate(self.terms):
            b, s = float(self.coef[i]), float(self.se[i])
            z = b / s if s > 0 else None
            hr, lower, upper = (float(v) for v in np.exp(np.clip([b, b - Z975 * s, b + Z975 * s], -700, 700)))
            rows.append((t, b, s, z, None if z is None else 2 * D.norm_sf(abs(z)), hr, lower, upper))
        lr = 2 * (self.loglik - self.loglik0)
        rows.append(("_tests", float(lr), float(self.wald), float(self.score), D.chi2_sf(float(lr), len(self.terms)),
                     None, None, None))
        if not self.converged:
            rows.append(("_warning", float(self.converged), float(self.iterations), None, None, None, None, None))
        return spark.createDataFrame(rows, "term string, coef double, se double, z double, p_value double, hr double, "
                                           "lower double, upper double")


def _time_sums(df: DataFrame, time: str, status: str, xs: list[str], weight: str | None, beta: np.ndarray,
               interaction: str | None, means: np.ndarray) -> dict:
    """One Spark aggregate: per (time, interaction level) weighted moment sums for all rows and events."""
    p = len(xs)
    eta = F.lit(0.0)
    for j, x in enumerate(xs):
        eta = eta + F.lit(float(beta[j])) * (F.col(x) - F.lit(float(means[j])))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    r = w * F.exp(eta)
    ev = F.col(status) == 1
    xc = [F.col(x) - F.lit(float(means[j])) for j, x in enumerate(xs)]
    aggs = [F.sum(r).alias("c0"), F.sum(F.when(ev, r)).alias("e0"), F.sum(F.when(ev, w)).alias("dw"),
            F.sum(F.when(ev, 1).otherwise(0)).alias("m"), F.sum(F.when(ev, w * eta)).alias("weta")]
    for a in range(p):
        aggs += [F.sum(r * xc[a]).alias(f"c1_{a}"), F.sum(F.when(ev, r * xc[a])).alias(f"e1_{a}"),
                 F.sum(F.when(ev, w * xc[a])).alias(f"xs_{a}")]
        for b in range(a, p):
            aggs += [F.sum(r * xc[a] * xc[b]).alias(f"c2_{a}_{b}"), F.sum(F.when(ev, r * xc[a] * xc[b])).alias(f"e2_{a}_{b}")]
    keys = [F.col(time).cast("double").alias("t")]
    keys.append((F.col(interaction).cast("double") if interaction else F.lit(0.0)).alias("v"))
    rows = df.groupBy(*keys).agg(*aggs).collect()
    return _arrays(rows, p)


def _arrays(rows, p: int) -> dict:
    n = len(rows)
    out = {k: np.zeros(n) for k in ("t", "v", "c0", "e0", "dw", "m", "weta")}
    out.update({"c1": np.zeros((n, p)), "e1": np.zeros((n, p)), "xs": np.zeros((n, p)),
                "c2": np.zeros((n, p, p)), "e2": np.zeros((n, p, p))})
    for i, r in enumerate(rows):
        for k in ("t", "v", "c0", "e0", "dw", "m", "weta"):
            out[k][i] = r[k] or 0.0
        for a in range(p):
            out["c1"][i, a] = r[f"c1_{a}"] or 0.0
            out["e1"][i, a] = r[f"e1_{a}"] or 0.0
            out["xs"][i, a] = r[f"xs_{a}"] or 0.0
            for b in range(a, p):
                out["c2"][i, a, b] = out["c2"][i, b, a] = r[f"c2_{a}_{b}"] or 0.0
                out["e2"][i, a, b] = out["e2"][i, b, a] = r[f"e2_{a}_{b}"] or 0.0
    return out


def tie_sums(r0: float, e0: float, m: int) -> tuple[float, ...]:
    """Efron's sums over k = 0 … m-1, with s = k/m and d = r0 - s·e0: of log d, 1/d, s/d, 1/d², s/d² and s²/d².

    With h = e0/m every d is h·j, where j falls from r0/h in steps of one. The 64 smallest j are summed term
    by term and the rest by the Euler–Maclaurin formula, which is exact to rounding there, so the work does
    not grow with the number of deaths on a day."""
    h = e0 / m
    top = r0 / h
    j = top - np.arange(max(0, m - 64), m)
    log_j, inv, inv2 = np.log(j).sum(), (1 / j).sum(), (1 / j ** 2).sum()
    if m > 64:
        a, b = j[0] + 1, top
        span = np.log1p((b - a) / a)
        log_j += (b - a) * (math.log(b) - 1) + a * span + math.log(a * b) / 2 + (1 / b - 1 / a) / 12 - (b ** -3 - a ** -3) / 360
        inv += span + (1 / a + 1 / b) / 2 + (a ** -2 - b ** -2) / 12 - (a ** -4 - b ** -4) / 120
        inv2 += (b - a) / a / b + (a ** -2 + b ** -2) / 2 + (a ** -3 - b ** -3) / 6 - (a ** -5 - b ** -5) / 30
    d1, d2 = inv / h, inv2 / h ** 2
    return (float(log_j + m * math.log(h)), d1, (r0 * d1 - m) / e0, d2, (r0 * d2 - d1) / e0,
            (r0 * r0 * d2 - 2 * r0 * d1 + m) / e0 ** 2)


def _efron(s: dict, p: int, gamma: float | None, ties: str) -> tuple[float, np.ndarray, np.ndarray, dict]:
    """Log partial likelihood, score and information from per-(time, level) sums. With an interaction
    level v, the extra covariate v·log(t) is evaluated at each event time for the whole risk set."""
    times = np.unique(s["t"])
    levels = np.unique(s["v"])
    q = p + (1 if gamma is not None else 0)
    ll, u, info = 0.0, np.zeros(q), np.zeros((q, q))
    # Reverse cumulative risk-set sums per level over the sorted distinct times.
    idx_t = {t: i for i, t in enumerate(times)}
    nt = len(times)
    rc0 = np.zeros((len(levels), nt))
    rc1 = np.zeros((len(levels), nt, p))
    rc2 = np.zeros((len(levels), nt, p, p))
    ev = {k: np.zeros((len(levels), nt) + sh) for k, sh in (("e0", ()), ("e1", (p,)), ("e2", (p, p)), ("dw", ()),
                                                            ("m", ()), ("xs", (p,)), ("weta", ()))}
    for i in range(len(s["t"])):
        li = int(np.searchsorted(levels, s["v"][i]))
        ti = idx_t[s["t"][i]]
        rc0[li, ti] += s["c0"][i]
        rc1[li, ti] += s["c1"][i]
        rc2[li, ti] += s["c2"][i]
        for k in ev:
            ev[k][li, ti] += s[k][i]
    rc0 = np.cumsum(rc0[:, ::-1], axis=1)[:, ::-1]
    rc1 = np.cumsum(rc1[:, ::-1], axis=1)[:, ::-1]
    rc2 = np.cumsum(rc2[:, ::-1], axis=1)[:, ::-1]
    # For residuals: covariate mean of the risk set, hazard step h and its mean-weighted form g; a death is
    # itself spared the tied parts of the step of its own day.
    per_time = {"t": times} | {k: np.zeros(nt) for k in ("h", "h_tied")} | {k: np.zeros((nt, q)) for k in ("mean", "g", "g_tied")}
    for ti, t in enumerate(times):
        m = ev["m"][:, ti].sum()
        if m == 0:
            continue
        lt = math.log(t) if gamma is not None else 0.0

        def combine(c0, c1, c2):
            if gamma is None:
                return c0.sum(), c1.sum(axis=0), c2.sum(axis=0)
            f = np.exp(gamma * levels * lt)
            z = levels * lt
            a0 = (f * c0).sum()
            a1 = np.concatenate([(f[:, None] * c1).sum(axis=0), [(f * z * c0).sum()]])
            a2 = np.zeros((q, q))
            a2[:p, :p] = (f[:, None, None] * c2).sum(axis=0)
            a2[:p, p] = a2[p, :p] = (f[:, None] * z[:, None] * c1).sum(axis=0)
            a2[p, p] = (f * z * z * c0).sum()
            return a0, a1, a2

        R0, R1, R2 = combine(rc0[:, ti], rc1[:, ti], rc2[:, ti])
        E0, E1, E2 = combine(ev["e0"][:, ti], ev["e1"][:, ti], ev["e2"][:, ti])
        dw = ev["dw"][:, ti].sum()
        xs = ev["xs"][:, ti].sum(axis=0)
        if gamma is not None:
            xs = np.concatenate([xs, [(levels * lt * ev["dw"][:, ti]).sum()]])
            ll += ev["weta"][:, ti].sum() + gamma * (levels * lt * ev["dw"][:, ti]).sum()
        else:
            ll += ev["weta"][:, ti].sum()
        u += xs
        n = int(round(m)) if ties == "efron" else 1
        lg, d1, s1, d2, s2, ss2 = tie_sums(R0, E0, n) if n > 1 else (math.log(R0), 1 / R0, 0.0, R0 ** -2, 0.0, 0.0)
        scale = dw / n
        cross = np.outer(R1, E1)
        mean = R1 * d1 - E1 * s1
        ll -= scale * lg
        u -= scale * mean
        info += scale * (R2 * d1 - E2 * s1 - np.outer(R1, R1) * d2 + (cross + cross.T) * s2 - np.outer(E1, E1) * ss2)
        per_time["mean"][ti] = mean / n
        per_time["h"][ti], per_time["g"][ti] = scale * d1, scale * (R1 * d2 - E1 * s2)
        per_time["h_tied"][ti], per_time["g_tied"][ti] = scale * s1, scale * (R1 * s2 - E1 * ss2)
    return ll, u, info, per_time


def fit_cox(df: DataFrame, time: str, status: str, xs: Sequence[str], weight: str | None = None,
            ties: str = "efron", interaction: str | None = None, max_iter: int = 30, tol: float = 1e-10) -> CoxFit:
    """Maximum partial likelihood by Newton–Raphson with step halving. ``interaction`` names a
    discrete covariate whose product with log(time) enters the model (coefficient last). ``converged`` is
    false when no maximum was reached, as with separated or collinear covariates."""
    xs = list(xs)
    p = len(xs)
    data = df.select(time, status, *xs, *([weight] if weight else []), *([interaction] if interaction else [])) \
        .persist(StorageLevel.DISK_ONLY)
    means = np.array(data.agg(*[F.avg(x) for x in xs]).first(), dtype=float) if p else np.zeros(0)
    q = p + (1 if interaction else 0)
    theta = np.zeros(q)

    def evaluate(th):
        s = _time_sums(data, time, status, xs, weight, th[:p], interaction, means)
        return _efron(s, p, th[p] if interaction else None, ties)

    ll, u, info, _ = evaluate(theta)
    ll0 = ll
    score = float(u @ np.linalg.pinv(info) @ u)
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        step = np.linalg.pinv(info) @ u
        new = theta + step
        ll_new, u_new, info_new, _ = evaluate(new)
        halvings = 0
        while not ll_new >= ll - 1e-12 and halvings < 20:
            step /= 2
            new = theta + step
            ll_new, u_new, info_new, _ = evaluate(new)
            halvings += 1
        if not (np.isfinite(ll_new) and np.isfinite(info_new).all()):
            break  # the last finite estimate stands, unconverged
        done = abs(ll_new - ll) <= tol * (abs(ll) + tol)
        theta, ll, u, info = new, ll_new, u_new, info_new
        if done:
            # A flat likelihood is no maximum: with a singular information some coefficient has no estimate.
            converged = bool(np.linalg.cond(info) < 1e12)
            break
    cov = np.linalg.pinv(info)
    wald = float(theta @ info @ theta)
    data.unpersist()
    terms = xs + ([f"{interaction}:log(time)"] if interaction else [])
    return CoxFit(terms, theta, cov, ll, ll0, score, wald, it, converged, means)


def cox_linear_predictor(df: DataFrame, fit: CoxFit, xs: Sequence[str], out: str = "lp") -> DataFrame:
    eta = F.lit(0.0)
    for j, x in enumerate(xs):
        eta = eta + F.lit(float(fit.coef[j])) * (F.col(x) - F.lit(float(fit.means[j])))
    return df.withColumn(out, eta)


def score_residuals(df: DataFrame, fit: CoxFit, time: str, status: str, xs: Sequence[str], weight: str | None) -> DataFrame:
    """``df`` with the weighted score residual of each row in columns l0, l1, … by covariate, with Efron's
    handling of ties. They sum to zero at the estimate. The per-day terms are a small table joined on time."""
    xs = list(xs)
    p = len(xs)
    _, _, _, pt = _efron(_time_sums(df, time, status, xs, weight, fit.coef, None, fit.means), p, None, "efron")
    columns = np.column_stack([pt["t"], np.cumsum(pt["h"]), pt["h_tied"], np.cumsum(pt["g"], axis=0), pt["g_tied"], pt["mean"]])
    names = ["_t", "_h", "_ht", *(f"_{k}{a}" for k in ("g", "gt", "m") for a in range(p))]
    tab = df.sparkSession.createDataFrame(columns.tolist(), ", ".join(f"{n} double" for n in names))
    eta = F.lit(0.0)
    for j, x in enumerate(xs):
        eta = eta + F.lit(float(fit.coef[j])) * (F.col(x) - F.lit(float(fit.means[j])))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    died = (F.col(status) == 1).cast("int")
    out = df.join(tab, F.col(time).cast("double") == F.col("_t"))
    for a, x in enumerate(xs):
        xc = F.col(x) - F.lit(float(fit.means[a]))
        hazard = xc * (F.col("_h") - died * F.col("_ht")) - (F.col(f"_g{a}") - died * F.col(f"_gt{a}"))
        out = out.withColumn(f"l{a}", w * (died * (xc - F.col(f"_m{a}")) - F.exp(eta) * hazard))
    return out.drop(*names)


def robust_cox_se(df: DataFrame, fit: CoxFit, time: str, status: str, xs: Sequence[str], weight: str | None,
                  cluster: str) -> np.ndarray:
    """Sandwich variance from score residuals summed per cluster."""
    p = len(xs)
    per = score_residuals(df, fit, time, status, xs, weight).groupBy(cluster).agg(*[F.sum(f"l{a}").alias(f"l{a}") for a in range(p)])
    # Σ over clusters of the outer product of cluster score sums: p² numbers, reduced in Spark.
    meat_row = per.agg(*[F.sum(F.col(f"l{a}") * F.col(f"l{b}")).alias(f"m{a}_{b}")
                         for a in range(p) for b in range(p)]).first()
    meat = np.array([[meat_row[f"m{a}_{b}"] for b in range(p)] for a in range(p)], dtype=float)
    return fit.cov @ meat @ fit.cov
