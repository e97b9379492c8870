"""Generalised linear models by iteratively reweighted least squares on Spark aggregates.

Each IRLS step is one Spark aggregate returning XᵀWX, XᵀWz and the deviance — p(p+1)/2 + p + 1
numbers per model — and the driver solves the p × p system. Several models (screening candidates,
stepwise moves, cross-validation folds) are fitted together: each model's sums are conditional
aggregates in the same pass, so k models cost one scan per iteration instead of k.
"""

from __future__ import annotations

import math
import sys
import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D

# Ship the per-partition numpy code to Python workers by value (no installed package needed there).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Z975 = 1.959964


@dataclass
class GlmSpec:
    """One model: response, design columns (intercept added unless ``intercept=False``) and an
    optional row filter (rows where it is false do not enter this model)."""

    name: str
    xs: list[str]
    where: Column | None = None
    intercept: bool = True

    @property
    def terms(self) -> list[str]:
        return (["(Intercept)"] if self.intercept else []) + list(self.xs)


@dataclass
class GlmFit:
    spec: GlmSpec
    family: str
    coef: np.ndarray
    xtwx: np.ndarray
    n: int
    deviance: float
    null_deviance: float
    pearson: float
    loglik: float
    iterations: int
    converged: bool
    separated: bool

    @property
    def p(self) -> int:
        return len(self.coef)

    @property
    def dispersion(self) -> float:
        if self.family == "binomial":
            return 1.0
        if self.family == "gaussian":
            return self.deviance / (self.n - self.p)
        return self.pearson / (self.n - self.p)

    @property
    def cov(self) -> np.ndarray:
        return np.linalg.inv(self.xtwx) * self.dispersion

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    @property
    def aic(self) -> float:
        return -2 * self.loglik + 2 * (self.p + (0 if self.family == "binomial" else 1))

    def linear_predictor(self) -> Column:
        eta = F.lit(0.0)
        cols = ([None] if self.spec.intercept else []) + list(self.spec.xs)
        for b, c in zip(self.coef, cols):
            eta = eta + (F.lit(float(b)) if c is None else F.lit(float(b)) * F.col(c).cast("double"))
        return eta

    def tidy(self, spark: SparkSession, exponentiate: bool = False) -> DataFrame:
        rows = []
        df_resid = self.n - self.p
        for t, b, s in zip(self.spec.terms, self.coef, self.se):
            stat = float(b / s)
            if self.family == "binomial":
                pv = 2 * D.norm_sf(abs(stat))
            else:
                pv = D.t_two_sided(stat, df_resid)
            row = [t, float(b), float(s), stat, pv]
            if exponentiate:
                row += [math.exp(b), math.exp(b - Z975 * s), math.exp(b + Z975 * s)]
            rows.append(tuple(row))
        schema = "term string, estimate double, std_error double, statistic double, p_value double"
        if exponentiate:
            schema += ", odds_ratio double, lower double, upper double"
        return spark.createDataFrame(rows, schema)


def _inv_link(family: str, eta: Column) -> Column:
    if family == "binomial":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    if family == "gamma":
        return F.lit(1.0) / eta
    return eta


def _pieces(family: str, y: Column, eta: Column, mu: Column) -> tuple[Column, Column, Column, Column]:
    """Working weight, working response, deviance and Pearson contributions (canonical links)."""
    if family == "binomial":
        w = mu * (1 - mu)
        z = eta + (y - mu) / w
        dev = -2 * F.when(y == 1, F.log(mu)).otherwise(F.log(1 - mu))
        pear = (y - mu) * (y - mu) / w
    elif family == "gamma":
        w = mu * mu
        z = eta - (y - mu) / (mu * mu)
        dev = -2 * (F.log(y / mu) - (y - mu) / mu)
        pear = (y - mu) * (y - mu) / (mu * mu)
    else:
        w = F.lit(1.0)
        z = y
        dev = (y - mu) * (y - mu)
        pear = dev
    return w, z, dev, pear


def _start(family: str, y: Column) -> Column:
    if family == "binomial":
        mu = (y + 0.5) / 2
        return F.log(mu / (1 - mu))
    if family == "gamma":
        return F.lit(1.0) / y
    return y


def _np_pieces(family: str, y: np.ndarray, eta: np.ndarray):
    """Working weight, working response, deviance and Pearson terms (numpy; canonical links)."""
    if family == "binomial":
        mu = 1.0 / (1.0 + np.exp(-eta))
        w = mu * (1 - mu)
        z = eta + (y - mu) / w
        dev = -2 * np.where(y == 1, np.log(mu), np.log(1 - mu))
        pear = (y - mu) ** 2 / w
    elif family == "gamma":
        mu = 1.0 / eta
        w = mu * mu
        z = eta - (y - mu) / (mu * mu)
        dev = -2 * (np.log(y / mu) - (y - mu) / mu)
        pear = (y - mu) ** 2 / (mu * mu)
    else:
        mu = eta
        w = np.ones_like(eta)
        z = y.copy()
        dev = (y - mu) ** 2
        pear = dev
    return w, z, dev, pear


def _np_start(family: str, y: np.ndarray):
    """IRLS starting values: working quantities at the starting means."""
    if family == "binomial":
        mu = (y + 0.5) / 2
        eta = np.log(mu / (1 - mu))
        w = mu * (1 - mu)
        z = eta + (y - mu) / w
        dev = -2 * np.where(y == 1, np.log(mu), np.log(1 - mu))
        return eta, w, z, dev, (y - mu) ** 2 / w
    if family == "gamma":
        eta = 1.0 / y
        return eta, y * y, eta, np.zeros_like(y), np.zeros_like(y)
    return y, np.ones_like(y), y.copy(), np.zeros_like(y), np.zeros_like(y)


def _pass(data: DataFrame, y: str, xcols: dict[str, list[str]], intercept: dict[str, bool], flags: dict[str, str],
          betas: dict[str, np.ndarray | None], family: str, weight: str | None) -> dict[str, dict]:
    """One IRLS pass for several models: per-partition numpy partial sums of XᵀWX, XᵀWz, deviance,
    Pearson χ² and n, emitted as (model, index, value) rows and summed by a Spark aggregate."""
    names = list(xcols)
    betas_l = {k: (None if v is None else [float(t) for t in v]) for k, v in betas.items()}

    def partials(batches):
        import pandas as pd
        acc = {}
        for pdf in batches:
            yv = pdf[y].to_numpy(dtype=float)
            pw = pdf[weight].to_numpy(dtype=float) if weight else np.ones_like(yv)
            for k in names:
                cols = xcols[k]
                x = [np.ones_like(yv)] if intercept[k] else []
                x += [pdf[c].to_numpy(dtype=float) for c in cols]
                xm = np.column_stack(x) if x else np.zeros((len(yv), 0))
                ok = ~np.isnan(yv) & pdf[flags[k]].to_numpy(dtype=bool)
                if xm.shape[1]:
                    ok &= ~np.isnan(xm).any(axis=1)
                if not ok.any():
                    continue
                xk, yk, wk = xm[ok], yv[ok], pw[ok]
                b = betas_l[k]
                if b is None:
                    eta, w, z, dev, pear = _np_start(family, yk)
                else:
                    eta = xk @ np.asarray(b)
                    w, z, dev, pear = _np_pieces(family, yk, eta)
                ww = wk * w
                q = xk.shape[1]
                vals = np.concatenate([(xk * ww[:, None]).T.dot(xk).ravel(), (xk * ww[:, None]).T.dot(z),
                                       [float((wk * dev).sum()), float((wk * pear).sum()), float(wk.sum()),
                                        float(np.abs(eta).max())]])
                if k in acc:
                    a = acc[k]
                    a[:-1] += vals[:-1]
                    a[-1] = max(a[-1], vals[-1])
                else:
                    acc[k] = vals
                del q
        out = [(k, i, float(v)) for k, a in acc.items() for i, v in enumerate(a)]
        yield pd.DataFrame(out, columns=["model", "idx", "value"]) if out else \
            pd.DataFrame({"model": pd.Series(dtype=str), "idx": pd.Series(dtype="int64"),
                          "value": pd.Series(dtype=float)})

    part = data.mapInPandas(partials, "model string, idx long, value double")
    n_total = {k: len(xcols[k]) + int(intercept[k]) for k in names}
    red = part.groupBy("model", "idx").agg(F.sum("value").alias("s"), F.max("value").alias("mx")).collect()
    res: dict[str, dict] = {}
    vals: dict[str, dict[int, tuple]] = {}
    for r in red:
        vals.setdefault(r["model"], {})[r["idx"]] = (r["s"], r["mx"])
    for k in names:
        q = n_total[k]
        v = vals.get(k, {})
        arr = np.array([v.get(i, (0.0, 0.0))[0] for i in range(q * q + q + 4)])
        res[k] = {"m": arr[:q * q].reshape(q, q), "v": arr[q * q:q * q + q], "dev": arr[q * q + q],
                  "pear": arr[q * q + q + 1], "n": arr[q * q + q + 2],
                  "eta": v.get(q * q + q + 3, (0.0, 0.0))[1]}
    return res


def fit_glms(df: DataFrame, y: str, specs: Sequence[GlmSpec], family: str = "gaussian", max_iter: int = 25,
             tol: float = 1e-8, weight: str | None = None, null_deviance: bool = True,
             cache: bool = True) -> dict[str, GlmFit]:
    """Fit every spec by IRLS; all models share each pass over ``df``. A Gaussian model is solved
    exactly by its first pass; one more pass evaluates its deviance."""
    specs = list(specs)
    cols = sorted({c for s in specs for c in s.xs} | {y} | ({weight} if weight else set()))
    flags = {s.name: f"_keep{i}" for i, s in enumerate(specs)}
    sel = [F.col(c).cast("double").alias(c) for c in cols] + \
        [F.coalesce(s.where if s.where is not None else F.lit(True), F.lit(False)).alias(flags[s.name]) for s in specs]
    data = df.select(*sel)
    if cache:
        data = data.persist(StorageLevel.DISK_ONLY)
    beta: dict[str, np.ndarray | None] = {s.name: None for s in specs}
    state = {s.name: {"dev": None, "it": 0, "done": False, "conv": False} for s in specs}
    last: dict[str, dict] = {}
    by_name = {s.name: s for s in specs}
    for _ in range(max_iter + 2):
        active = [s for s in specs if not state[s.name]["done"]]
        if not active:
            break
        res = _pass(data, y, {s.name: s.xs for s in active}, {s.name: s.intercept for s in active},
                    {s.name: flags[s.name] for s in active}, {s.name: beta[s.name] for s in active}, family, weight)
        for s in active:
            r, st = res[s.name], state[s.name]
            last[s.name] = dict(r, beta=beta[s.name])
            if st["dev"] is not None and abs(r["dev"] - st["dev"]) / (abs(r["dev"]) + 0.1) < tol:
                st["done"] = st["conv"] = True
                continue
            if st["it"] >= max_iter:
                st["done"] = True
                continue
            try:
                beta[s.name] = np.linalg.solve(r["m"], r["v"])
            except np.linalg.LinAlgError:
                st["done"] = True
                continue
            st["dev"] = r["dev"]
            st["it"] += 1
            if family == "gaussian" and st["it"] >= 2:
                st["done"] = st["conv"] = True
    null = _null_deviances(data, F.col(y), F.col(weight) if weight else F.lit(1.0), specs, family, flags) \
        if null_deviance else {s.name: float("nan") for s in specs}
    fits = {}
    for name, s in by_name.items():
        st, lt = state[name], last[name]
        b = lt["beta"] if lt["beta"] is not None else beta[name]
        n = int(round(lt["n"] or 0))
        sep = family == "binomial" and (lt["eta"] or 0) > 25
        if family == "binomial" and (sep or not st["conv"]):
            warnings.warn(f"logistic model {name}: {'separation' if sep else 'no convergence'}")
        fits[name] = GlmFit(s, family, np.asarray(b, dtype=float), lt["m"], n, float(lt["dev"]), null[name],
                            float(lt["pear"]), _loglik(family, float(lt["dev"]), n, lt), st["it"], st["conv"], sep)
    if cache:
        data.unpersist()
    return fits


def _start_mu(family: str, y: Column) -> Column:
    if family == "binomial":
        return (y + 0.5) / 2
    return y


def _loglik(family: str, dev: float, n: int, lt: dict) -> float:
    if family == "binomial":
        return -dev / 2
    if family == "gaussian":
        return -n / 2 * (math.log(2 * math.pi * dev / n) + 1)
    return float("nan")


def _null_deviances(data: DataFrame, yc: Column, pw: Column, specs: Sequence[GlmSpec], family: str,
                    flags: dict[str, str]) -> dict:
    """Deviance of the intercept-only model on each spec's rows (mu = weighted mean of y)."""
    means = []
    for k, s in enumerate(specs):
        keep = F.col(flags[s.name]) & yc.isNotNull()
        for c in s.xs:
            keep = keep & F.col(c).isNotNull()
        means += [F.sum(F.when(keep, pw * yc)).alias(f"s{k}"), F.sum(F.when(keep, pw)).alias(f"w{k}")]
    mrow = data.agg(*means).first()
    aggs = []
    for k, s in enumerate(specs):
        keep = F.col(flags[s.name]) & yc.isNotNull()
        for c in s.xs:
            keep = keep & F.col(c).isNotNull()
        mu = F.lit(float(mrow[f"s{k}"] / mrow[f"w{k}"])) if mrow[f"w{k}"] else F.lit(None).cast("double")
        _, _, dev, _ = _pieces(family, yc, mu, mu)
        aggs.append(F.sum(F.when(keep, pw * dev)).alias(f"d{k}"))
    drow = data.agg(*aggs).first()
    return {s.name: float(drow[f"d{k}"] or 0.0) for k, s in enumerate(specs)}


def fit_glm(df: DataFrame, y: str, xs: Sequence[str], family: str = "gaussian", where: Column | None = None,
            intercept: bool = True, weight: str | None = None) -> GlmFit:
    spec = GlmSpec("model", list(xs), where, intercept)
    return fit_glms(df, y, [spec], family, weight=weight)["model"]


def leave_one_out(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """``df`` with ``predicted``, the value of ``y`` from the least-squares fit to all other rows, and ``error`` = y - predicted.

    One fit gives them all: leaving a row out changes its residual by 1 / (1 - leverage). Both are null where the other rows don't
    determine the prediction. ``y`` and ``xs`` may not be null.
    """
    xs = list(xs)
    sums = _pass(df.select(*[F.col(c).cast("double").alias(c) for c in [y, *xs]], F.lit(True).alias("_keep")), y, {"all": xs}, {"all": True},
                 {"all": "_keep"}, {"all": None}, "gaussian", None)["all"]
    # Columns on one scale, so that what is left of a dependent column is told from rounding.
    scale = np.sqrt(np.diag(sums["m"]))
    scale[scale == 0] = 1.0
    inverse = np.linalg.pinv(sums["m"] / np.outer(scale, scale), rcond=1e-11, hermitian=True) / np.outer(scale, scale)
    coef = inverse @ sums["v"]
    x = [F.lit(1.0), *[F.col(c).cast("double") for c in xs]]
    fitted = sum((F.lit(float(b)) * c for b, c in zip(coef, x)), F.lit(0.0))
    own = sum((F.lit(float(inverse[i, j])) * x[i] * x[j] for i in range(len(x)) for j in range(len(x))), F.lit(0.0))
    error = F.when(1 - own > 1e-9, (F.col(y) - fitted) / (1 - own))
    return df.withColumn("error", error).withColumn("predicted", F.col(y) - F.col("error"))


def leverage(fit: GlmFit, family: str) -> Column:
    """Diagonal of the weighted hat matrix, w·xᵀ(XᵀWX)⁻¹x, as a column expression."""
    inv = np.linalg.inv(fit.xtwx)
    cols = ([F.lit(1.0)] if fit.spec.intercept else []) + [F.col(c).cast("double") for c in fit.spec.xs]
    quad = F.lit(0.0)
    for a in range(len(cols)):
        for b in range(len(cols)):
            quad = quad + F.lit(float(inv[a, b])) * cols[a] * cols[b]
    eta = fit.linear_predictor()
    mu = _inv_link(family, eta)
    w, _, _, _ = _pieces(family, F.lit(0.0), eta, mu)
    return w * quad
