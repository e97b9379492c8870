"""Regression, model selection, diagnostics and validation of death models on the patient table.

Designs are column lists (no formula parser): ``male`` is sex = 'M' among patients with sex F or M,
and factors are expanded to indicator columns against their first sorted level. Every fit is
IRLS on Spark aggregates; screening, stepwise moves and cross-validation folds share passes.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import glm as G
from cohortspark.operators import profile as P
from cohortspark.operators.hypothesis import auc_counts
from cohortspark.plans.patients import one_hot, patient_table, sorted_levels, split_label
from cohortspark.session import checkpoint
from cohortspark.sources.cdm import Cdm

DEATH_TERMS = ["age", "male", "htn", "t2dm"]
SBP_TERMS = ["age", "male", "htn", "t2dm"]


def model_table(cdm: Cdm, pat: DataFrame | None = None) -> DataFrame:
    """Patient table with ``male`` (1/0 for M/F, NULL otherwise) and a double response copy."""
    pat = patient_table(cdm) if pat is None else pat
    return pat.withColumn("male", F.when(F.col("sex") == "M", 1).when(F.col("sex") == "F", 0).cast("int"))


def death_rows(cdm: Cdm) -> DataFrame:
    """Complete rows of the death model: died, age and sex F/M (flags are never missing)."""
    m = model_table(cdm)
    return m.filter(F.col("age").isNotNull() & F.col("male").isNotNull()).persist(StorageLevel.DISK_ONLY)


def auc_of(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """AUC with ties counted half, per group, from per-score counts."""
    by = by or []
    p = auc_counts(df, label, score, by)
    g = p.groupBy(*by).agg(F.sum(F.col("pos") * (F.col("neg_before") + 0.5 * F.col("neg"))).alias("s"),
                           F.first("pos_total").alias("np"), F.first("neg_total").alias("nn"),
                           F.sum(F.col("pos") + F.col("neg")).alias("n"))
    return g.select(*by, F.col("n").cast("long"), F.try_divide(F.col("s"), F.col("np") * F.col("nn")).alias("auc"))


# --- registered jobs -------------------------------------------------------------------------

def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of mean systolic pressure on age, sex and condition flags, with R² and AIC rows."""
    m = model_table(Cdm(spark, data_dir)).filter(F.col("mean_sbp").isNotNull() & F.col("age").isNotNull()
                                                 & F.col("male").isNotNull())
    fit = G.fit_glm(m, "mean_sbp", SBP_TERMS, "gaussian")
    r2 = 1 - fit.deviance / fit.null_deviance
    extra = spark.createDataFrame([("_r2", float(r2), None, None, None), ("_aic", float(fit.aic), None, None, None)],
                                  "term string, estimate double, std_error double, statistic double, p_value double")
    return fit.tidy(spark).unionByName(extra)


def _logistic(cdm: Cdm) -> tuple[DataFrame, G.GlmFit]:
    rows = death_rows(cdm)
    return rows, G.fit_glm(rows, "died", DEATH_TERMS, "binomial")


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model of death: coefficients, odds ratios, Wald intervals; '_fit' row with deviance,
    null deviance and AIC. A '_warning' row reports separation or non-convergence."""
    _, fit = _logistic(Cdm(spark, data_dir))
    out = fit.tidy(spark, exponentiate=True)
    rows = [("_fit", fit.deviance, fit.null_deviance, fit.aic, None, None, None, None)]
    if fit.separated or not fit.converged:
        rows.append(("_warning", float(fit.separated), float(fit.converged), float(fit.iterations), None, None, None, None))
    return out.unionByName(spark.createDataFrame(rows, out.schema))


def profile_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-likelihood intervals of the logistic death model's coefficients and odds ratios. A model without a finite maximum has
    no estimates; a '_warning' row says so."""
    fit, bounds = P.profile_intervals(death_rows(Cdm(spark, data_dir)), "died", DEATH_TERMS)
    finite = fit.converged and not fit.separated
    rows = []
    for term, b, (lower, upper) in zip(fit.spec.terms, fit.coef, bounds):
        values = [float(b) if finite else None, lower, upper]
        rows.append((term, *values, *[None if v is None else math.exp(v) for v in values]))
    if not finite:
        rows.append(("_warning", *[None] * 6))
    return spark.createDataFrame(rows, "term string, estimate double, lower double, upper double, odds_ratio double, or_lower double, or_upper double")


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's mean systolic pressure as the linear model predicts it from all other patients."""
    rows = model_table(Cdm(spark, data_dir)).filter("mean_sbp is not null and age is not null and male is not null").persist(StorageLevel.DISK_ONLY)
    return G.leave_one_out(rows, "mean_sbp", SBP_TERMS).select("patid", F.col("mean_sbp").alias("observed"), "predicted", "error")


def gamma_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma model with inverse link of follow-up days on age and sex."""
    m = model_table(Cdm(spark, data_dir)).filter((F.col("follow_days") > 0) & F.col("age").isNotNull()
                                                 & F.col("male").isNotNull())
    return G.fit_glm(m, "follow_days", ["age", "male"], "gamma").tidy(spark)


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient linear predictor, fitted probability and residuals of the death model."""
    rows, fit = _logistic(Cdm(spark, data_dir))
    eta = fit.linear_predictor()
    p = F.lit(1.0) / (1 + F.exp(-F.col("eta")))
    y = F.col("died").cast("double")
    dev = F.signum(y - F.col("p")) * F.sqrt(-2 * (y * F.log("p") + (1 - y) * F.log(1 - F.col("p"))))
    return rows.select("patid", eta.alias("eta"), "died").withColumn("p", p).select(
        "patid", "eta", "p", (y - F.col("p")).alias("resid_response"), dev.alias("resid_deviance"),
        ((y - F.col("p")) / (F.col("p") * (1 - F.col("p")))).alias("resid_working"))


def lr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood-ratio test of adding hypertension and diabetes to an age-and-sex death model."""
    rows = death_rows(Cdm(spark, data_dir))
    fits = G.fit_glms(rows, "died", [G.GlmSpec("small", ["age", "male"]), G.GlmSpec("large", DEATH_TERMS)], "binomial")
    s, lg = fits["small"], fits["large"]
    stat = s.deviance - lg.deviance
    return spark.createDataFrame([(lg.n, s.deviance, lg.deviance, stat, 2, D.chi2_sf(stat, 2))],
                                 "n long, dev_small double, dev_large double, statistic double, df int, p_value double")


def univariate_screen(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """One logistic fit per candidate (all in shared passes), each against the intercept-only model on
    the same rows; factors enter as indicator sets with one likelihood-ratio p-value."""
    m = model_table(Cdm(spark, data_dir)).withColumn("race_lv", F.coalesce("race", F.lit("missing")))
    levels = sorted_levels(m, "race_lv")
    m = one_hot(m, "race_lv", levels, prefix="race")
    race_cols = [f"race_{lv}" for lv in levels[1:]]
    cands = {"age": ["age"], "sex": ["male"], "race": race_cols, "htn": ["htn"], "t2dm": ["t2dm"],
             "mean_sbp": ["mean_sbp"], "bmi": ["bmi"], "n_visits": ["n_visits"]}
    specs = []
    for name, cols in cands.items():
        present = F.lit(True)
        for c in cols:
            present = present & F.col(c).isNotNull()
        specs.append(G.GlmSpec(name, cols))
        specs.append(G.GlmSpec(f"{name}__null", [], present))
    fits = G.fit_glms(m.persist(StorageLevel.DISK_ONLY), "died", specs, "binomial")
    rows = []
    for name, cols in cands.items():
        f, f0 = fits[name], fits[f"{name}__null"]
        stat = f0.deviance - f.deviance
        pv = D.chi2_sf(stat, len(cols))
        rows.append((name, f.n, len(cols), float(stat), pv))
    rows.sort(key=lambda r: (r[4], r[0]))
    out = [(r[0], r[1], r[2], r[3], r[4], int(r[4] < alpha), i + 1) for i, r in enumerate(rows)]
    return spark.createDataFrame(out, "candidate string, n long, df int, statistic double, p_value double, keep int, "
                                      "rank int")


def stepwise_aic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward, backward and both-direction selection by AIC on one fixed complete-case set; every
    step fits all candidate moves in shared passes. Race enters or leaves as a whole."""
    m = model_table(Cdm(spark, data_dir))
    m = m.filter(F.col("age").isNotNull() & F.col("male").isNotNull() & F.col("race").isNotNull()
                 & F.col("mean_sbp").isNotNull() & F.col("bmi").isNotNull())
    levels = sorted_levels(m, "race")
    scope = {"age": ["age"], "sex": ["male"], "race": [f"race_{lv}" for lv in levels[1:]], "htn": ["htn"],
             "t2dm": ["t2dm"], "mean_sbp": ["mean_sbp"], "bmi": ["bmi"]}
    # Every pass reads these rows again: as files they need far fewer tasks, each of which reports to the driver.
    m = checkpoint(one_hot(m, "race", levels, prefix="race").select("died", *[c for cs in scope.values() for c in cs]))

    def cols(terms):
        return [c for t in sorted(terms) for c in scope[t]]

    known: dict[frozenset, float] = {}  # the directions meet the same sets of terms; each is fitted once

    def aics(models: dict[str, frozenset]) -> dict[str, float]:
        new = {k: v for k, v in models.items() if v not in known}
        if new:
            fits = G.fit_glms(m, "died", [G.GlmSpec(k, cols(v)) for k, v in new.items()], "binomial",
                              null_deviance=False, cache=False)
            known.update({v: fits[k].deviance + 2 * fits[k].p for k, v in new.items()})
        return {k: known[v] for k, v in models.items()}

    out = []
    for direction, start in (("forward", frozenset()), ("backward", frozenset(scope)), ("both", frozenset())):
        cur = start
        cur_aic = aics({"cur": cur})["cur"]
        out.append((direction, 0, "", float(cur_aic), ",".join(sorted(cur))))
        step = 0
        while True:
            moves = {}
            if direction in ("forward", "both"):
                moves.update({f"+{t}": cur | {t} for t in scope if t not in cur})
            if direction in ("backward", "both"):
                moves.update({f"-{t}": cur - {t} for t in cur})
            if not moves:
                break
            res = aics(moves)
            best = min(res, key=lambda k: (res[k], k))
            if res[best] >= cur_aic - 1e-12:
                break
            cur, cur_aic = moves[best], res[best]
            step += 1
            out.append((direction, step, best, float(cur_aic), ",".join(sorted(cur))))
    return spark.createDataFrame(out, "direction string, step int, move string, aic double, terms string")


def cooks_distance(spark: SparkSession, data_dir: str, limit: float = 0.1) -> DataFrame:
    """Cook's distance per row of the gamma follow-up model; follow-up masked where influential."""
    m = model_table(Cdm(spark, data_dir)).filter((F.col("follow_days") > 0) & F.col("age").isNotNull()
                                                 & F.col("male").isNotNull())
    fit = G.fit_glm(m, "follow_days", ["age", "male"], "gamma")
    h = G.leverage(fit, "gamma")
    mu = F.lit(1.0) / fit.linear_predictor()
    r = (F.col("follow_days") - mu) / mu
    cooks = F.col("r") * F.col("r") * F.col("h") / (F.lit(fit.dispersion * fit.p) * F.pow(1 - F.col("h"), 2))
    out = m.select("patid", "follow_days", r.alias("r"), h.alias("h")).withColumn("cooks", cooks)
    return out.select("patid", F.col("h").alias("leverage"), "cooks",
                      F.when(F.col("cooks") > limit, None).otherwise(F.col("follow_days")).cast("int")
                      .alias("follow_days_masked"))


def confusion_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Confusion counts and rates of the death model at a probability threshold."""
    rows, fit = _logistic(Cdm(spark, data_dir))
    p = F.lit(1.0) / (1 + F.exp(-fit.linear_predictor()))
    pred = (p >= threshold).cast("int")
    c = rows.select(pred.alias("pred"), F.col("died").alias("y")).agg(
        F.sum(((F.col("pred") == 1) & (F.col("y") == 1)).cast("long")).alias("tp"),
        F.sum(((F.col("pred") == 1) & (F.col("y") == 0)).cast("long")).alias("fp"),
        F.sum(((F.col("pred") == 0) & (F.col("y") == 1)).cast("long")).alias("fn"),
        F.sum(((F.col("pred") == 0) & (F.col("y") == 0)).cast("long")).alias("tn"))

    def ratio(a, b):
        return F.when(b > 0, a / b)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    return c.select("tp", "fp", "fn", "tn", ratio(tp, tp + fn).alias("sensitivity"),
                    ratio(tn, tn + fp).alias("specificity"), ratio(tp, tp + fp).alias("ppv"),
                    ratio(tn, tn + fn).alias("npv"), ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"))


def cross_validation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k-fold AUC of the logistic death model, folds from the patient id; all k training fits share
    each pass. Fold −1 is the AUC of the pooled out-of-fold scores."""
    rows = death_rows(Cdm(spark, data_dir)).withColumn("fold", F.pmod("patid", F.lit(k)).cast("int"))
    rows = rows.persist(StorageLevel.DISK_ONLY)
    specs = [G.GlmSpec(f"f{i}", DEATH_TERMS, F.col("fold") != i) for i in range(k)]
    fits = G.fit_glms(rows.select("fold", "died", *DEATH_TERMS), "died", specs, "binomial")
    score = F.lit(None).cast("double")
    for i in range(k):
        score = F.when(F.col("fold") == i, fits[f"f{i}"].linear_predictor()).otherwise(score)
    scored = rows.select("fold", "died", score.alias("s"))
    per = auc_of(scored, "died", "s", ["fold"])
    pooled = auc_of(scored, "died", "s").select(F.lit(-1).alias("fold"), "n", "auc")
    return per.select(F.col("fold").cast("int"), "n", "auc").unionByName(pooled.select(F.col("fold").cast("int"), "n", "auc"))


def regression_imputation(spark: SparkSession, data_dir: str, pat: DataFrame | None = None) -> DataFrame:
    """Fill missing BMI with its least-squares prediction from age, systolic pressure, sex and flags. ``pat`` is the patient
    table, if it has been written already."""
    m = model_table(Cdm(spark, data_dir), pat)
    if pat is None:
        m = m.persist(StorageLevel.DISK_ONLY)
    xs = ["age", "mean_sbp", "male", "htn", "t2dm"]
    fit = G.fit_glm(m, "bmi", xs, "gaussian")
    can = F.col("age").isNotNull() & F.col("mean_sbp").isNotNull() & F.col("male").isNotNull()
    pred = F.when(can, fit.linear_predictor())
    return m.select("patid", F.coalesce(F.col("bmi"), pred).alias("bmi_filled"),
                    F.when(F.col("bmi").isNull() & can, 1).otherwise(0).alias("imputed"))


def holdout_logistic_auc(rows: DataFrame) -> DataFrame:
    """Train and test AUC of the logistic death model refitted on the training split."""
    r = rows.withColumn("split", split_label(F.col("patid")))
    fit = G.fit_glm(r, "died", DEATH_TERMS, "binomial", where=F.col("split") == "train")
    scored = r.select("split", "died", fit.linear_predictor().alias("s"))
    return auc_of(scored, "died", "s", ["split"]).withColumn("model", F.lit("logistic"))

