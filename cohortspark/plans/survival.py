"""Survival of the ALS cohort by riluzole use: curves, tests, Cox models and diagnostics.

The analysis set is the cohort's outcome table joined to riluzole exposure, keeping positive
follow-up (time = days, status = death, group = riluzole use). Cox models add age at index, sex
and the comorbidity score.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import cohort as C
from cohortspark.operators import ranks as R
from cohortspark.operators import survival as V
from cohortspark.plans.als import STUDY_END, comorbidity_block
from cohortspark.session import checkpoint
from cohortspark.sources.cdm import Cdm

COX_TERMS = ["treat", "age_at_dx", "male", "cci_score"]
YEARS = (365, 730, 1095, 1460, 1825)


def survival_data(cdm: Cdm, cohort: DataFrame | None = None) -> DataFrame:
    """patid, time, status, grp for cohort patients with positive follow-up. ``cohort`` is best written already, as it is read several times.

    Visits and deaths of other patients are left out before they are summed up, so that a task keeps cohort patients only."""
    cohort = checkpoint(C.als_cohort(cdm.diagnosis)) if cohort is None else cohort
    out = C.time_to_event(cohort, C.restrict_to(cdm.death, cohort), C.restrict_to(cdm.encounter, cohort), STUDY_END)
    expo = C.drug_exposure(cohort, cdm.prescribing)
    j = out.join(expo, "patid").filter(F.col("days") > 0)
    return j.select("patid", F.col("days").cast("int").alias("time"), F.col("outcome_status").cast("int").alias("status"),
                    F.col("riluzole_ind").cast("int").alias("grp"))


def cox_data(cdm: Cdm) -> DataFrame:
    """Survival data with treat, age at index, male and comorbidity score (complete rows, sex F/M).

    The parts are written one by one. Otherwise a task would sort and add up for all of them at once, and need memory for each."""
    cohort = checkpoint(C.als_cohort(cdm.diagnosis))
    s = checkpoint(survival_data(cdm, cohort))
    demo = checkpoint(C.attach_demographics(cohort, cdm.demographic).select("patid", "sex", "age_at_dx"))
    cci = checkpoint(comorbidity_block(cohort, cdm.diagnosis, cdm.cci_ref).select("patid", "cci_score"))
    j = s.join(demo, "patid").join(cci, "patid").filter(F.col("sex").isin("F", "M") & F.col("age_at_dx").isNotNull())
    return j.select("patid", "time", "status", F.col("grp").alias("treat"), F.col("age_at_dx").cast("double"),
                    F.when(F.col("sex") == "M", 1).otherwise(0).alias("male"), F.col("cci_score").cast("double"))


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan–Meier curves by riluzole use with Greenwood SE and log-scale 95% interval."""
    s = survival_data(Cdm(spark, data_dir))
    return V.km_curve(s, "time", "status", ["grp"])


def survival_at_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probability and number at risk at one to five years by riluzole use."""
    s = survival_data(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    km = V.km_curve(s, "time", "status", ["grp"])
    return V.survival_at(km, s, "time", ["grp"], YEARS)


def median_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median survival and its interval per riluzole group."""
    s = survival_data(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    km = V.km_curve(s, "time", "status", ["grp"])
    return V.median_survival(km, s, "status", ["grp"])


def risk_table(spark: SparkSession, data_dir: str, step: int = 180) -> DataFrame:
    """Number at risk and cumulative events per riluzole group every 180 days."""
    s = survival_data(Cdm(spark, data_dir))
    return V.risk_table(s, "time", "status", ["grp"], step)


def logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-rank test of survival between riluzole users and non-users."""
    return V.logrank(survival_data(Cdm(spark, data_dir)), "time", "status", "grp")


def _fit(cdm: Cdm) -> tuple[DataFrame, V.CoxFit]:
    d = cox_data(cdm).persist(StorageLevel.DISK_ONLY)
    return d, V.fit_cox(d, "time", "status", COX_TERMS)


def cox_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of death on riluzole adjusted for age, sex and comorbidity (Efron ties)."""
    _, fit = _fit(Cdm(spark, data_dir))
    return fit.tidy(spark)


def concordance(df: DataFrame, time: str, status: str, risk: str) -> DataFrame:
    """Harrell's C: over comparable pairs (the shorter time is an event; at equal times the event is
    shorter than the censored), the share where the shorter time has the larger risk, ties half.
    Pairs are counted on (time, risk) cells by dominance counting."""
    cells = df.groupBy(time, risk).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(F.col(status).cast("long")).alias("ev"),
                                       F.sum((1 - F.col(status)).cast("long")).alias("cen")).persist(StorageLevel.DISK_ONLY)
    conc = int(R.dominance_counts(cells, time, risk, "ev", "n").first()["pairs"] or 0)
    neg = cells.withColumn("_nr", -F.col(risk))
    disc = int(R.dominance_counts(neg, time, "_nr", "ev", "n").first()["pairs"] or 0)
    # Same risk, later time: prefix sums over time within each risk value.
    tr = R.prefix_sums(cells, time, ["n"], [risk])
    tied = tr.agg(F.sum(F.col("ev") * (F.col("n_total") - F.col("n_before") - F.col("n")))).first()[0] or 0
    # Equal times, event against censored: compare risks within each time.
    same = R.prefix_sums(cells, risk, ["cen"], [time])
    same_c = same.agg(F.sum(F.col("ev") * F.col("cen_before")).alias("c"),
                      F.sum(F.col("ev") * (F.col("cen_total") - F.col("cen_before") - F.col("cen"))).alias("d"),
                      F.sum(F.col("ev") * F.col("cen")).alias("t")).first()
    conc += same_c["c"] or 0
    disc += same_c["d"] or 0
    tied += same_c["t"] or 0
    comparable = conc + disc + tied
    cells.unpersist()
    return df.sparkSession.createDataFrame(
        [(int(comparable), int(conc), int(disc), int(tied), (conc + tied / 2) / comparable if comparable else None)],
        "comparable long, concordant long, discordant long, tied_risk long, c double")


def harrell_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harrell's concordance of the Cox linear predictor for death."""
    d, fit = _fit(Cdm(spark, data_dir))
    lp = V.cox_linear_predictor(d, fit, COX_TERMS).withColumn("lp", F.round("lp", 12))
    return concordance(lp, "time", "status", "lp")


def ph_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proportional-hazards test per covariate and globally: scaled Schoenfeld residuals correlated
    with the Kaplan–Meier transform of event time (one row per term, plus 'GLOBAL')."""
    cdm = Cdm(spark, data_dir)
    d, fit = _fit(cdm)
    p = len(COX_TERMS)
    s = V._time_sums(d, "time", "status", COX_TERMS, None, fit.coef, None, fit.means)
    _, _, _, pt = V._efron(s, p, None, "efron")
    # The curve just before each time; its rows are distinct days, few enough for one window.
    km = V.km_curve(d, "time", "status").select(F.col("time").cast("double").alias("t"),
                                                F.lag("surv", 1, 1.0).over(Window.orderBy("time")).alias("surv_before"))
    tab = spark.createDataFrame([(float(t), *[float(v) for v in pt["mean"][i]]) for i, t in enumerate(pt["t"])],
                                "t double, " + ", ".join(f"xb{a} double" for a in range(p)))
    ev = d.filter(F.col("status") == 1).withColumn("t", F.col("time").cast("double")).join(tab, "t").join(km, "t")
    ev = ev.withColumn("g", 1 - F.col("surv_before"))
    gbar = ev.agg(F.avg("g")).first()[0]
    gc = F.col("g") - F.lit(gbar)
    sums = ev.agg(F.count(F.lit(1)).alias("d"), F.sum(gc * gc).alias("gg"),
                  *[F.sum(gc * (F.col(x) - F.lit(float(fit.means[a])) - F.col(f"xb{a}"))).alias(f"u{a}")
                    for a, x in enumerate(COX_TERMS)]).first()
    n_ev, gg = sums["d"], sums["gg"]
    u = np.array([sums[f"u{a}"] for a in range(p)], dtype=float)
    vu = fit.cov @ u
    rows = []
    for a, term in enumerate(COX_TERMS):
        stat = n_ev * vu[a] ** 2 / (fit.cov[a, a] * gg)
        rows.append((term, float(stat), 1, D.chi2_sf(stat, 1)))
    glob = float(n_ev * u @ fit.cov @ u / gg)
    rows.append(("GLOBAL", glob, p, D.chi2_sf(glob, p)))
    return spark.createDataFrame(rows, "term string, chisq double, df int, p_value double")


def cox_time_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model with riluzole × log(time), the product evaluated at each event time for every
    subject in the risk set (not at the subject's own final time)."""
    d = cox_data(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    fit = V.fit_cox(d, "time", "status", COX_TERMS, interaction="treat")
    return fit.tidy(spark)


def exposure_episodes(df: DataFrame, time: str, status: str, start: str, exposure: str) -> DataFrame:
    """Split follow-up where an exposure begins, for a Cox model with ``weight``: 0 up to day ``start``, 1 after it.

    A subject enters the risk sets of the exposed only after the start. A third row, of weight -1 and without an event, takes the
    subject out of those before it.
    """
    begins = F.coalesce(F.col(start) < F.col(time), F.lit(False))
    later = begins & (F.col(start) > 0)

    def episode(until: Column, event: Column, exposed: Column, weight: int) -> Column:
        return F.struct(until.cast("int").alias(time), event.cast("int").alias(status), exposed.cast("int").alias(exposure), F.lit(weight).alias("weight"))
    last = episode(F.col(time), F.col(status), begins, 1)
    parts = F.when(later, F.array(last, episode(F.col(start), F.lit(0), F.lit(0), 1), episode(F.col(start), F.lit(0), F.lit(1), -1))).otherwise(F.array(last))
    rest = [c for c in df.columns if c not in (time, status, start, exposure)]
    return df.select(*rest, F.explode(parts).alias("_e")).select(*rest, "_e.*")


def time_varying_cox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cox model of death in which riluzole counts from the day after the first prescription start on. Terms without a finite
    estimate have nulls."""
    cdm = Cdm(spark, data_dir)
    first = C.drug_rows(cdm.prescribing.select("patid", "rxnorm_cui", "raw_rx_med_name", "rx_start_date"), C.RILUZOLE_CODES, "riluzole") \
        .groupBy("patid").agg(F.min("rx_start_date").alias("first_start"))
    index = C.als_cohort(cdm.diagnosis).select("patid", "dx_date1")
    rows = cox_data(cdm).drop("treat").join(index, "patid").join(first, "patid", "left") \
        .withColumn("start", F.datediff("first_start", "dx_date1")).drop("first_start", "dx_date1")
    episodes = exposure_episodes(rows, "time", "status", "start", "treat").persist(StorageLevel.DISK_ONLY)
    fit = V.fit_cox(episodes, "time", "status", COX_TERMS, weight="weight")
    out = fit.tidy(spark).filter(F.col("term").isin(COX_TERMS))
    if fit.converged:
        return out
    # Those that don't vary, or that ran off while the likelihood kept rising.
    spread = episodes.agg(*[F.stddev_samp(x) for x in COX_TERMS]).first()
    lost = [t for t, b, sd in zip(COX_TERMS, fit.coef, spread) if not sd or abs(b) * sd > 10]
    return out.select("term", *[F.when(~F.col("term").isin(lost), F.col(c)).alias(c) for c in out.columns[1:]])


def weighted_effect(df: DataFrame, weight: str, cluster: str) -> tuple[float, float]:
    """Hazard ratio of treat in a weighted sample with a cluster-robust standard error."""
    fit = V.fit_cox(df, "time", "status", ["treat"], weight=weight)
    cov = V.robust_cox_se(df, fit, "time", "status", ["treat"], weight, cluster)
    return float(fit.coef[0]), float(math.sqrt(cov[0, 0]))


def aft_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential, Weibull, log-logistic and log-normal AFT models of survival on riluzole use,
    one row per (distribution, term) with the model's log-likelihood and AIC."""
    from cohortspark.operators.aft import DISTRIBUTIONS, fit_aft
    s = survival_data(Cdm(spark, data_dir)).withColumnRenamed("grp", "group").persist(StorageLevel.DISK_ONLY)
    rows = []
    for dist in DISTRIBUTIONS:
        fit = fit_aft(s, "time", "status", ["group"], dist)
        se = np.sqrt(np.diag(fit.cov))
        for i, term in enumerate(fit.terms):
            rows.append((dist, term, float(fit.coef[i]), float(se[i]), fit.loglik, float(fit.aic)))
        if dist == "exponential":
            rows.append((dist, "log_scale", None, None, fit.loglik, float(fit.aic)))
    return spark.createDataFrame(rows, "dist string, term string, estimate double, se double, loglik double, aic double")
