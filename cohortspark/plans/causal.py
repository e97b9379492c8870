"""Propensity scores, full matching, covariate balance and weighted hazard ratios for riluzole.

Full matching is re-aimed for scale: instead of an optimal network flow (single-machine), distinct
scores are collapsed and each untreated score joins its nearest treated score; treated scores left
without partners merge into the nearest treated score that has some. Nearest-score lookups are
as-of scans over range buckets of distinct scores, never pairwise comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import glm as G
from cohortspark.operators import ranks as R
from cohortspark.plans.survival import cox_data, weighted_effect
from cohortspark.session import checkpoint
from cohortspark.sources.cdm import Cdm

PS_TERMS = ["age_at_dx", "male", "cci_score"]
BALANCE_COVARIATES = ["age_at_dx", "male", "cci_score"]


def propensity_df(cdm: Cdm) -> DataFrame:
    d = checkpoint(cox_data(cdm))
    fit = G.fit_glm(d, "treat", PS_TERMS, "binomial")
    ps = F.lit(1.0) / (1 + F.exp(-fit.linear_predictor()))
    out = d.withColumn("ps", ps)
    return out.withColumn("ipw", F.when(F.col("treat") == 1, 1 / F.col("ps")).otherwise(1 / (1 - F.col("ps"))))


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of riluzole use given age, sex and comorbidity, with ATE weights."""
    return propensity_df(Cdm(spark, data_dir)).select("patid", "treat", "ps", "ipw")


def _nearest_treated(scores: DataFrame, value_col: str) -> DataFrame:
    """For each row (score, is_t) the nearest earlier and later non-null ``value_col`` in score order."""
    key_up = F.struct(F.col("score"), (1 - F.col("is_t")).alias("o"))
    key_dn = F.struct((-F.col("score")).alias("s"), (1 - F.col("is_t")).alias("o"))
    up = checkpoint(R.prefix_last(scores.withColumn("_k", key_up), "_k", value_col, "_prev").drop("_k"))
    both = checkpoint(R.prefix_last(up.withColumn("_k", key_dn), "_k", value_col, "_next").drop("_k"))
    d_prev = F.col("score") - F.col("_prev")
    d_next = F.col("_next") - F.col("score")
    pick = F.when(F.col("_next").isNull(), F.col("_prev")).when(F.col("_prev").isNull(), F.col("_next")) \
        .when(d_prev <= d_next, F.col("_prev")).otherwise(F.col("_next"))
    return both.withColumn("_near", pick).drop("_prev", "_next")


def full_match(ps: DataFrame) -> DataFrame:
    """Subclass and ATT weight per patient (treated weight 1; untreated n_t/n_u of the subclass, scaled
    so untreated weights average 1)."""
    spark = ps.sparkSession
    arms = ps.groupBy("treat").agg(F.count(F.lit(1)).alias("n")).collect()
    n_arm = {r["treat"]: r["n"] for r in arms}
    if n_arm.get(0, 0) == 0 or n_arm.get(1, 0) == 0:
        return spark.createDataFrame([], "patid long, treat int, subclass int, weight double")
    ps = checkpoint(ps.select("patid", "treat", "ps"))
    scores = ps.select(F.col("ps").alias("score"), F.col("treat").cast("int").alias("is_t")).distinct()
    scores = scores.withColumn("_tval", F.when(F.col("is_t") == 1, F.col("score")))
    near = _nearest_treated(scores, "_tval")
    untreated = near.filter(F.col("is_t") == 0).select("score", F.col("_near").alias("g"))
    receiving = untreated.select(F.col("g").alias("score")).distinct().withColumn("_recv", F.lit(1))
    treated = near.filter(F.col("is_t") == 1).select("score", "is_t").join(receiving, "score", "left")
    treated = treated.withColumn("_tval", F.when(F.col("_recv") == 1, F.col("score")))
    merged = checkpoint(_nearest_treated(treated.drop("_recv"), "_tval").select("score", F.col("_near").alias("g")))
    groups = merged.groupBy("g").agg(F.min("score").alias("_min_t")).withColumn("_one", F.lit(1))
    groups = checkpoint(R.prefix_sums(groups, "_min_t", ["_one"])
                        .select("g", (F.col("_one_before") + 1).cast("int").alias("subclass")))
    member = merged.withColumn("treat", F.lit(1)).unionByName(untreated.withColumn("treat", F.lit(0))) \
        .join(groups, "g").select("score", "treat", "subclass")
    pts = ps.select("patid", F.col("treat").cast("int").alias("treat"), F.col("ps").alias("score")) \
        .join(member, ["score", "treat"])
    sizes = pts.groupBy("subclass").agg(F.sum(F.col("treat")).alias("_nt"), F.sum(1 - F.col("treat")).alias("_nu"))
    scale = n_arm[0] / n_arm[1]
    out = pts.join(sizes, "subclass")
    w = F.when(F.col("treat") == 1, F.lit(1.0)).otherwise(F.col("_nt") / F.col("_nu") * F.lit(scale))
    return out.select("patid", "treat", "subclass", w.alias("weight"))


def full_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subclasses by nearest propensity score, each holding both arms, with ATT weights."""
    return full_match(propensity_df(Cdm(spark, data_dir)).select("patid", "treat", "ps"))


def covariate_balance(spark: SparkSession, data_dir: str, limit: float = 0.2) -> DataFrame:
    """Standardised mean differences before and after matching and inverse-probability weighting."""
    ps = checkpoint(propensity_df(Cdm(spark, data_dir)))
    fm = checkpoint(full_match(ps.select("patid", "treat", "ps"))).select("patid", F.col("weight").alias("w_matched"))
    d = ps.join(fm, "patid", "left").withColumn("w_none", F.lit(1.0)).withColumnRenamed("ipw", "w_ipw")
    aggs = []
    for c in BALANCE_COVARIATES:
        x = F.col(c).cast("double")
        aggs.append(F.stddev_samp(F.when(F.col("treat") == 1, x)).alias(f"sd_{c}"))
        for adj in ("none", "matched", "ipw"):
            w = F.col(f"w_{adj}")
            for arm in (1, 0):
                sel = (F.col("treat") == arm) & w.isNotNull()
                aggs += [F.sum(F.when(sel, w * x)).alias(f"s_{c}_{adj}_{arm}"), F.sum(F.when(sel, w)).alias(f"w_{c}_{adj}_{arm}")]
    r = d.agg(*aggs).first()
    rows = []
    for c in BALANCE_COVARIATES:
        for adj in ("none", "matched", "ipw"):
            mt = r[f"s_{c}_{adj}_1"] / r[f"w_{c}_{adj}_1"]
            mc = r[f"s_{c}_{adj}_0"] / r[f"w_{c}_{adj}_0"]
            smd = (mt - mc) / r[f"sd_{c}"] if r[f"sd_{c}"] else None
            rows.append((c, adj, mt, mc, smd, int(smd is not None and abs(smd) < limit)))
    return spark.createDataFrame(rows, "covariate string, adjustment string, mean_treated double, mean_control double, "
                                       "smd double, balanced int")


def weighted_cox_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard ratio of riluzole in the matched sample (robust SE by subclass) and the IPW sample
    (robust SE by patient)."""
    ps = checkpoint(propensity_df(Cdm(spark, data_dir)))
    fm = checkpoint(full_match(ps.select("patid", "treat", "ps"))).select("patid", "subclass", "weight")
    matched = checkpoint(ps.join(fm, "patid"))
    rows = []
    for method, df, w, cl in (("matched", matched, "weight", "subclass"), ("ipw", ps, "ipw", "patid")):
        b, se = weighted_effect(df, w, cl)
        z = b / se
        rows.append((method, b, se, math.exp(b), math.exp(b - 1.959964 * se), math.exp(b + 1.959964 * se),
                     2 * D.norm_sf(abs(z))))
    return spark.createDataFrame(rows, "method string, coef double, robust_se double, hr double, lower double, "
                                       "upper double, p_value double")
