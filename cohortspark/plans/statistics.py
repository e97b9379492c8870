"""Descriptive statistics, chart data, hypothesis tests and ROC analysis over the extract.

Vital-sign jobs use every measurement row; patient-level jobs use the patient analytic table.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import describe as X
from cohortspark.operators import hypothesis as H
from cohortspark.operators.quality import present
from cohortspark.plans import als
from cohortspark.plans.patients import PATIENT_TABLE_CTE, patient_table
from cohortspark.sources.cdm import Cdm

SEXES = ("F", "M")

# --- DuckDB reference SQL -------------------------------------------------------------------

FREQUENCY_TABLE_SQL = """WITH t AS (SELECT count(DISTINCT patid) AS n FROM demographic)
SELECT 'race' AS variable, race AS value, count(DISTINCT patid) AS n, count(DISTINCT patid) / max(t.n) AS share
FROM demographic, t GROUP BY race
UNION ALL SELECT 'sex', sex, count(DISTINCT patid), count(DISTINCT patid) / max(t.n) FROM demographic, t GROUP BY sex
UNION ALL SELECT 'hispanic', hispanic, count(DISTINCT patid), count(DISTINCT patid) / max(t.n) FROM demographic, t
GROUP BY hispanic"""

CROSSTAB_SQL = """WITH c AS (SELECT sex, race, count(DISTINCT patid) AS n FROM demographic GROUP BY sex, race),
r AS (SELECT sex, count(DISTINCT patid) AS rn FROM demographic GROUP BY sex),
k AS (SELECT race, count(DISTINCT patid) AS cn FROM demographic GROUP BY race),
t AS (SELECT count(DISTINCT patid) AS tn FROM demographic)
SELECT c.sex, c.race, c.n, c.n / t.tn AS share_total, c.n / r.rn AS share_row, c.n / k.cn AS share_col
FROM c JOIN r ON c.sex IS NOT DISTINCT FROM r.sex JOIN k ON c.race IS NOT DISTINCT FROM k.race, t"""

DESCRIBE_NUMERIC_SQL = """WITH v AS (SELECT vital_source, CASE WHEN isnan(systolic) THEN NULL ELSE systolic END AS x FROM vital),
m AS (SELECT vital_source, x, count(*) AS c FROM v WHERE x IS NOT NULL GROUP BY vital_source, x),
md AS (SELECT vital_source, arg_min(x, (-c, x)) AS mode FROM m GROUP BY vital_source)
SELECT v.vital_source, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, var_samp(x) AS variance,
  stddev_samp(x) AS sd, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3, max(x) AS max, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, max(md.mode) AS mode
FROM v LEFT JOIN md ON v.vital_source IS NOT DISTINCT FROM md.vital_source GROUP BY v.vital_source"""

SKEW_KURTOSIS_SQL = """WITH u AS (
  SELECT 'systolic' AS column_name, systolic AS x FROM vital WHERE systolic IS NOT NULL AND NOT isnan(systolic)
  UNION ALL SELECT 'diastolic', diastolic FROM vital WHERE diastolic IS NOT NULL AND NOT isnan(diastolic)
  UNION ALL SELECT 'wt', wt FROM vital WHERE wt IS NOT NULL AND NOT isnan(wt)),
m AS (SELECT column_name, avg(x) AS mu FROM u GROUP BY column_name),
c AS (SELECT u.column_name, count(*) AS n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3,
             avg(power(x - mu, 4)) AS m4 FROM u JOIN m USING (column_name) GROUP BY u.column_name)
SELECT column_name, n, m3 / power(m2, 1.5) AS skewness, m4 / (m2 * m2) AS kurtosis FROM c"""

HISTOGRAM_SQL = """WITH v AS (SELECT systolic AS x FROM vital WHERE systolic IS NOT NULL AND NOT isnan(systolic)),
s AS (SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd FROM v),
b AS (SELECT CAST(floor(x / 5) * 5 AS DOUBLE) AS bin_lo, count(*) AS n FROM v GROUP BY floor(x / 5))
SELECT b.bin_lo, b.n, b.n / (s.n * 5.0) AS density,
       exp(-0.5 * power((b.bin_lo + 2.5 - s.m) / s.sd, 2)) / sqrt(2 * pi()) / s.sd AS normal
FROM b, s"""

BOX_STATS_SQL = f"""WITH {PATIENT_TABLE_CTE},
v AS (SELECT race, bmi FROM pat WHERE bmi IS NOT NULL),
q AS (SELECT race, count(*) AS n, quantile_cont(bmi, 0.25) AS q1, quantile_cont(bmi, 0.5) AS median,
             quantile_cont(bmi, 0.75) AS q3 FROM v GROUP BY race)
SELECT q.race, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN v.bmi >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS lower_whisker,
  max(CASE WHEN v.bmi <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.bmi END) AS upper_whisker,
  count(*) FILTER (WHERE v.bmi < q.q1 - 1.5 * (q.q3 - q.q1) OR v.bmi > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_out
FROM q JOIN v ON q.race IS NOT DISTINCT FROM v.race GROUP BY q.race, q.n, q.q1, q.median, q.q3"""

CORRELATION_SQL = """WITH v AS (SELECT systolic AS x, diastolic AS y FROM vital
  WHERE systolic IS NOT NULL AND diastolic IS NOT NULL AND NOT isnan(systolic) AND NOT isnan(diastolic)),
r AS (SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM v)
SELECT count(*) AS n, corr(x, y) AS pearson, corr(rx, ry) AS spearman FROM r"""

SMALL_CELL_SUPPRESSION_SQL = """WITH c AS (
  SELECT coalesce(race, 'missing') AS race, coalesce(sex, 'missing') AS sex, count(DISTINCT patid) AS n
  FROM demographic GROUP BY 1, 2),
h AS (SELECT *, CASE WHEN n BETWEEN 1 AND 10 THEN 1 ELSE 0 END AS h1 FROM c),
rh AS (SELECT race, sum(h1) AS nh FROM h GROUP BY race),
sec AS (SELECT race, sex FROM (
  SELECT h.race, h.sex, row_number() OVER (PARTITION BY h.race ORDER BY h.n, h.sex) AS rn
  FROM h JOIN rh USING (race) WHERE rh.nh = 1 AND h.h1 = 0) WHERE rn = 1),
cells AS (
  SELECT h.race, h.sex, h.n,
         CASE WHEN h.h1 = 1 OR (h.race, h.sex) IN (SELECT (race, sex) FROM sec) THEN 1 ELSE 0 END AS hidden
  FROM h),
m AS (SELECT coalesce(race, 'missing') AS race, 'all' AS sex, count(DISTINCT patid) AS n, 0 AS hidden
      FROM demographic GROUP BY 1)
SELECT race, sex, n, CASE WHEN hidden = 1 THEN NULL ELSE n END AS n_shown, CAST(hidden AS INTEGER) AS hidden FROM cells
UNION ALL SELECT race, sex, n, n, CAST(hidden AS INTEGER) FROM m"""

ROC_CTE = f"""{PATIENT_TABLE_CTE},
rv AS (SELECT sex, age, died FROM pat WHERE age IS NOT NULL AND sex IN ('F', 'M')),
cut AS (SELECT DISTINCT sex, age AS cutoff FROM rv),
roc AS (
  SELECT c.sex, c.cutoff,
    (SELECT count(*) FILTER (WHERE died = 1 AND age >= c.cutoff) FROM rv WHERE rv.sex = c.sex)
      / (SELECT count(*) FILTER (WHERE died = 1) FROM rv WHERE rv.sex = c.sex) AS sensitivity,
    (SELECT count(*) FILTER (WHERE died = 0 AND age < c.cutoff) FROM rv WHERE rv.sex = c.sex)
      / (SELECT count(*) FILTER (WHERE died = 0) FROM rv WHERE rv.sex = c.sex) AS specificity
  FROM cut c
  UNION ALL SELECT DISTINCT sex, NULL, 0.0, 1.0 FROM rv)"""

ROC_CURVE_SQL = f"WITH {ROC_CTE} SELECT sex, CAST(cutoff AS INTEGER) AS cutoff, sensitivity, specificity FROM roc"

BEST_CUTOFF_SQL = f"""WITH {PATIENT_TABLE_CTE},
rv AS (SELECT age, died FROM pat WHERE age IS NOT NULL),
r AS (SELECT c.cutoff,
    (SELECT count(*) FILTER (WHERE died = 1 AND age >= c.cutoff) FROM rv) / (SELECT count(*) FILTER (WHERE died = 1) FROM rv) AS se,
    (SELECT count(*) FILTER (WHERE died = 0 AND age < c.cutoff) FROM rv) / (SELECT count(*) FILTER (WHERE died = 0) FROM rv) AS sp
  FROM (SELECT DISTINCT age AS cutoff FROM rv) c)
SELECT 'min_gap' AS rule, CAST(arg_min(cutoff, (abs(se - sp), cutoff)) AS INTEGER) AS cutoff,
       arg_min(se, (abs(se - sp), cutoff)) AS sensitivity, arg_min(sp, (abs(se - sp), cutoff)) AS specificity FROM r
UNION ALL
SELECT 'closest_corner', CAST(arg_min(cutoff, ((1 - se) ^ 2 + (1 - sp) ^ 2, cutoff)) AS INTEGER),
       arg_min(se, ((1 - se) ^ 2 + (1 - sp) ^ 2, cutoff)), arg_min(sp, ((1 - se) ^ 2 + (1 - sp) ^ 2, cutoff)) FROM r"""


# --- helpers -------------------------------------------------------------------------------

def _vital_bp(cdm: Cdm) -> DataFrame:
    v = cdm.vital.select("systolic", "diastolic")
    return v.filter(present(v, "systolic") & present(v, "diastolic"))


def _systolic_with(cdm: Cdm, col: str) -> DataFrame:
    v = cdm.vital.select("patid", "systolic")
    v = v.filter(present(v, "systolic"))
    return v.join(cdm.demographic.select("patid", col), "patid", "left")


# --- registered jobs -----------------------------------------------------------------------

def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of patients by race, sex and ethnicity (bar and pie data)."""
    return X.frequency(Cdm(spark, data_dir).demographic, ["race", "sex", "hispanic"], distinct_on="patid")


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex by race patient counts with total, row and column shares (heatmap data)."""
    return X.crosstab(Cdm(spark, data_dir).demographic, "sex", "race", distinct_on="patid")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of systolic pressure per vital source."""
    return X.describe(Cdm(spark, data_dir).vital.select("vital_source", "systolic"), "systolic", ["vital_source"])


def skew_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness and kurtosis (normal = 3) of systolic, diastolic and weight."""
    return X.shape(Cdm(spark, data_dir).vital, ["systolic", "diastolic", "wt"])


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic pressure in 5-mmHg bins with density and the fitted normal curve."""
    return X.histogram(Cdm(spark, data_dir).vital.select("systolic"), "systolic", 5.0)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot data for patient BMI by race."""
    return X.box_stats(patient_table(Cdm(spark, data_dir)).select("race", "bmi"), "bmi", ["race"])


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of patient BMI on a 512-point grid, by sex."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("sex").isin(*SEXES)).select("sex", "bmi")
    return X.kernel_density(pat, "bmi", ["sex"]).select("sex", F.col("point").cast("int"), "x", "density")


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal Q-Q plot data for patient BMI with the quartile line."""
    return X.qq_points(patient_table(Cdm(spark, data_dir)).select("patid", "bmi"), "bmi", "patid")


def loess_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOESS curve of mean systolic pressure against age, with the least-squares line."""
    return X.loess(patient_table(Cdm(spark, data_dir)).select("age", "mean_sbp"), "age", "mean_sbp")


def correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of systolic and diastolic pressure."""
    v = _vital_bp(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    n, rho = H.spearman_rho(v, "systolic", "diastolic")
    r = v.agg(F.corr("systolic", "diastolic")).first()[0]
    return spark.createDataFrame([(n, r, rho)], "n long, pearson double, spearman double")


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of sex against hypertension, with and without Yates' correction."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("sex").isin(*SEXES))
    return H.chi_square_test(pat, "sex", "htn")


def odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of death for each race group against the first, Wald interval."""
    pat = patient_table(Cdm(spark, data_dir)).select(F.coalesce("race", F.lit("missing")).alias("race"), "died")
    return H.odds_ratios(pat, "race", "died")


def midp_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-unbiased odds ratio of riluzole use by sex in the ALS cohort, with its exact mid-p interval."""
    cohort = als.cohort_demographics(spark, data_dir).join(als.riluzole_exposure(spark, data_dir), "patid")
    return H.midp_odds_ratios(cohort, "sex", "riluzole_ind")


def fisher_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fisher exact and mid-p two-sided p-values for sex against death."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("sex").isin(*SEXES))
    return H.fisher_exact(pat, "sex", "died")


def cramers_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phi for sex × death and Cramér's V for race × death."""
    pat = patient_table(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    n1, x1, _, _ = H.association_strength(pat.filter(F.col("sex").isin(*SEXES)), "sex", "died")
    n2, x2, r, c = H.association_strength(pat.select(F.coalesce("race", F.lit("missing")).alias("race"), "died"),
                                          "race", "died")
    rows = [("phi", n1, math.sqrt(x1 / n1)), ("cramers_v", n2, math.sqrt(x2 / (n2 * (min(r, c) - 1))))]
    return spark.createDataFrame(rows, "measure string, n long, value double")


def welch_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t test of systolic pressure, women against men."""
    return H.welch_t(_systolic_with(Cdm(spark, data_dir), "sex"), "systolic", "sex", "F", "M")


def one_way_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of systolic pressure across race groups."""
    return H.one_way_anova(_systolic_with(Cdm(spark, data_dir), "race"), "systolic", "race")


def kruskal_wallis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal–Wallis test of systolic pressure across race groups."""
    return H.kruskal_wallis(_systolic_with(Cdm(spark, data_dir), "race"), "systolic", "race")


def correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation tests of systolic against diastolic pressure."""
    return H.correlation_tests(_vital_bp(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY), "systolic", "diastolic")


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall tau-b of systolic and diastolic pressure with the tie-corrected normal test."""
    return H.kendall_tau_b(_vital_bp(Cdm(spark, data_dir)), "systolic", "diastolic")


def ks_two_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov test of systolic pressure, women against men."""
    return H.ks_two_sample(_systolic_with(Cdm(spark, data_dir), "sex"), "systolic", "sex", "F", "M")


def table_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline characteristics by hypertension status with chi-square and ANOVA p-values."""
    pat = patient_table(Cdm(spark, data_dir)).persist(StorageLevel.DISK_ONLY)
    rows = []
    sizes = {r["htn"]: r["n"] for r in pat.groupBy("htn").agg(F.count(F.lit(1)).alias("n")).collect()}
    for var in ("sex", "race"):
        d = pat.select(F.coalesce(var, F.lit("missing")).alias("lv"), "htn")
        cells = H.cell_counts(d, "lv", "htn")
        s = H.chi_square_from_cells(cells)
        p = D.chi2_sf(s["statistic"], s["df"]) if s["df"] > 0 else None
        for lv, st, n in cells:
            rows.append((var, lv, int(st), n, 100.0 * n / sizes[st], None, None, p))
    for var in ("age", "mean_sbp", "bmi"):
        d = pat.filter(F.col(var).isNotNull()).select(F.col(var).cast("double").alias("y"), "htn")
        g = d.groupBy("htn").agg(F.count("y").alias("n"), F.avg("y").alias("m"), F.stddev_samp("y").alias("sd")).collect()
        a = H.one_way_anova(d, "y", "htn").filter(F.col("source") == "between").first()
        for r in g:
            rows.append((var, "", int(r["htn"]), r["n"], None, r["m"], r["sd"], a["p_value"]))
    return spark.createDataFrame(rows, "variable string, level string, stratum int, n long, pct double, mean double, "
                                       "sd double, p_value double")


def small_cell_suppression(spark: SparkSession, data_dir: str, max_hidden: int = 10) -> DataFrame:
    """Race-by-sex patient counts with cells of 1..``max_hidden`` hidden, plus the smallest other cell
    of any race row with exactly one hidden cell (so the shown margin cannot reveal it)."""
    demo = Cdm(spark, data_dir).demographic.select(F.coalesce("race", F.lit("missing")).alias("race"),
                                                   F.coalesce("sex", F.lit("missing")).alias("sex"), "patid")
    cells = demo.groupBy("race", "sex").agg(F.count_distinct("patid").alias("n"))
    cells = cells.withColumn("_h", F.when(F.col("n").between(1, max_hidden), 1).otherwise(0))
    w = Window.partitionBy("race")
    cells = cells.withColumn("_nh", F.sum("_h").over(w))
    order = Window.partitionBy("race").orderBy(F.col("_h"), "n", "sex")
    cells = cells.withColumn("_rk", F.row_number().over(order))
    second = (F.col("_nh") == 1) & (F.col("_h") == 0) & (F.col("_rk") == 1)
    hidden = F.when((F.col("_h") == 1) | second, 1).otherwise(0)
    body = cells.select("race", "sex", "n", F.when(hidden == 1, None).otherwise(F.col("n")).alias("n_shown"),
                        hidden.alias("hidden"))
    margins = demo.groupBy("race").agg(F.count_distinct("patid").alias("n")) \
        .select("race", F.lit("all").alias("sex"), "n", F.col("n").alias("n_shown"), F.lit(0).alias("hidden"))
    return body.unionByName(margins)


def _roc_rows(pat: DataFrame, by: list[str]) -> DataFrame:
    """Sensitivity and specificity of 'age ≥ cut-off' at every distinct age, from per-age counts."""
    p = H.auc_counts(pat, "died", "age", by)
    roc = p.select(*by, F.col("age").cast("int").alias("cutoff"),
                   ((F.col("pos_total") - F.col("pos_before")) / F.col("pos_total")).alias("sensitivity"),
                   (F.col("neg_before") / F.col("neg_total")).alias("specificity"))
    return roc


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity and specificity of age as a death score at every cut-off, by sex."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("age").isNotNull() & F.col("sex").isin(*SEXES))
    roc = _roc_rows(pat.select("sex", "age", "died"), ["sex"])
    none = pat.select("sex").distinct().select("sex", F.lit(None).cast("int").alias("cutoff"),
                                               F.lit(0.0).alias("sensitivity"), F.lit(1.0).alias("specificity"))
    return roc.unionByName(none)


def best_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age cut-off minimising |sensitivity − specificity|, and the one nearest the ideal corner."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("age").isNotNull()).select("age", "died")
    roc = _roc_rows(pat, [])
    gap = F.abs(F.col("sensitivity") - F.col("specificity"))
    corner = F.pow(1 - F.col("sensitivity"), 2) + F.pow(1 - F.col("specificity"), 2)
    out = roc.agg(F.min_by(F.struct("cutoff", "sensitivity", "specificity"), F.struct(gap, F.col("cutoff"))).alias("a"),
                  F.min_by(F.struct("cutoff", "sensitivity", "specificity"), F.struct(corner, F.col("cutoff"))).alias("b"))
    return out.select(F.explode(F.array(
        F.struct(F.lit("min_gap").alias("rule"), F.col("a.cutoff").alias("cutoff"),
                 F.col("a.sensitivity").alias("sensitivity"), F.col("a.specificity").alias("specificity")),
        F.struct(F.lit("closest_corner").alias("rule"), F.col("b.cutoff").alias("cutoff"),
                 F.col("b.sensitivity").alias("sensitivity"), F.col("b.specificity").alias("specificity")))).alias("r")) \
        .select("r.*")


def auc_delong(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    """AUC (ties half) with the DeLong 95% interval, from per-score counts and prefix sums."""
    p = H.auc_counts(df, label, score, by)
    v10 = (F.col("neg_before") + 0.5 * F.col("neg")) / F.col("neg_total")
    v01 = (F.col("pos_total") - F.col("pos_before") - F.col("pos") + 0.5 * F.col("pos")) / F.col("pos_total")
    g = p.groupBy(*by).agg(
        F.first("pos_total").alias("n_pos"), F.first("neg_total").alias("n_neg"),
        F.sum(F.col("pos") * v10).alias("s10"), F.sum(F.col("pos") * v10 * v10).alias("q10"),
        F.sum(F.col("neg") * v01).alias("s01"), F.sum(F.col("neg") * v01 * v01).alias("q01"))
    m, n = F.col("n_pos"), F.col("n_neg")
    auc = F.col("s10") / m
    var10 = (F.col("q10") - F.col("s10") * F.col("s10") / m) / (m - 1)
    var01 = (F.col("q01") - F.col("s01") * F.col("s01") / n) / (n - 1)
    se = F.sqrt(var10 / m + var01 / n)
    return g.select(*by, F.col("n_pos").cast("long"), F.col("n_neg").cast("long"), auc.alias("auc"),
                    F.greatest(F.lit(0.0), auc - H.Z975 * se).alias("lower"),
                    F.least(F.lit(1.0), auc + H.Z975 * se).alias("upper"))


def auc_with_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of age for death with DeLong interval, for women, men and everyone."""
    pat = patient_table(Cdm(spark, data_dir)).filter(F.col("age").isNotNull()).select("sex", "age", "died")
    grp = F.explode(F.array_compact(F.array(F.when(F.col("sex").isin(*SEXES), F.col("sex")), F.lit("all"))))
    stacked = pat.select(grp.alias("grp"), "age", "died")
    return auc_delong(stacked, "died", "age", ["grp"])
