"""ALS drug-and-mortality study: cohort, exposure, outcome and baseline covariates.

Patients diagnosed with ALS on two or more distinct dates form the cohort; the first date is
the index. Riluzole use is the exposure; death (unambiguous reports only) or the last visit on or
before the study end is the outcome. Baseline BMI, comorbidity, function and support flags are
covariates. Every job takes a release folder and returns a DataFrame; the SQL constants state the
same results for DuckDB and are used by the tests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.codes import RILUZOLE_CODES, clean_code
from cohortspark.functions.dates import fractional_years
from cohortspark.operators import cohort as C
from cohortspark.operators.temporal import asc, desc_date, nearest, pick_first
from cohortspark.session import release_path
from cohortspark.sources.cdm import Cdm
from cohortspark.sources.files import write_table

STUDY_END = "2024-12-31"

# --- DuckDB reference SQL -------------------------------------------------------------------

ALS_COHORT_CTE = """als AS (
  SELECT patid, count(DISTINCT dx_date) AS dx_cnt, min(dx_date) AS dx_date1
  FROM diagnosis
  WHERE upper(trim(dx)) IN ('335.20', 'G12.21') AND dx_date IS NOT NULL
  GROUP BY patid
  HAVING count(DISTINCT dx_date) >= 2)"""

DEATH_CTE = """dd AS (
  SELECT patid, count(DISTINCT CAST(death_date AS DATE)) AS n_dates,
         min(CAST(death_date AS DATE)) AS earliest
  FROM death WHERE death_date IS NOT NULL GROUP BY patid)"""

LAST_VISIT_CTE = """lv AS (
  SELECT patid, max(admit_date) AS censor_date FROM encounter
  WHERE admit_date <= DATE '2024-12-31' GROUP BY patid)"""

SURVIVAL_CTE = f"""{ALS_COHORT_CTE},
{DEATH_CTE},
{LAST_VISIT_CTE},
surv AS (
  SELECT a.patid, a.dx_date1,
         CAST(CASE WHEN dd.n_dates = 1 THEN 1 ELSE 0 END AS INTEGER) AS outcome_status,
         CASE WHEN dd.n_dates = 1 THEN dd.earliest ELSE lv.censor_date END AS outcome_date,
         CAST((CASE WHEN dd.n_dates = 1 THEN dd.earliest ELSE lv.censor_date END) - a.dx_date1 AS INTEGER) AS days
  FROM als a LEFT JOIN dd USING (patid) LEFT JOIN lv USING (patid))"""

RILUZOLE_CTE = """ril_rows AS (
  SELECT patid, rx_start_date FROM prescribing
  WHERE rxnorm_cui IN ('991201', '991202') OR lower(raw_rx_med_name) LIKE '%riluzole%'),
ril AS (
  SELECT a.patid,
         CAST(CASE WHEN count(r.patid) > 0 THEN 1 ELSE 0 END AS INTEGER) AS riluzole_ind,
         CAST(coalesce(max(r.rx_start_date) - min(r.rx_start_date), 0) AS INTEGER) AS riluzole_dur
  FROM als a LEFT JOIN ril_rows r USING (patid) GROUP BY a.patid)"""

ALS_INDEX_COHORT_SQL = f"WITH {ALS_COHORT_CTE} SELECT patid, dx_cnt, dx_date1 FROM als"

COHORT_DEMOGRAPHICS_SQL = f"""WITH {ALS_COHORT_CTE}
SELECT a.patid, a.dx_cnt, a.dx_date1, d.sex, d.race, d.hispanic AS ethnicity,
       CAST(year(a.dx_date1) - year(d.birth_date) AS INTEGER) AS age_at_dx,
       (a.dx_date1 - d.birth_date) / 365.25 AS age_frac
FROM als a JOIN demographic d USING (patid)"""

RILUZOLE_EXPOSURE_SQL = f"WITH {ALS_COHORT_CTE}, {RILUZOLE_CTE} SELECT patid, riluzole_ind, riluzole_dur FROM ril"

DEATH_DATE_RESOLUTION_SQL = f"""WITH {DEATH_CTE}
SELECT patid, n_dates, CAST(CASE WHEN n_dates > 1 THEN 1 ELSE 0 END AS INTEGER) AS conflict,
       CASE WHEN n_dates = 1 THEN earliest END AS death_date_drop, earliest AS death_date_earliest
FROM dd"""

SURVIVAL_OUTCOME_SQL = f"WITH {SURVIVAL_CTE} SELECT patid, dx_date1, outcome_status, outcome_date, days FROM surv"

HORIZON_MORTALITY_SQL = f"""WITH {SURVIVAL_CTE}
SELECT patid,
       CAST(CASE WHEN outcome_status = 1 AND days <= 365 THEN 1 ELSE 0 END AS INTEGER) AS mort_1yr,
       CAST(CASE WHEN outcome_status = 1 AND days <= 1095 THEN 1 ELSE 0 END AS INTEGER) AS mort_3yr
FROM surv"""

ALS_PATIENT_EXTRACT_SQL = f"""WITH {ALS_COHORT_CTE}, {DEATH_CTE}, {LAST_VISIT_CTE}
SELECT a.patid, a.dx_date1, d.sex, d.race, d.hispanic,
       (a.dx_date1 - d.birth_date) / 365.25 AS age_at_dx,
       CASE WHEN dd.n_dates = 1 THEN dd.earliest END AS death_date,
       lv.censor_date AS last_visit,
       CAST(CASE WHEN dd.n_dates = 1 THEN 1 ELSE 0 END AS INTEGER) AS status,
       CASE WHEN dd.n_dates = 1 THEN dd.earliest ELSE lv.censor_date END AS end_date,
       CAST((CASE WHEN dd.n_dates = 1 THEN dd.earliest ELSE lv.censor_date END) - a.dx_date1 AS INTEGER) AS days
FROM als a JOIN demographic d USING (patid) LEFT JOIN dd USING (patid) LEFT JOIN lv USING (patid)"""

ALS_PRESCRIPTION_TIMELINE_SQL = f"""WITH {ALS_COHORT_CTE}
SELECT DISTINCT p.patid, p.rxnorm_cui, lower(trim(p.raw_rx_med_name)) AS med_name,
       coalesce(p.rx_start_date, p.rx_order_date) AS rx_date,
       CAST(coalesce(p.rx_start_date, p.rx_order_date) - a.dx_date1 AS INTEGER) AS days_from_index
FROM prescribing p JOIN als a USING (patid)
WHERE (p.rxnorm_cui IN ('991201', '991202') OR lower(p.raw_rx_med_name) LIKE '%riluzole%')
  AND coalesce(p.rx_start_date, p.rx_order_date) IS NOT NULL"""

BASELINE_BMI_SQL = f"""WITH {ALS_COHORT_CTE},
v AS (SELECT v.* FROM vital v JOIN als USING (patid)),
ht AS (SELECT patid, quantile_cont(ht, 0.5) AS ht FROM v WHERE ht IS NOT NULL GROUP BY patid),
wt AS (SELECT patid, wt FROM (
   SELECT v.patid, v.wt, row_number() OVER (PARTITION BY v.patid
     ORDER BY abs(v.measure_date - a.dx_date1), v.measure_date, v.wt) AS rn
   FROM v JOIN als a USING (patid) WHERE v.wt IS NOT NULL) WHERE rn = 1),
rb AS (SELECT patid, original_bmi FROM (
   SELECT v.patid, v.original_bmi, row_number() OVER (PARTITION BY v.patid
     ORDER BY abs(v.measure_date - a.dx_date1), v.measure_date, v.original_bmi) AS rn
   FROM v JOIN als a USING (patid) WHERE v.original_bmi IS NOT NULL) WHERE rn = 1)
SELECT a.patid, ht.ht, wt.wt,
       coalesce(rb.original_bmi, CASE WHEN ht.ht IS NULL OR ht.ht = 0 OR wt.wt IS NULL THEN NULL
                                      ELSE 703.0 * wt.wt / (ht.ht * ht.ht) END) AS bmi
FROM als a LEFT JOIN ht USING (patid) LEFT JOIN wt USING (patid) LEFT JOIN rb USING (patid)"""

COMORBIDITY_INDEX_SQL = f"""WITH {ALS_COHORT_CTE},
m AS (SELECT d.patid, c.code_grp, max(c.score) AS score
      FROM diagnosis d JOIN als a USING (patid)
      JOIN cci_ref c ON upper(trim(d.dx)) = c.code AND d.dx_type = c.code_type
      WHERE coalesce(d.dx_date, d.admit_date) <= a.dx_date1
      GROUP BY d.patid, c.code_grp)
SELECT a.patid, CAST(coalesce(sum(m.score), 0) AS BIGINT) AS cci_score, CAST(count(m.code_grp) AS BIGINT) AS n_groups
FROM als a LEFT JOIN m USING (patid) GROUP BY a.patid"""

BASELINE_FUNCTION_SQL = f"""WITH {ALS_COHORT_CTE},
o AS (SELECT o.patid, o.raw_obsclin_name AS nm, o.obsclin_result_text AS txt,
             row_number() OVER (PARTITION BY o.patid, o.raw_obsclin_name
                                ORDER BY o.obsclin_date DESC, o.obsclin_result_text ASC NULLS LAST) AS rn
      FROM obs_clin o JOIN als a USING (patid)
      WHERE o.raw_obsclin_name IN ('LUE Grip Strength', 'RUE Grip Strength', 'Characteristics of Speech')
        AND o.obsclin_date BETWEEN a.dx_date1 - INTERVAL 60 DAY AND a.dx_date1),
c AS (SELECT patid, nm, nullif(trim(replace(txt, '###', '')), '') AS val FROM o WHERE rn = 1)
SELECT a.patid,
  coalesce(max(CASE WHEN nm = 'LUE Grip Strength' THEN val END), 'Fair') AS lgs,
  coalesce(max(CASE WHEN nm = 'RUE Grip Strength' THEN val END), 'Fair') AS rgs,
  coalesce(max(CASE WHEN nm = 'Characteristics of Speech' THEN val END), 'Normal') AS speech
FROM als a LEFT JOIN c USING (patid) GROUP BY a.patid"""

BASELINE_SUPPORT_FLAGS_SQL = f"""WITH {ALS_COHORT_CTE},
ev AS (
  SELECT patid, upper(trim(px)) AS code, 'px' AS src, coalesce(px_date, admit_date) AS d FROM procedures
  UNION ALL
  SELECT patid, upper(trim(dx)), 'dx', coalesce(dx_date, admit_date) FROM diagnosis),
hit AS (
  SELECT e.patid,
    max(CASE WHEN e.src = 'px' AND e.code IN ('73710', '88510') THEN 1 ELSE 0 END) AS nutr,
    max(CASE WHEN (e.src = 'px' AND e.code IN ('92210', '93690')) OR (e.src = 'dx' AND e.code = 'J96.10')
             THEN 1 ELSE 0 END) AS resp
  FROM ev e JOIN als a USING (patid) WHERE e.d <= a.dx_date1 + INTERVAL 60 DAY GROUP BY e.patid)
SELECT a.patid, CAST(coalesce(hit.nutr, 0) AS INTEGER) AS nutr_supp, CAST(coalesce(hit.resp, 0) AS INTEGER) AS resp_supp
FROM als a LEFT JOIN hit USING (patid)"""

# Baseline observation names and the defaults used when an observation is missing.
FUNCTION_OBSERVATIONS = {"LUE Grip Strength": ("lgs", "Fair"), "RUE Grip Strength": ("rgs", "Fair"),
                         "Characteristics of Speech": ("speech", "Normal")}
# Support endpoints: procedure and diagnosis codes per flag.
SUPPORT_PX = {"nutr_supp": ("73710", "88510"), "resp_supp": ("92210", "93690")}
SUPPORT_DX = {"resp_supp": ("J96.10",)}


# Comorbidity groups of the Charlson score.
CHARLSON_GROUPS = ("mi", "chf", "pvd", "cevd", "dementia", "cpd", "rheumd", "pud", "mld", "diab", "diabwc", "hp", "rend",
                   "canc", "msld", "metacanc", "aids")


# --- operators specific to the study ---------------------------------------------------------

def baseline_bmi_block(cohort: DataFrame, vital: DataFrame, index_col: str = "dx_date1") -> DataFrame:
    """Recorded BMI nearest the index, else 703·wt/ht² from the median height and nearest weight."""
    v = C.restrict_to(vital.select("patid", "measure_date", "ht", "wt", "original_bmi"), cohort)
    ht = v.filter(F.col("ht").isNotNull()).groupBy("patid").agg(F.median("ht").alias("ht"))
    wt = nearest(cohort, v.filter(F.col("wt").isNotNull()), "patid", index_col, "measure_date", ["wt"],
                 extra_order=[F.col("wt")]).select("patid", "wt")
    rb = nearest(cohort, v.filter(F.col("original_bmi").isNotNull()), "patid", index_col, "measure_date",
                 ["original_bmi"], extra_order=[F.col("original_bmi")]).select("patid", "original_bmi")
    j = cohort.select("patid").join(ht, "patid", "left").join(wt, "patid", "left").join(rb, "patid", "left")
    computed = F.when(F.col("ht").isNull() | (F.col("ht") == 0) | F.col("wt").isNull(), F.lit(None)) \
        .otherwise(F.lit(703.0) * F.col("wt") / (F.col("ht") * F.col("ht")))
    return j.select("patid", "ht", "wt", F.coalesce(F.col("original_bmi"), computed).alias("bmi"))


def comorbidity_groups(cohort: DataFrame, diagnosis: DataFrame, cci_ref: DataFrame,
                       index_col: str = "dx_date1") -> DataFrame:
    """(patid, code_grp, score) for each comorbidity group coded on or before the index, with its largest weight."""
    dx = C.restrict_to(diagnosis.select("patid", "dx", "dx_type", "dx_date", "admit_date"), cohort)
    dx = dx.join(cohort.select("patid", index_col), "patid") \
        .filter(F.coalesce("dx_date", "admit_date") <= F.col(index_col)) \
        .select("patid", clean_code("dx").alias("code"), F.col("dx_type").alias("code_type"))
    ref = cci_ref.select("code", "code_type", "code_grp", "score")
    return dx.join(ref, ["code", "code_type"]).groupBy("patid", "code_grp").agg(F.max("score").alias("score"))


def comorbidity_block(cohort: DataFrame, diagnosis: DataFrame, cci_ref: DataFrame,
                      index_col: str = "dx_date1") -> DataFrame:
    """Charlson score: each group scores its (largest) weight once if coded on or before the index."""
    grp = comorbidity_groups(cohort, diagnosis, cci_ref, index_col)
    per = grp.groupBy("patid").agg(F.sum("score").cast("long").alias("cci_score"),
                                   F.count("code_grp").cast("long").alias("n_groups"))
    return cohort.select("patid").join(per, "patid", "left").select(
        "patid", F.coalesce("cci_score", F.lit(0)).cast("long").alias("cci_score"),
        F.coalesce("n_groups", F.lit(0)).cast("long").alias("n_groups"))


def function_block(cohort: DataFrame, obs_clin: DataFrame, index_col: str = "dx_date1",
                   window_days: int = 60) -> DataFrame:
    """Latest cleaned observation per name in [index − window, index], with defaults when missing."""
    names = list(FUNCTION_OBSERVATIONS)
    o = obs_clin.filter(F.col("raw_obsclin_name").isin(names)) \
        .select("patid", F.col("raw_obsclin_name").alias("nm"), "obsclin_date", "obsclin_result_text")
    o = o.join(cohort.select("patid", index_col), "patid") \
        .filter(F.col("obsclin_date").between(F.date_sub(F.col(index_col), window_days), F.col(index_col)))
    best = pick_first(o, ["patid", "nm"], [desc_date("obsclin_date"), asc("obsclin_result_text")],
                      ["obsclin_result_text"])
    cleaned = F.nullif(F.trim(F.replace(F.col("obsclin_result_text"), F.lit("###"), F.lit(""))), F.lit(""))
    wide = best.groupBy("patid").agg(*[F.max(F.when(F.col("nm") == n, cleaned)).alias(col)
                                       for n, (col, _) in FUNCTION_OBSERVATIONS.items()])
    out = cohort.select("patid").join(wide, "patid", "left")
    return out.select("patid", *[F.coalesce(F.col(col), F.lit(dflt)).alias(col)
                                 for col, dflt in FUNCTION_OBSERVATIONS.values()])


def support_block(cohort: DataFrame, procedures: DataFrame, diagnosis: DataFrame,
                  index_col: str = "dx_date1", hi_days: int = 60) -> DataFrame:
    """Nutrition- and respiratory-support flags coded up to ``hi_days`` after the index."""
    px = C.restrict_to(procedures.select("patid", "px", F.coalesce("px_date", "admit_date").alias("d")), cohort)
    dx = C.restrict_to(diagnosis.select("patid", "dx", F.coalesce("dx_date", "admit_date").alias("d")), cohort)
    return C.flags_from_codes(cohort, [(px, "px", "d", SUPPORT_PX), (dx, "dx", "d", SUPPORT_DX)],
                              index_col, hi_days=hi_days)


# --- registered jobs -------------------------------------------------------------------------

def _cohort(cdm: Cdm) -> DataFrame:
    return C.als_cohort(cdm.diagnosis)


def als_index_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with ALS on two or more distinct dates, with the count of dates and the index date."""
    return _cohort(Cdm(spark, data_dir))


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per Charlson comorbidity group: coded on or before the ALS index date."""
    cdm = Cdm(spark, data_dir)
    cohort = _cohort(cdm)
    seen = comorbidity_groups(cohort, cdm.diagnosis, cdm.cci_ref).groupBy("patid") \
        .agg(*[F.max((F.col("code_grp") == g).cast("int")).alias(g) for g in CHARLSON_GROUPS])
    return cohort.select("patid").join(seen, "patid", "left").na.fill(0, list(CHARLSON_GROUPS))


def comorbidity_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flags of ``comorbidity_flags`` under the column names of the comorbidity table (cci_ and the group)."""
    names = {g: "cci_" + ("rheum" if g == "rheumd" else g) for g in CHARLSON_GROUPS}
    return comorbidity_flags(spark, data_dir).withColumnsRenamed(names)


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ALS cohort with sex, race, ethnicity, age in crossed years and fractional age at index."""
    cdm = Cdm(spark, data_dir)
    df = C.attach_demographics(_cohort(cdm), cdm.demographic)
    return df.select("patid", "dx_cnt", "dx_date1", "sex", "race", "ethnicity", "age_at_dx", "age_frac")


def riluzole_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riluzole ever-use and days from first to last prescription start, per cohort patient."""
    cdm = Cdm(spark, data_dir)
    return C.drug_exposure(_cohort(cdm), cdm.prescribing, RILUZOLE_CODES, "riluzole")


def death_date_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """One death date per patient from repeated or conflicting reports, with a conflict flag."""
    return C.resolve_death_dates(Cdm(spark, data_dir).death)


def survival_outcome_df(cdm: Cdm) -> DataFrame:
    out = C.time_to_event(_cohort(cdm), cdm.death, cdm.encounter, STUDY_END)
    return out.select("patid", "dx_date1", F.col("outcome_status").cast("int").alias("outcome_status"),
                      "outcome_date", F.col("days").cast("int").alias("days"))


def survival_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death status, outcome date and follow-up days, censored at the last visit before study end."""
    return survival_outcome_df(Cdm(spark, data_dir))


def horizon_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death within one and three years of the index date."""
    s = survival_outcome_df(Cdm(spark, data_dir))
    return C.horizon_outcome(s, {"mort_1yr": 365, "mort_3yr": 1095}).select("patid", "mort_1yr", "mort_3yr")


def als_patient_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient table of the extract (demographics, fractional age, death or censoring), written as a
    table that a rerun replaces, and read back."""
    cdm = Cdm(spark, data_dir)
    cohort = _cohort(cdm).join(cdm.demographic.select("patid", "birth_date", "sex", "race", "hispanic"), "patid")
    dd = C.resolve_death_dates(cdm.death).select("patid", F.col("death_date_drop").alias("death_date"))
    lv = C.last_visit_on_or_before(cdm.encounter.select("patid", "admit_date"), STUDY_END) \
        .withColumnRenamed("censor_date", "last_visit")
    j = cohort.join(dd, "patid", "left").join(lv, "patid", "left")
    status = F.when(F.col("death_date").isNotNull(), 1).otherwise(0)
    end = F.coalesce(F.col("death_date"), F.col("last_visit"))
    df = j.select("patid", "dx_date1", "sex", "race", "hispanic",
                  fractional_years("birth_date", "dx_date1").alias("age_at_dx"),
                  "death_date", "last_visit", status.cast("int").alias("status"), end.alias("end_date"),
                  F.datediff(end, F.col("dx_date1")).cast("int").alias("days"))
    return write_table(df, release_path(spark, data_dir, "tables", "als_patient_extract"))


def als_prescription_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct riluzole prescriptions of cohort patients with days from the index date."""
    cdm = Cdm(spark, data_dir)
    cohort = _cohort(cdm)
    rx = C.drug_rows(cdm.prescribing, RILUZOLE_CODES, "riluzole") \
        .select("patid", "rxnorm_cui", F.lower(F.trim("raw_rx_med_name")).alias("med_name"),
                F.coalesce("rx_start_date", "rx_order_date").alias("rx_date")) \
        .filter(F.col("rx_date").isNotNull())
    j = rx.join(cohort.select("patid", "dx_date1"), "patid")
    return j.select("patid", "rxnorm_cui", "med_name", "rx_date",
                    F.datediff("rx_date", "dx_date1").cast("int").alias("days_from_index")).distinct()


def baseline_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline BMI at the index: recorded BMI nearest the index, else computed from height and weight."""
    cdm = Cdm(spark, data_dir)
    return baseline_bmi_block(_cohort(cdm), cdm.vital)


def comorbidity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charlson comorbidity score and number of groups coded on or before the index."""
    cdm = Cdm(spark, data_dir)
    return comorbidity_block(_cohort(cdm), cdm.diagnosis, cdm.cci_ref)


def baseline_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grip strength and speech observations nearest before the index, cleaned, with defaults."""
    cdm = Cdm(spark, data_dir)
    return function_block(_cohort(cdm), cdm.obs_clin)


def baseline_support_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nutrition- and respiratory-support flags up to 60 days after the index."""
    cdm = Cdm(spark, data_dir)
    return support_block(_cohort(cdm), cdm.procedures, cdm.diagnosis)


def als_riluzole_mortality_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study as one analytic table: one row per cohort patient with demographics, exposure,
    outcome, horizon mortality, baseline BMI, comorbidity, function and support covariates."""
    cdm = Cdm(spark, data_dir)
    cohort = _cohort(cdm).persist(StorageLevel.DISK_ONLY)
    demo = C.attach_demographics(cohort, cdm.demographic, how="left") \
        .select("patid", "dx_cnt", "dx_date1", "sex", "race", "ethnicity", F.col("age_at_dx").alias("age_at_dx_date1"))
    expo = C.drug_exposure(cohort, cdm.prescribing)
    outc = C.horizon_outcome(C.time_to_event(cohort, cdm.death, cdm.encounter, STUDY_END),
                             {"mort_1yr": 365, "mort_3yr": 1095}) \
        .select("patid", F.col("outcome_status").cast("int").alias("outcome_status"), "outcome_date",
                F.col("days").cast("int").alias("days_to_outcome"), "mort_1yr", "mort_3yr")
    blocks = [expo, outc, baseline_bmi_block(cohort, cdm.vital),
              comorbidity_block(cohort, cdm.diagnosis, cdm.cci_ref),
              function_block(cohort, cdm.obs_clin), support_block(cohort, cdm.procedures, cdm.diagnosis)]
    out = demo
    for b in blocks:
        out = out.join(b, "patid", "left")
    return out
