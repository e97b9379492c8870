"""The model-ready patient table and the data-quality, cleaning and reshaping jobs around it.

``patient_analytic_table`` has one row per patient: demographics, hypertension and type 2 diabetes
flags, visit count, mean systolic pressure, median BMI, death and follow-up. Each block is a
per-patient hash aggregate, so all blocks arrive hash-partitioned on ``patid`` and are joined to
the person table without re-shuffling them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.codes import HYPERTENSION, TYPE2_DIABETES
from cohortspark.functions.dates import valid_hhmm
from cohortspark.operators import quality as Q
from cohortspark.operators.scan import fill_forward_backward, interpolate_in_time, sequence_positions
from cohortspark.session import checkpoint, release_path
from cohortspark.sources.cdm import Cdm
from cohortspark.sources.files import read_delimited, write_delimited, write_table

AGE_REFERENCE_YEAR = 2020
VITAL_MEASURES = ("ht", "wt", "original_bmi", "systolic", "diastolic")
# Split rule shared by the model jobs: a multiplicative hash of the id, 70% train.
SPLIT_MULTIPLIER, SPLIT_INCREMENT, SPLIT_MODULUS, TRAIN_SHARE = 40503, 12345, 65536, 0.7
SAMPLE_INCREMENT, SAMPLE_SIZE = 777, 100

ANALYTIC_SCHEMA = T.StructType([
    T.StructField("patid", T.LongType()), T.StructField("sex", T.StringType()), T.StructField("race", T.StringType()),
    T.StructField("hispanic", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("htn", T.IntegerType()), T.StructField("t2dm", T.IntegerType()),
    T.StructField("n_visits", T.LongType()), T.StructField("mean_sbp", T.DoubleType()),
    T.StructField("bmi", T.DoubleType()), T.StructField("died", T.IntegerType()),
    T.StructField("follow_days", T.IntegerType())])

# --- DuckDB reference SQL -------------------------------------------------------------------

PATIENT_TABLE_CTE = """pdx AS (
  SELECT patid,
    max(CASE WHEN c LIKE 'I10%' OR c LIKE 'I11%' OR c LIKE 'I12%' OR c LIKE 'I13%' OR c LIKE 'I14%' OR c LIKE 'I15%'
              OR c LIKE 'I16%' OR c LIKE '401%' OR c LIKE '402%' OR c LIKE '403%' OR c LIKE '404%' OR c LIKE '405%'
             THEN 1 ELSE 0 END) AS htn,
    max(CASE WHEN c LIKE 'E11%' OR c LIKE '250%' THEN 1 ELSE 0 END) AS t2dm
  FROM (SELECT patid, upper(trim(dx)) AS c FROM diagnosis) GROUP BY patid),
penc AS (
  SELECT patid, count(DISTINCT encounterid) AS n_visits, max(admit_date) - min(admit_date) AS follow_days
  FROM encounter GROUP BY patid),
pvit AS (
  SELECT patid, avg(CASE WHEN systolic BETWEEN 60 AND 260 THEN systolic END) AS mean_sbp,
         quantile_cont(CASE WHEN original_bmi BETWEEN 10 AND 100 THEN original_bmi END, 0.5) AS bmi
  FROM vital GROUP BY patid),
pdth AS (SELECT DISTINCT patid FROM death WHERE death_date IS NOT NULL),
pat AS (
  SELECT d.patid, d.sex, d.race, d.hispanic,
    CAST(CASE WHEN d.birth_date IS NULL OR d.birth_date > DATE '2020-01-01' THEN NULL
              ELSE 2020 - year(d.birth_date) END AS INTEGER) AS age,
    CAST(coalesce(pdx.htn, 0) AS INTEGER) AS htn, CAST(coalesce(pdx.t2dm, 0) AS INTEGER) AS t2dm,
    coalesce(penc.n_visits, 0) AS n_visits, pvit.mean_sbp, pvit.bmi,
    CAST(CASE WHEN pdth.patid IS NULL THEN 0 ELSE 1 END AS INTEGER) AS died,
    CAST(penc.follow_days AS INTEGER) AS follow_days
  FROM demographic d LEFT JOIN pdx USING (patid) LEFT JOIN penc USING (patid) LEFT JOIN pvit USING (patid)
  LEFT JOIN pdth USING (patid))"""

PATIENT_ANALYTIC_TABLE_SQL = f"WITH {PATIENT_TABLE_CTE} SELECT * FROM pat"

GRAIN_CHECK_SQL = """WITH
l AS (SELECT 'lab_result' AS table_name, CAST(lab_result_cm_id AS VARCHAR) AS key_value, count(*) AS n_rows,
             count(DISTINCT l) AS n_versions FROM lab_result l GROUP BY lab_result_cm_id HAVING count(*) > 1),
d AS (SELECT 'death', CAST(patid AS VARCHAR), count(*), count(DISTINCT t) FROM death t GROUP BY patid HAVING count(*) > 1),
x AS (SELECT 'diagnosis', concat_ws('|', coalesce(CAST(patid AS VARCHAR), ''), coalesce(CAST(encounterid AS VARCHAR), ''),
               coalesce(dx, ''), coalesce(CAST(dx_date AS VARCHAR), '')), count(*), count(DISTINCT t)
      FROM diagnosis t GROUP BY patid, encounterid, dx, dx_date HAVING count(*) > 1),
e AS (SELECT 'encounter', CAST(encounterid AS VARCHAR), count(*), count(DISTINCT t) FROM encounter t
      GROUP BY encounterid HAVING count(*) > 1),
u AS (SELECT * FROM l UNION ALL SELECT * FROM d UNION ALL SELECT * FROM x UNION ALL SELECT * FROM e)
SELECT table_name, key_value, n_rows, n_versions, CAST(CASE WHEN n_versions > 1 THEN 1 ELSE 0 END AS INTEGER) AS conflict
FROM u"""

IMPLAUSIBLE_VALUE_AUDIT_SQL = """
SELECT 'birth_future' AS rule, 'demographic' AS table_name, count(birth_date) AS n_checked,
       count(*) FILTER (WHERE birth_date > DATE '2025-12-31') AS n_flagged FROM demographic
UNION ALL SELECT 'discharge_before_admit', 'encounter', count(discharge_date),
       count(*) FILTER (WHERE discharge_date < admit_date) FROM encounter
UNION ALL SELECT 'time_invalid', 'encounter', count(admit_time),
       count(*) FILTER (WHERE admit_time IS NOT NULL AND NOT regexp_full_match(admit_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))
       FROM encounter
UNION ALL SELECT 'ht_zero', 'vital', count(*) FILTER (WHERE ht IS NOT NULL AND NOT isnan(ht)),
       count(*) FILTER (WHERE ht = 0) FROM vital
UNION ALL SELECT 'ht_out_of_range', 'vital', count(*) FILTER (WHERE ht IS NOT NULL AND NOT isnan(ht)),
       count(*) FILTER (WHERE NOT isnan(ht) AND ht > 0 AND (ht < 36 OR ht > 96)) FROM vital
UNION ALL SELECT 'wt_out_of_range', 'vital', count(*) FILTER (WHERE wt IS NOT NULL AND NOT isnan(wt)),
       count(*) FILTER (WHERE NOT isnan(wt) AND (wt < 50 OR wt > 800)) FROM vital
UNION ALL SELECT 'sbp_out_of_range', 'vital', count(*) FILTER (WHERE systolic IS NOT NULL AND NOT isnan(systolic)),
       count(*) FILTER (WHERE NOT isnan(systolic) AND (systolic < 60 OR systolic > 260)) FROM vital"""

TUKEY_OUTLIERS_SQL = """WITH v AS (SELECT * FROM vital WHERE systolic IS NOT NULL AND NOT isnan(systolic)),
q AS (SELECT vital_source, quantile_cont(systolic, 0.25) AS q1, quantile_cont(systolic, 0.75) AS q3 FROM v GROUP BY vital_source)
SELECT v.vitalid, v.vital_source, v.systolic, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence
FROM v JOIN q ON v.vital_source IS NOT DISTINCT FROM q.vital_source
WHERE v.systolic < q.q1 - 1.5 * (q.q3 - q.q1) OR v.systolic > q.q3 + 1.5 * (q.q3 - q.q1)"""

ZSCORE_OUTLIERS_SQL = """WITH v AS (SELECT vitalid, wt FROM vital WHERE wt IS NOT NULL AND NOT isnan(wt)),
s AS (SELECT avg(wt) AS m, stddev_samp(wt) AS sd FROM v)
SELECT v.vitalid, v.wt, (v.wt - s.m) / s.sd AS z FROM v, s WHERE abs((v.wt - s.m) / s.sd) > 3"""

MISSING_SUMMARY_SQL = """WITH n AS (SELECT count(*) AS t FROM vital), m AS (
  SELECT 'vitalid' AS column_name, count(*) FILTER (WHERE vitalid IS NULL) AS n_missing FROM vital
  UNION ALL SELECT 'patid', count(*) FILTER (WHERE patid IS NULL) FROM vital
  UNION ALL SELECT 'encounterid', count(*) FILTER (WHERE encounterid IS NULL) FROM vital
  UNION ALL SELECT 'measure_date', count(*) FILTER (WHERE measure_date IS NULL) FROM vital
  UNION ALL SELECT 'measure_time', count(*) FILTER (WHERE measure_time IS NULL) FROM vital
  UNION ALL SELECT 'vital_source', count(*) FILTER (WHERE vital_source IS NULL) FROM vital
  UNION ALL SELECT 'ht', count(*) FILTER (WHERE ht IS NULL OR isnan(ht)) FROM vital
  UNION ALL SELECT 'wt', count(*) FILTER (WHERE wt IS NULL OR isnan(wt)) FROM vital
  UNION ALL SELECT 'original_bmi', count(*) FILTER (WHERE original_bmi IS NULL OR isnan(original_bmi)) FROM vital
  UNION ALL SELECT 'systolic', count(*) FILTER (WHERE systolic IS NULL OR isnan(systolic)) FROM vital
  UNION ALL SELECT 'diastolic', count(*) FILTER (WHERE diastolic IS NULL OR isnan(diastolic)) FROM vital
  UNION ALL SELECT 'smoking', count(*) FILTER (WHERE smoking IS NULL) FROM vital)
SELECT m.column_name, n.t AS n_total, m.n_missing, m.n_missing / n.t AS share FROM m, n"""

MISSING_PATTERNS_SQL = """WITH p AS (SELECT
  (CASE WHEN ht IS NULL OR isnan(ht) THEN 'M' ELSE 'o' END) || (CASE WHEN wt IS NULL OR isnan(wt) THEN 'M' ELSE 'o' END) ||
  (CASE WHEN original_bmi IS NULL OR isnan(original_bmi) THEN 'M' ELSE 'o' END) ||
  (CASE WHEN systolic IS NULL OR isnan(systolic) THEN 'M' ELSE 'o' END) ||
  (CASE WHEN diastolic IS NULL OR isnan(diastolic) THEN 'M' ELSE 'o' END) AS pattern FROM vital)
SELECT pattern, count(*) AS n, CAST(length(pattern) - length(replace(pattern, 'M', '')) AS INTEGER) AS n_missing_cols
FROM p GROUP BY pattern"""

MEDIAN_IMPUTATION_SQL = f"""WITH {PATIENT_TABLE_CTE},
sm AS (SELECT sex, quantile_cont(bmi, 0.5) AS m FROM pat GROUP BY sex),
om AS (SELECT quantile_cont(bmi, 0.5) AS m FROM pat)
SELECT p.patid, coalesce(p.bmi, sm.m, om.m) AS bmi_imputed,
       CAST(CASE WHEN p.bmi IS NULL AND coalesce(sm.m, om.m) IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS imputed
FROM pat p LEFT JOIN sm ON p.sex IS NOT DISTINCT FROM sm.sex, om"""

CARRY_FORWARD_WEIGHT_SQL = """WITH v AS (
  SELECT vitalid, patid, wt,
    last_value(wt IGNORE NULLS) OVER (PARTITION BY patid ORDER BY measure_date, vitalid
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fwd,
    first_value(wt IGNORE NULLS) OVER (PARTITION BY patid ORDER BY measure_date, vitalid
                                       ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back
  FROM vital)
SELECT vitalid, patid, coalesce(wt, fwd, back) AS wt_filled,
  CASE WHEN wt IS NOT NULL THEN 'observed' WHEN fwd IS NOT NULL THEN 'forward' WHEN back IS NOT NULL THEN 'backward'
       ELSE 'none' END AS source
FROM v"""

AGE_BAND_RECODE_SQL = f"""WITH {PATIENT_TABLE_CTE}
SELECT patid,
  CASE WHEN age < 18 THEN '<18' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' WHEN age >= 65 THEN '65+' END AS agegrp,
  CASE WHEN race = '05' THEN 'white' WHEN race = '03' THEN 'black' WHEN race = '02' THEN 'asian'
       WHEN race IS NULL OR race IN ('NI', 'UN') THEN 'unknown' ELSE 'other' END AS race_grp,
  CAST(CASE WHEN sex = 'M' THEN 1 WHEN sex = 'F' THEN 0 END AS INTEGER) AS male
FROM pat"""

SCALE_COLUMNS_SQL = f"""WITH {PATIENT_TABLE_CTE},
s AS (SELECT avg(mean_sbp) AS ms, stddev_samp(mean_sbp) AS ss, min(mean_sbp) AS mins, max(mean_sbp) AS maxs,
             avg(bmi) AS mb, stddev_samp(bmi) AS sb, min(bmi) AS minb, max(bmi) AS maxb FROM pat)
SELECT p.patid, (p.mean_sbp - s.ms) / s.ss AS z_sbp, (p.bmi - s.mb) / s.sb AS z_bmi,
       (p.mean_sbp - s.mins) / (s.maxs - s.mins) AS mm_sbp, (p.bmi - s.minb) / (s.maxb - s.minb) AS mm_bmi,
       ln(p.bmi) AS log_bmi
FROM pat p, s"""

TOP_LAB_CODES_SQL = """WITH c AS (
  SELECT lab_loinc, count(DISTINCT lab_result_cm_id) AS n_results, count(DISTINCT patid) AS n_patients
  FROM lab_result WHERE lab_loinc IS NOT NULL GROUP BY lab_loinc)
SELECT CAST(rank AS INTEGER) AS rank, lab_loinc, n_results, n_patients FROM (
  SELECT *, row_number() OVER (ORDER BY n_results DESC, lab_loinc) AS rank FROM c) WHERE rank <= 20"""

PATIENT_SAMPLE_SQL = """SELECT patid, birth_date, sex, race, hispanic FROM demographic
ORDER BY ((patid % 4294967296) * 40503 + 777) % 65536, patid LIMIT 100"""

LATEST_VITALS_WIDE_SQL = """SELECT patid,
  arg_max(ht, (measure_date, vitalid)) FILTER (WHERE ht IS NOT NULL AND NOT isnan(ht)) AS ht,
  arg_max(wt, (measure_date, vitalid)) FILTER (WHERE wt IS NOT NULL AND NOT isnan(wt)) AS wt,
  arg_max(original_bmi, (measure_date, vitalid)) FILTER (WHERE original_bmi IS NOT NULL AND NOT isnan(original_bmi)) AS original_bmi,
  arg_max(systolic, (measure_date, vitalid)) FILTER (WHERE systolic IS NOT NULL AND NOT isnan(systolic)) AS systolic,
  arg_max(diastolic, (measure_date, vitalid)) FILTER (WHERE diastolic IS NOT NULL AND NOT isnan(diastolic)) AS diastolic
FROM vital GROUP BY patid"""

VITALS_LONG_SQL = """SELECT vitalid, measure, patid, measure_date, value FROM (
  SELECT vitalid, 'ht' AS measure, patid, measure_date, ht AS value FROM vital
  UNION ALL SELECT vitalid, 'wt', patid, measure_date, wt FROM vital
  UNION ALL SELECT vitalid, 'original_bmi', patid, measure_date, original_bmi FROM vital
  UNION ALL SELECT vitalid, 'systolic', patid, measure_date, systolic FROM vital
  UNION ALL SELECT vitalid, 'diastolic', patid, measure_date, diastolic FROM vital)
WHERE value IS NOT NULL AND NOT isnan(value)"""

VISIT_GAPS_SQL = """SELECT encounterid, patid, admit_date,
  CAST(admit_date - lag(admit_date) OVER (PARTITION BY patid ORDER BY admit_date, encounterid) AS INTEGER) AS gap_days,
  row_number() OVER (PARTITION BY patid ORDER BY admit_date, encounterid) AS visit_no,
  count(*) OVER (PARTITION BY patid ORDER BY admit_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visits_to_date
FROM encounter"""

RACE_GROUP_COUNTS_SQL = """SELECT CASE WHEN race IN ('NI', 'UN') THEN 'NI' ELSE race END AS race_group,
       count(DISTINCT patid) AS n_patients
FROM demographic GROUP BY CASE WHEN race IN ('NI', 'UN') THEN 'NI' ELSE race END"""

PATIENT_DATE_EXTREMES_SQL = """WITH e AS (SELECT patid, min(admit_date) AS first_visit, max(admit_date) AS last_visit
                                          FROM encounter GROUP BY patid),
x AS (SELECT patid, min(dx_date) AS first_dx, max(dx_date) AS last_dx FROM diagnosis GROUP BY patid),
d AS (SELECT patid, max(CAST(death_date AS DATE)) AS last_death FROM death GROUP BY patid)
SELECT e.patid, e.first_visit, e.last_visit, x.first_dx, x.last_dx, d.last_death
FROM e LEFT JOIN x USING (patid) LEFT JOIN d USING (patid)"""

HOLDOUT_SPLIT_SQL = """SELECT patid, CASE WHEN (((patid % 4294967296) * 40503 + 12345) % 65536) / 65536.0 < 0.7
                                   THEN 'train' ELSE 'test' END AS split FROM demographic"""


# --- operators ---------------------------------------------------------------------------------

def patient_table(cdm: Cdm) -> DataFrame:
    """One row per person: demographics, condition flags, visits, blood pressure, BMI, death, follow-up."""
    dx = cdm.diagnosis.select("patid", "dx")
    flags = dx.groupBy("patid").agg(F.max(HYPERTENSION.matches("dx").cast("int")).alias("htn"),
                                    F.max(TYPE2_DIABETES.matches("dx").cast("int")).alias("t2dm"))
    enc = cdm.encounter.groupBy("patid").agg(
        F.count_distinct("encounterid").alias("n_visits"),
        F.datediff(F.max("admit_date"), F.min("admit_date")).alias("follow_days"))
    sbp_ok = F.col("systolic").between(60, 260) & ~F.isnan("systolic")
    bmi_ok = F.col("original_bmi").between(10, 100) & ~F.isnan("original_bmi")
    vit = cdm.vital.groupBy("patid").agg(F.avg(F.when(sbp_ok, F.col("systolic"))).alias("mean_sbp"),
                                         F.median(F.when(bmi_ok, F.col("original_bmi"))).alias("bmi"))
    dth = cdm.death.filter(F.col("death_date").isNotNull()).select("patid").distinct().withColumn("_d", F.lit(1))
    demo = cdm.demographic
    j = demo.join(flags, "patid", "left").join(enc, "patid", "left").join(vit, "patid", "left").join(dth, "patid", "left")
    age = F.when(F.col("birth_date").isNull() | (F.col("birth_date") > F.lit("2020-01-01").cast("date")), None) \
        .otherwise(F.lit(AGE_REFERENCE_YEAR) - F.year("birth_date"))
    return j.select("patid", "sex", "race", "hispanic", age.cast("int").alias("age"),
                    F.coalesce("htn", F.lit(0)).cast("int").alias("htn"),
                    F.coalesce("t2dm", F.lit(0)).cast("int").alias("t2dm"),
                    F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"), "mean_sbp", "bmi",
                    F.coalesce("_d", F.lit(0)).cast("int").alias("died"),
                    F.col("follow_days").cast("int").alias("follow_days"))


def split_hash(patid: Column, increment: int = SPLIT_INCREMENT) -> Column:
    """Integer hash in [0, 65536) depending only on the id: ((id mod 2³²)·40503 + c) mod 65536."""
    return F.pmod(F.pmod(patid, F.lit(4294967296)) * SPLIT_MULTIPLIER + increment, F.lit(SPLIT_MODULUS))


def split_label(patid: Column) -> Column:
    u = split_hash(patid) / F.lit(float(SPLIT_MODULUS))
    return F.when(u < TRAIN_SHARE, "train").otherwise("test")


def age_band(age: Column) -> Column:
    return (F.when(age < 18, "<18").when(age < 40, "18-39").when(age < 65, "40-64").when(age >= 65, "65+"))


def race_group(race: Column) -> Column:
    return (F.when(race == "05", "white").when(race == "03", "black").when(race == "02", "asian")
            .when(race.isNull() | race.isin("NI", "UN"), "unknown").otherwise("other"))


def male_flag(sex: Column) -> Column:
    return F.when(sex == "M", 1).when(sex == "F", 0).cast("int")


# --- registered jobs -----------------------------------------------------------------------------

def patient_analytic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-ready row per patient, persisted as a Parquet snapshot that a rerun replaces."""
    df = patient_table(Cdm(spark, data_dir))
    return write_table(df, release_path(spark, data_dir, "tables", "patient_analytic_table"))


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that repeat within each table's natural key, with the number of differing versions."""
    cdm = Cdm(spark, data_dir)
    checks = [("lab_result", ["lab_result_cm_id"]), ("death", ["patid"]),
              ("diagnosis", ["patid", "encounterid", "dx", "dx_date"]), ("encounter", ["encounterid"])]
    parts = [Q.repeated_keys(cdm.table(t), t, keys) for t, keys in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _audit_rules(cdm: Cdm) -> dict[str, tuple[DataFrame, dict[str, tuple[str, Column]]]]:
    ht, wt, sbp = F.col("ht"), F.col("wt"), F.col("systolic")
    return {
        "demographic": (cdm.demographic, {"birth_future": ("birth_date", F.col("birth_date") > F.lit("2025-12-31").cast("date"))}),
        "encounter": (cdm.encounter, {
            "discharge_before_admit": ("discharge_date", F.col("discharge_date") < F.col("admit_date")),
            "time_invalid": ("admit_time", F.col("admit_time").isNotNull() & ~valid_hhmm("admit_time"))}),
        "vital": (cdm.vital, {
            "ht_zero": ("ht", ht == 0),
            "ht_out_of_range": ("ht", ~F.isnan(ht) & (ht > 0) & ((ht < 36) | (ht > 96))),
            "wt_out_of_range": ("wt", ~F.isnan(wt) & ((wt < 50) | (wt > 800))),
            "sbp_out_of_range": ("systolic", ~F.isnan(sbp) & ((sbp < 60) | (sbp > 260)))}),
    }


def implausible_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of implausible values per rule; cleaned copies with flagged values nulled are written."""
    cdm = Cdm(spark, data_dir)
    parts = []
    for table, (df, rules) in _audit_rules(cdm).items():
        Q.null_flagged(df, rules).write.mode("overwrite").parquet(release_path(spark, data_dir, "cleaned", table))
        parts.append(Q.rule_counts(df, table, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tukey_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Systolic readings strictly outside their vital source's Tukey fences."""
    v = Cdm(spark, data_dir).vital.select("vitalid", "vital_source", "systolic")
    v = v.filter(Q.present(v, "systolic"))
    fences = Q.quartile_fences(v, "systolic", ["vital_source"]).select("vital_source", "lower_fence", "upper_fence")
    j = Q.join_null_safe(v, fences, ["vital_source"])
    return j.filter((F.col("systolic") < F.col("lower_fence")) | (F.col("systolic") > F.col("upper_fence")))


def zscore_outliers(spark: SparkSession, data_dir: str, limit: float = 3.0) -> DataFrame:
    """Weights more than ``limit`` sample standard deviations from the mean."""
    v = Cdm(spark, data_dir).vital.select("vitalid", "wt")
    v = v.filter(Q.present(v, "wt"))
    s = Q.scalar_stats(v, F.avg("wt").alias("m"), F.stddev_samp("wt").alias("sd"))
    if s["sd"] is None or s["sd"] == 0:
        return v.select("vitalid", "wt", F.lit(None).cast("double").alias("z")).limit(0)
    z = (F.col("wt") - F.lit(s["m"])) / F.lit(s["sd"])
    return v.select("vitalid", "wt", z.alias("z")).filter(F.abs("z") > limit)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count (NULL or NaN) and share for every column of the vital table, in one pass."""
    v = Cdm(spark, data_dir).vital
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(Q.is_missing(v, c).cast("long")).alias(c) for c in v.columns]
    wide = v.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in v.columns]))
    return wide.select("_n", stack.alias("s")).select(
        "s.column_name", F.col("_n").alias("n_total"), F.coalesce("s.n_missing", F.lit(0)).alias("n_missing"),
        (F.coalesce("s.n_missing", F.lit(0)) / F.col("_n")).alias("share"))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each combination of missing height, weight, BMI and blood pressure."""
    v = Cdm(spark, data_dir).vital
    pattern = F.concat(*[F.when(Q.is_missing(v, c), "M").otherwise("o") for c in VITAL_MEASURES])
    n_missing = sum((Q.is_missing(v, c).cast("int") for c in VITAL_MEASURES), F.lit(0))
    return v.groupBy(pattern.alias("pattern"), n_missing.alias("n_missing_cols")).agg(F.count(F.lit(1)).alias("n")) \
        .select("pattern", "n", F.col("n_missing_cols").cast("int"))


def median_imputation(spark: SparkSession, data_dir: str, pat: DataFrame | None = None) -> DataFrame:
    """Fill missing BMI with the median of the patient's sex, else the overall median. ``pat`` is the patient table, if it
    has been written already."""
    if pat is None:
        pat = patient_table(Cdm(spark, data_dir)).select("patid", "sex", "bmi").persist(StorageLevel.DISK_ONLY)
    overall = Q.scalar_stats(pat, F.median("bmi").alias("m"))["m"]
    sm = pat.groupBy("sex").agg(F.median("bmi").alias("_sm"))
    j = Q.join_null_safe(pat, sm, ["sex"], "left")
    fill = F.coalesce(F.col("_sm"), F.lit(overall).cast("double"))
    return j.select("patid", F.coalesce(F.col("bmi"), fill).alias("bmi_imputed"),
                    F.when(F.col("bmi").isNull() & fill.isNotNull(), 1).otherwise(0).alias("imputed"))


def carry_forward_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weights from the last earlier weight of the patient, else the next later one."""
    v = Cdm(spark, data_dir).vital.select("vitalid", "patid", "measure_date", "wt")
    f = fill_forward_backward(v, "patid", "measure_date", "vitalid", "wt", out="wt_filled")
    return f.select("vitalid", "patid", "wt_filled", "source")


def interpolated_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing weights on the straight line in time between the patient's neighbouring weighings."""
    v = Cdm(spark, data_dir).vital.select("vitalid", "patid", "measure_date", "wt")
    return interpolate_in_time(v, "patid", "measure_date", "wt", out="wt_filled").select("vitalid", "patid", "wt_filled", "source")


def age_band_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-closed age bands, merged race groups and a male indicator per patient."""
    pat = patient_table(Cdm(spark, data_dir))
    return pat.select("patid", age_band(F.col("age")).alias("agegrp"), race_group(F.col("race")).alias("race_grp"),
                      male_flag(F.col("sex")).alias("male"))


# Race values of the data model, in order.
RACES = ("01", "02", "03", "04", "05", "06", "07", "NI", "OT", "UN")


def one_hot(df: DataFrame, col: str, levels: list[str], prefix: str | None = None, reference: str | None = None
            ) -> DataFrame:
    """Indicator column per non-reference level (treatment contrasts); NULL input gives NULLs."""
    prefix = prefix or col
    reference = reference if reference is not None else levels[0]
    out = df
    for lv in levels:
        if lv == reference:
            continue
        out = out.withColumn(f"{prefix}_{lv}", F.when(F.col(col).isNull(), None)
                             .when(F.col(col) == lv, 1).otherwise(0).cast("int"))
    return out


def sorted_levels(df: DataFrame, col: str) -> list[str]:
    """Distinct non-null levels of a categorical column, sorted as text (a small distinct aggregate)."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race indicators with the first level as reference: the same columns for every release. A null race, or
    one that is no level, gives nulls."""
    demo = Cdm(spark, data_dir).demographic.select("patid", F.when(F.col("race").isin(*RACES), F.col("race")).alias("race"))
    return one_hot(demo, "race", list(RACES)).drop("race")


def scale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised and min-max scaled systolic pressure and BMI, and log BMI."""
    pat = patient_table(Cdm(spark, data_dir)).select("patid", "mean_sbp", "bmi").persist(StorageLevel.DISK_ONLY)
    s = Q.scalar_stats(pat, *[f(c).alias(f"{n}_{c}") for c in ("mean_sbp", "bmi")
                              for n, f in (("m", F.avg), ("sd", F.stddev_samp), ("lo", F.min), ("hi", F.max))])

    def z(c):
        return (F.col(c) - F.lit(s[f"m_{c}"])) / F.lit(s[f"sd_{c}"])

    def mm(c):
        return (F.col(c) - F.lit(s[f"lo_{c}"])) / (F.lit(s[f"hi_{c}"]) - F.lit(s[f"lo_{c}"]))

    return pat.select("patid", z("mean_sbp").alias("z_sbp"), z("bmi").alias("z_bmi"), mm("mean_sbp").alias("mm_sbp"),
                      mm("bmi").alias("mm_bmi"), F.ln("bmi").alias("log_bmi"))


def analytic_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient table as CSV and pipe-delimited text (header, NULL as 'NA'), read both back
    with the declared schema, and return the rows re-read from the pipe-delimited copy. Raises an error if a
    copy differs from the table."""
    pat = checkpoint(patient_table(Cdm(spark, data_dir)))

    def digest(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*pat.columns).cast("decimal(38,0)"))).first()
    for name, sep in (("csv", ","), ("pipe", "|")):
        path = release_path(spark, data_dir, "exports", f"patient_analytic_table_{name}")
        write_delimited(pat, path, sep=sep)
        copy = read_delimited(spark, path, ANALYTIC_SCHEMA, sep=sep)
        if digest(copy) != digest(pat):
            raise ValueError(f"{path} does not read back as it was written")
    return copy


def top_lab_codes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` lab codes with the most distinct results (ties: smaller code)."""
    lab = Cdm(spark, data_dir).lab_result.filter(F.col("lab_loinc").isNotNull())
    c = lab.groupBy("lab_loinc").agg(F.count_distinct("lab_result_cm_id").alias("n_results"),
                                     F.count_distinct("patid").alias("n_patients"))
    top = c.orderBy(F.desc("n_results"), F.asc("lab_loinc")).limit(k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_results"), F.asc("lab_loinc"))).cast("int").alias("rank"),
                      "lab_loinc", "n_results", "n_patients")


def patient_sample(spark: SparkSession, data_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """Seeded fixed-size sample: the ``n`` patients with the smallest id hash, stable under repartitioning."""
    demo = Cdm(spark, data_dir).demographic
    return demo.orderBy(split_hash(F.col("patid"), SAMPLE_INCREMENT), "patid").limit(n)


def latest_vitals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest non-missing value of each vital measure per patient (ties: larger vital id)."""
    v = Cdm(spark, data_dir).vital
    aggs = [F.max_by(m, F.when(Q.present(v, m), F.struct("measure_date", "vitalid"))).alias(m) for m in VITAL_MEASURES]
    return v.groupBy("patid").agg(*aggs)


def vitals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital measurements unpivoted to one row per measurement and measure."""
    v = Cdm(spark, data_dir).vital
    long = v.select("vitalid", "patid", "measure_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in VITAL_MEASURES])).alias("m"))
    long = long.select("vitalid", "m.measure", "patid", "measure_date", "m.value")
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous visit, visit number and visits to date, per patient."""
    enc = Cdm(spark, data_dir).encounter.select("encounterid", "patid", "admit_date")
    s = sequence_positions(enc, "patid", "admit_date", "encounterid")
    return s.select("encounterid", "patid", "admit_date", "gap_days", F.col("seq_no").alias("visit_no"),
                    F.col("upto_date").alias("visits_to_date"))


def race_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per race with NI and UN merged."""
    demo = Cdm(spark, data_dir).demographic
    grp = F.when(F.col("race").isin("NI", "UN"), "NI").otherwise(F.col("race"))
    return demo.groupBy(grp.alias("race_group")).agg(F.count_distinct("patid").alias("n_patients")) \
        .orderBy(F.desc("n_patients"))


def patient_date_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last visit, diagnosis and death dates per patient with a visit."""
    cdm = Cdm(spark, data_dir)
    e = cdm.encounter.groupBy("patid").agg(F.min("admit_date").alias("first_visit"), F.max("admit_date").alias("last_visit"))
    x = cdm.diagnosis.groupBy("patid").agg(F.min("dx_date").alias("first_dx"), F.max("dx_date").alias("last_dx"))
    d = cdm.death.groupBy("patid").agg(F.max(F.to_date("death_date")).alias("last_death"))
    return e.join(x, "patid", "left").join(d, "patid", "left")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition-stable 70/30 train/test label per patient from a hash of the id."""
    demo = Cdm(spark, data_dir).demographic
    return demo.select("patid", split_label(F.col("patid")).alias("split"))


ANALYTIC_TABLE_EXPORT_SQL = PATIENT_ANALYTIC_TABLE_SQL

ONE_HOT_ENCODING_SQL = "SELECT patid, " + ", ".join(
    f"CASE WHEN race IN ('01', '02', '03', '04', '05', '06', '07', 'NI', 'OT', 'UN') THEN CAST(race = '{lv}' AS INTEGER) END AS race_{lv}"
    for lv in ("02", "03", "04", "05", "06", "07", "NI", "OT", "UN")) + " FROM demographic"
