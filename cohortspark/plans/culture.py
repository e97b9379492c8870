"""Blood-culture turnaround study and visit-level profiling.

Adult emergency and inpatient visits in a study period are linked to blood ('b') and fungal ('f')
culture orders and results; turnaround is measured in days (order to result) and clock hours
(admission to specimen, specimen to result), and sepsis coded within two days of the last result
is the outcome. ``cohort_attrition`` reports how many patients, visits and rows survive each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.codes import (BLOOD_CULTURE_LOINC, BLOOD_CULTURE_PX, CREATININE_LOINC,
                                         FUNGAL_CULTURE_LOINC, FUNGAL_CULTURE_PX, SEPSIS, clean_code)
from cohortspark.functions.dates import clamp_at_zero, hours_crossed, years_crossed
from cohortspark.sources.cdm import Cdm

PERIOD = ("2021-06-30", "2025-06-30")
ACUTE_TYPES = ("ED", "EI", "IP")
TRANSFER_SOURCES = ("IP", "NH", "RH", "SN", "IH")
CULTURE_LOINC = BLOOD_CULTURE_LOINC + FUNGAL_CULTURE_LOINC

# --- DuckDB reference SQL -------------------------------------------------------------------

ELIGIBLE_CTE = """elig AS (
  SELECT e.encounterid, e.patid, e.enc_type, e.admit_date, e.facility_location, e.admitting_source,
         CAST(year(e.admit_date) - year(d.birth_date) AS INTEGER) AS age_at_enc, d.sex, d.race,
         CAST(e.discharge_date - e.admit_date AS INTEGER) AS los_days
  FROM encounter e JOIN demographic d USING (patid)
  WHERE e.enc_type IN ('ED', 'EI', 'IP') AND e.admit_date BETWEEN DATE '2021-06-30' AND DATE '2025-06-30'
    AND year(e.admit_date) - year(d.birth_date) >= 18)"""

ELIGIBLE_ACUTE_ENCOUNTERS_SQL = f"""WITH {ELIGIBLE_CTE}
SELECT encounterid, patid, enc_type, admit_date, age_at_enc, sex, race, los_days FROM elig
WHERE admitting_source NOT IN ('IP', 'NH', 'RH', 'SN', 'IH')"""

CULTURE_TURNAROUND_SQL = """WITH c AS (
  SELECT DISTINCT l.lab_result_cm_id, l.encounterid,
    CASE WHEN l.lab_loinc IN ('600-7', '17928-3') THEN 'b' ELSE 'f' END AS bc_type,
    l.lab_order_date, l.specimen_date, l.specimen_time, l.result_date, l.result_time, e.admit_date, e.admit_time
  FROM lab_result l JOIN encounter e ON l.encounterid = e.encounterid
  WHERE l.lab_loinc IN ('600-7', '17928-3', '601-5', '580-1')),
h AS (
  SELECT *,
    CASE WHEN result_date - lab_order_date < 0 THEN 0 ELSE result_date - lab_order_date END AS ord_days,
    CASE WHEN regexp_full_match(admit_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
          AND regexp_full_match(specimen_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN 24 * (specimen_date - admit_date) + CAST(substr(specimen_time, 1, 2) AS INTEGER)
              - CAST(substr(admit_time, 1, 2) AS INTEGER) END AS a_s,
    CASE WHEN regexp_full_match(specimen_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
          AND regexp_full_match(result_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN 24 * (result_date - specimen_date) + CAST(substr(result_time, 1, 2) AS INTEGER)
              - CAST(substr(specimen_time, 1, 2) AS INTEGER) END AS s_r
  FROM c)
SELECT encounterid, bc_type, count(DISTINCT lab_result_cm_id) AS n_results, CAST(sum(ord_days) AS BIGINT) AS tat_days_sum,
       CAST(min(a_s) AS BIGINT) AS admit_spec_hr_min, CAST(max(s_r) AS BIGINT) AS spec_result_hr_max
FROM h GROUP BY encounterid, bc_type"""

SEPSIS_AFTER_CULTURE_SQL = """WITH c AS (
  SELECT patid, encounterid, max(result_date) AS last_result FROM lab_result
  WHERE lab_loinc IN ('600-7', '17928-3', '601-5', '580-1') AND encounterid IS NOT NULL AND result_date IS NOT NULL
  GROUP BY patid, encounterid),
s AS (
  SELECT encounterid, coalesce(dx_date, admit_date) AS d FROM diagnosis
  WHERE upper(trim(dx)) LIKE 'A40%' OR upper(trim(dx)) LIKE 'A41%' OR upper(trim(dx)) LIKE 'R78.81%'),
j AS (
  SELECT c.patid, c.encounterid, c.last_result, CAST(min(s.d - c.last_result) AS INTEGER) AS days_to_sepsis
  FROM c LEFT JOIN s ON s.encounterid = c.encounterid AND s.d >= c.last_result
  GROUP BY c.patid, c.encounterid, c.last_result)
SELECT patid, encounterid, last_result, days_to_sepsis,
       CAST(CASE WHEN days_to_sepsis BETWEEN 0 AND 2 THEN 1 ELSE 0 END AS INTEGER) AS sepsis_48h
FROM j"""

BLOOD_CULTURE_TURNAROUND_STUDY_SQL = f"""WITH {ELIGIBLE_CTE},
v AS (SELECT * FROM elig WHERE admitting_source IS NULL OR admitting_source NOT IN ('IP', 'NH', 'RH', 'SN', 'IH')),
px AS (
  SELECT DISTINCT patid, encounterid, CASE upper(trim(px)) WHEN '87040' THEN 'b' ELSE 'f' END AS bc_type
  FROM procedures WHERE upper(trim(px)) IN ('87040', '87104')),
lab AS (
  SELECT DISTINCT lab_result_cm_id, patid, encounterid,
    CASE WHEN lab_loinc IN ('600-7', '17928-3') THEN 'b' ELSE 'f' END AS bc_type, lab_order_date, result_date
  FROM lab_result WHERE lab_loinc IN ('600-7', '17928-3', '601-5', '580-1') AND specimen_date IS NOT NULL),
agg AS (
  SELECT v.patid, v.encounterid, px.bc_type, v.age_at_enc, v.sex, v.facility_location,
    CASE WHEN count(*) = count(lab.result_date - lab.lab_order_date)
         THEN CAST(sum(CASE WHEN lab.result_date - lab.lab_order_date < 0 THEN 0
                            ELSE lab.result_date - lab.lab_order_date END) AS BIGINT) END AS tat_days,
    max(lab.result_date) AS last_result
  FROM v JOIN px USING (patid, encounterid)
  JOIN lab ON lab.patid = v.patid AND lab.encounterid = v.encounterid AND lab.bc_type = px.bc_type
  GROUP BY v.patid, v.encounterid, px.bc_type, v.age_at_enc, v.sex, v.facility_location),
s AS (
  SELECT patid, encounterid, coalesce(dx_date, admit_date) AS d FROM diagnosis
  WHERE upper(trim(dx)) LIKE 'A40%' OR upper(trim(dx)) LIKE 'A41%' OR upper(trim(dx)) LIKE 'R78.81%')
SELECT a.patid, a.encounterid, a.bc_type, a.age_at_enc, a.sex, a.facility_location, a.tat_days,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.patid = a.patid AND s.encounterid = a.encounterid
                         AND s.d - a.last_result BETWEEN 0 AND 2) THEN 1 ELSE 0 END AS INTEGER) AS sepsis_48h
FROM agg a"""

COHORT_ATTRITION_SQL = f"""WITH {ELIGIBLE_CTE},
s1 AS (SELECT encounterid, patid FROM elig
       WHERE admitting_source IS NULL OR admitting_source NOT IN ('IP', 'NH', 'RH', 'SN', 'IH')),
px AS (SELECT DISTINCT encounterid, upper(trim(px)) AS px FROM procedures WHERE upper(trim(px)) IN ('87040', '87104')),
s2 AS (SELECT * FROM s1 WHERE encounterid IN (SELECT encounterid FROM px)),
lab AS (SELECT DISTINCT l.lab_result_cm_id, encounterid FROM lab_result l JOIN px USING (encounterid) JOIN s2 USING (encounterid)
        WHERE l.specimen_date IS NOT NULL AND (px = '87040' AND l.lab_loinc IN ('600-7', '17928-3')
                                               OR px = '87104' AND l.lab_loinc IN ('601-5', '580-1'))),
s3 AS (SELECT * FROM s2 WHERE encounterid IN (SELECT encounterid FROM lab)),
dx AS (SELECT encounterid FROM diagnosis d JOIN s3 USING (encounterid)
       WHERE upper(trim(d.dx)) LIKE 'A40%' OR upper(trim(d.dx)) LIKE 'A41%' OR upper(trim(d.dx)) LIKE 'R78.81%'),
s4 AS (SELECT * FROM s3 WHERE encounterid IN (SELECT encounterid FROM dx))
SELECT 1 AS step, 'eligible_visits' AS step_name, count(DISTINCT patid) AS n_patients, count(*) AS n_encounters, count(*) AS n_rows FROM s1
UNION ALL SELECT 2, 'with_culture_px', count(DISTINCT patid), count(*), count(*) FROM s2
UNION ALL SELECT 3, 'with_culture_lab', count(DISTINCT patid), count(*), (SELECT count(*) FROM lab) FROM s3
UNION ALL SELECT 4, 'with_sepsis_dx', count(DISTINCT patid), count(*), (SELECT count(*) FROM dx) FROM s4"""

LONG_STAY_HIGH_CREATININE_SQL = """SELECT e.encounterid, e.patid, CAST(e.discharge_date - e.admit_date AS INTEGER) AS los_days,
       count(DISTINCT l.lab_result_cm_id) AS n_high, max(l.result_num) AS max_creat
FROM encounter e JOIN lab_result l ON l.encounterid = e.encounterid
WHERE e.enc_type IN ('IP', 'EI') AND e.discharge_date - e.admit_date >= 2
  AND l.lab_loinc IN ('2160-0', '38483-4') AND l.result_num > 4 AND NOT isnan(l.result_num)
GROUP BY e.encounterid, e.patid, e.discharge_date, e.admit_date"""

ENCOUNTER_TYPE_BY_YEAR_SQL = """SELECT enc_type, CAST(year(admit_date) AS INTEGER) AS admit_year,
       count(DISTINCT encounterid) AS n_encounters, count(DISTINCT patid) AS n_patients
FROM encounter GROUP BY enc_type, year(admit_date)"""


# --- operators -----------------------------------------------------------------------------

def eligible_encounters(encounter: DataFrame, demographic: DataFrame, types=ACUTE_TYPES, period=PERIOD,
                        min_age: int = 18, not_from=TRANSFER_SOURCES, keep_null_source: bool = False) -> DataFrame:
    """Visits of the given types in a period, for adults by crossed years, excluding transfer sources.
    With ``keep_null_source=False`` a missing source is excluded as well (SQL negated membership)."""
    enc = encounter.filter(F.col("enc_type").isin(list(types))
                           & F.col("admit_date").between(F.lit(period[0]).cast("date"), F.lit(period[1]).cast("date")))
    src_ok = ~F.col("admitting_source").isin(list(not_from))
    src_ok = (F.col("admitting_source").isNull() | src_ok) if keep_null_source else F.coalesce(src_ok, F.lit(False))
    enc = enc.filter(src_ok)
    demo = demographic.select("patid", "birth_date", "sex", "race", "hispanic")
    j = enc.join(demo, "patid")
    age = years_crossed("birth_date", "admit_date").cast("int")
    return j.withColumn("age_at_enc", age).filter(F.col("age_at_enc") >= min_age) \
        .withColumn("los_days", F.datediff("discharge_date", "admit_date").cast("int"))


def culture_type(loinc: Column) -> Column:
    return F.when(loinc.isin(list(BLOOD_CULTURE_LOINC)), "b").when(loinc.isin(list(FUNGAL_CULTURE_LOINC)), "f")


def culture_labs(lab_result: DataFrame) -> DataFrame:
    """Distinct culture results (repeated lab ids once) with their culture type."""
    lab = lab_result.filter(F.col("lab_loinc").isin(list(CULTURE_LOINC)))
    return lab.dropDuplicates(["lab_result_cm_id"]).withColumn("bc_type", culture_type(F.col("lab_loinc")))


def sepsis_rows(diagnosis: DataFrame) -> DataFrame:
    return diagnosis.filter(SEPSIS.matches("dx")).select(
        "patid", "encounterid", F.coalesce("dx_date", "admit_date").alias("sepsis_date"))


# --- registered jobs -------------------------------------------------------------------------

def eligible_acute_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult ED/inpatient visits in the study period, excluding transfers, with age at visit."""
    cdm = Cdm(spark, data_dir)
    e = eligible_encounters(cdm.encounter, cdm.demographic)
    return e.select("encounterid", "patid", "enc_type", "admit_date", "age_at_enc", "sex", "race", "los_days")


def culture_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-to-result days and clock-hour turnaround per culture, rolled up per visit and culture type."""
    cdm = Cdm(spark, data_dir)
    lab = culture_labs(cdm.lab_result)
    enc = cdm.encounter.select("encounterid", "admit_date", "admit_time")
    j = lab.join(enc, "encounterid")
    j = j.select("encounterid", "bc_type", "lab_result_cm_id",
                 clamp_at_zero(F.datediff("result_date", "lab_order_date")).alias("ord_days"),
                 hours_crossed("admit_date", "admit_time", "specimen_date", "specimen_time").alias("a_s"),
                 hours_crossed("specimen_date", "specimen_time", "result_date", "result_time").alias("s_r"))
    return j.groupBy("encounterid", "bc_type").agg(
        F.count_distinct("lab_result_cm_id").alias("n_results"), F.sum("ord_days").cast("long").alias("tat_days_sum"),
        F.min("a_s").cast("long").alias("admit_spec_hr_min"), F.max("s_r").cast("long").alias("spec_result_hr_max"))


def sepsis_after_culture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per culture visit, days from the last result to the first sepsis diagnosis on or after it."""
    cdm = Cdm(spark, data_dir)
    lab = cdm.lab_result.filter(F.col("lab_loinc").isin(list(CULTURE_LOINC)) & F.col("encounterid").isNotNull()
                                & F.col("result_date").isNotNull())
    c = lab.groupBy("patid", "encounterid").agg(F.max("result_date").alias("last_result"))
    s = sepsis_rows(cdm.diagnosis).select("encounterid", "sepsis_date")
    j = c.join(s, (c.encounterid == s.encounterid) & (s.sepsis_date >= c.last_result), "left").drop(s.encounterid)
    agg = j.groupBy("patid", "encounterid", "last_result").agg(
        F.min(F.datediff("sepsis_date", "last_result")).cast("int").alias("days_to_sepsis"))
    return agg.withColumn("sepsis_48h", F.when(F.col("days_to_sepsis").between(0, 2), 1).otherwise(0))


def blood_culture_turnaround_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult acute visits with a blood or fungal culture: summed turnaround days and sepsis within two
    days of the last result, one row per visit and culture type."""
    cdm = Cdm(spark, data_dir)
    visits = eligible_encounters(cdm.encounter, cdm.demographic, keep_null_source=True) \
        .select("patid", "encounterid", "age_at_enc", "sex", "facility_location")
    code = clean_code("px")
    px = cdm.procedures.filter(code.isin(BLOOD_CULTURE_PX, FUNGAL_CULTURE_PX)) \
        .select("patid", "encounterid", F.when(code == BLOOD_CULTURE_PX, "b").otherwise("f").alias("bc_type")).distinct()
    lab = culture_labs(cdm.lab_result).filter(F.col("specimen_date").isNotNull()) \
        .select("patid", "encounterid", "bc_type", "lab_result_cm_id",
                clamp_at_zero(F.datediff("result_date", "lab_order_date")).alias("term"), "result_date")
    j = visits.join(px, ["patid", "encounterid"]).join(lab, ["patid", "encounterid", "bc_type"])
    agg = j.groupBy("patid", "encounterid", "bc_type", "age_at_enc", "sex", "facility_location").agg(
        F.when(F.count(F.lit(1)) == F.count("term"), F.sum("term")).cast("long").alias("tat_days"),
        F.max("result_date").alias("last_result"))
    s = sepsis_rows(cdm.diagnosis)
    hit = agg.select("patid", "encounterid", "bc_type", "last_result").join(s, ["patid", "encounterid"]) \
        .filter(F.datediff("sepsis_date", "last_result").between(0, 2)) \
        .select("patid", "encounterid", "bc_type").distinct().withColumn("sepsis_48h", F.lit(1))
    out = agg.join(hit, ["patid", "encounterid", "bc_type"], "left")
    return out.select("patid", "encounterid", "bc_type", "age_at_enc", "sex", "facility_location", "tat_days",
                      F.coalesce("sepsis_48h", F.lit(0)).cast("int").alias("sepsis_48h"))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, visits and rows left after each step of the blood-culture study. Every visit is marked once
    with the last step it reaches; patients and totals follow from the marks."""
    cdm = Cdm(spark, data_dir)
    visits = eligible_encounters(cdm.encounter, cdm.demographic, keep_null_source=True).select("patid", "encounterid")
    code = clean_code("px")
    px = cdm.procedures.filter(code.isin(BLOOD_CULTURE_PX, FUNGAL_CULTURE_PX)).groupBy("encounterid") \
        .agg(F.max((code == BLOOD_CULTURE_PX).cast("int")).alias("px_b"), F.max((code == FUNGAL_CULTURE_PX).cast("int")).alias("px_f"))
    labs = culture_labs(cdm.lab_result).filter("specimen_date IS NOT NULL AND encounterid IS NOT NULL").groupBy("encounterid") \
        .agg(F.count_if(F.col("bc_type") == "b").alias("lab_b"), F.count_if(F.col("bc_type") == "f").alias("lab_f"))
    dx = cdm.diagnosis.filter(SEPSIS.matches("dx")).groupBy("encounterid").agg(F.count(F.lit(1)).alias("n_dx"))
    for block in (px, labs, dx):
        visits = visits.join(block, "encounterid", "left")
    visits = visits.na.fill(0).withColumn("n_lab", F.expr("px_b * lab_b + px_f * lab_f"))
    visits = visits.withColumn("reached", F.when(F.col("px_b") + F.col("px_f") == 0, 1).when(F.col("n_lab") == 0, 2)
                               .when(F.col("n_dx") == 0, 3).otherwise(4))
    steps = [("eligible_visits", F.lit(1)), ("with_culture_px", F.lit(1)), ("with_culture_lab", F.col("n_lab")), ("with_sepsis_dx", F.col("n_dx"))]

    def total(n, rows):
        return F.sum(F.when(F.col("reached") >= n, rows).otherwise(0))
    patients = visits.groupBy("patid").agg(F.max("reached").alias("reached"), *[
        c for n, (_, rows) in enumerate(steps, 1) for c in (total(n, F.lit(1)).alias(f"visits{n}"), total(n, rows).alias(f"rows{n}"))])
    whole = patients.agg(*[F.struct(total(n, F.lit(1)).alias("p"), F.sum(f"visits{n}").alias("v"), F.sum(f"rows{n}").alias("r")).alias(f"step{n}")
                           for n in range(1, len(steps) + 1)])
    return whole.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("step"), F.lit(name).alias("step_name"),
                 *[F.coalesce(f"step{n}.{c}", F.lit(0)).cast("long").alias(out) for c, out in (("p", "n_patients"), ("v", "n_encounters"), ("r", "n_rows"))])
        for n, (name, _) in enumerate(steps, 1)])))


def long_stay_high_creatinine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient stays of two or more days with a serum creatinine above 4 during the visit."""
    cdm = Cdm(spark, data_dir)
    los = F.datediff("discharge_date", "admit_date")
    stays = cdm.encounter.filter(F.col("enc_type").isin("IP", "EI") & (los >= 2)) \
        .select("encounterid", "patid", los.cast("int").alias("los_days"))
    lab = cdm.lab_result.filter(F.col("lab_loinc").isin(list(CREATININE_LOINC)) & (F.col("result_num") > 4)
                                & ~F.isnan("result_num")).select("encounterid", "lab_result_cm_id", "result_num")
    high = lab.groupBy("encounterid").agg(F.count_distinct("lab_result_cm_id").alias("n_high"),
                                          F.max("result_num").alias("max_creat"))
    return stays.join(high, "encounterid")


def encounter_type_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits and patients per visit type and admission year."""
    enc = Cdm(spark, data_dir).encounter
    return enc.groupBy("enc_type", F.year("admit_date").cast("int").alias("admit_year")).agg(
        F.count_distinct("encounterid").alias("n_encounters"), F.count_distinct("patid").alias("n_patients"))
