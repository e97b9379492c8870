"""Cardiometabolic markers, BMI series, drug classes, blood-pressure control and a datamart profile.

Labs and vitals of four markers (HbA1c, LDL, systolic pressure, BMI) are stacked into one long
table with an elevated flag; the midlife panel keeps patients aged 40–60 with enough marker types
and enough elevated types. BMI at every adult measurement uses the patient's median adult height,
computed once per patient and joined back (never a patient-level self-join of measurements).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.codes import (ANTIDIABETIC_CODES, ANTIHYPERTENSIVE_CODES, CREATININE_LOINC,
                                         HBA1C_LOINC, HYPERTENSION, LDL_LOINC, LIPID_LOWERING_CODES,
                                         OFFICE_VISIT_PX, CodeSet)
from cohortspark.functions.dates import years_crossed
from cohortspark.operators.cohort import resolve_death_dates
from cohortspark.plans.care import young_inpatients
from cohortspark.sources.cdm import Cdm

# WHO adult BMI classes: left-closed bands.
BMI_CLASSES = ("underweight", "normal", "overweight", "obese")
# Marker definitions: source, codes or column, and the elevated threshold (inclusive).
MARKERS = {"a1c": ("lab", HBA1C_LOINC, 6.5), "ldl": ("lab", LDL_LOINC, 130.0),
           "sbp": ("vital", "systolic", 130.0), "bmi": ("vital", "original_bmi", 30.0)}
DRUG_CLASSES = {"ahd_ind": ANTIHYPERTENSIVE_CODES, "add_ind": ANTIDIABETIC_CODES, "lld_ind": LIPID_LOWERING_CODES}

# Cancer, heart failure, kidney, liver and lung failure, heart attack and ischaemic heart disease, stroke, and
# diseases of motor neurons, Huntington, Parkinson and Alzheimer, in ICD-10 and ICD-9.
HIGH_RISK_DISEASE = CodeSet("high_risk_disease", prefixes=(
    *(f"C{i}" for i in range(10)), "D0", *(f"D{i}" for i in range(37, 49)), *(str(i) for i in range(14, 21)), "23",
    "I50", "428", "N18", "Z99.2", "585.6", "K72.1", "K72.9", "571.2", "571.5", "J44", "J96.1", "496", "518.83",
    "I21", "I25", "410", "414", "I63", "I69", "434", "438", "G12.2", "335.2", "G10", "333.4", "G20", "332", "G30", "331.0"))

# --- DuckDB reference SQL -------------------------------------------------------------------

BMI_SERIES_CTE = """adult AS (
  SELECT v.vitalid, v.patid, v.measure_date, v.ht, v.wt, v.original_bmi FROM vital v JOIN demographic d USING (patid)
  WHERE year(v.measure_date) - year(d.birth_date) >= 18),
aht AS (SELECT patid, quantile_cont(ht, 0.5) AS adult_ht FROM adult WHERE ht > 0 GROUP BY patid),
bs AS (
  SELECT a.vitalid, a.patid, a.measure_date,
         coalesce(a.original_bmi, 703.0 * a.wt / (h.adult_ht * h.adult_ht)) AS bmi
  FROM adult a LEFT JOIN aht h USING (patid)
  WHERE a.original_bmi IS NOT NULL OR (a.wt IS NOT NULL AND h.adult_ht IS NOT NULL)),
bsc AS (
  SELECT *, CASE WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal'
                 WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END AS bmi_class FROM bs)"""

BMI_SERIES_SQL = f"WITH {BMI_SERIES_CTE} SELECT vitalid, patid, measure_date, bmi, bmi_class FROM bsc"

BMI_CLASS_COUNTS_SQL = f"""WITH {BMI_SERIES_CTE},
k(bmi_class) AS (VALUES ('underweight'), ('normal'), ('overweight'), ('obese'))
SELECT k.bmi_class, count(DISTINCT b.patid) AS n_patients, count(b.vitalid) AS n_rows
FROM k LEFT JOIN bsc b USING (bmi_class) GROUP BY k.bmi_class"""

MARKER_STACK_CTE = """lab AS (
  SELECT DISTINCT lab_result_cm_id AS src_id, patid, lab_loinc,
         coalesce(specimen_date, result_date, lab_order_date) AS obs_date, result_num AS value
  FROM lab_result WHERE lab_loinc IN ('4548-4', '17856-6', '41995-2', '13457-7', '18262-6')),
ms AS (
  SELECT CASE WHEN lab_loinc IN ('13457-7', '18262-6') THEN 'ldl' ELSE 'a1c' END AS marker, src_id, patid, obs_date, value
  FROM lab
  UNION ALL SELECT 'sbp', vitalid, patid, measure_date, systolic FROM vital
  UNION ALL SELECT 'bmi', vitalid, patid, measure_date, original_bmi FROM vital),
stack AS (
  SELECT m.marker, m.src_id, m.patid, m.obs_date, m.value,
    CAST(CASE WHEN m.value >= (CASE m.marker WHEN 'a1c' THEN 6.5 WHEN 'ldl' THEN 130 WHEN 'sbp' THEN 130 ELSE 30 END)
         THEN 1 ELSE 0 END AS INTEGER) AS high,
    CAST(year(m.obs_date) - year(d.birth_date) AS INTEGER) AS age
  FROM ms m LEFT JOIN demographic d USING (patid)
  WHERE m.value IS NOT NULL AND NOT isnan(m.value) AND m.obs_date IS NOT NULL)"""

MARKER_STACK_SQL = f"WITH {MARKER_STACK_CTE} SELECT marker, src_id, patid, obs_date, value, high, age FROM stack"

MARKER_PANEL_SQL = f"""WITH {MARKER_STACK_CTE},
k AS (SELECT * FROM stack WHERE age BETWEEN 40 AND 60),
pm AS (
  SELECT patid, marker, arg_max(value, (obs_date, value)) AS value, max(high) AS high FROM k GROUP BY patid, marker),
q AS (SELECT patid FROM pm GROUP BY patid HAVING count(*) >= 3 AND sum(high) >= 2),
ia AS (SELECT patid, arg_min(age, obs_date) AS index_age FROM k GROUP BY patid)
SELECT q.patid, ia.index_age,
  max(CASE WHEN marker = 'a1c' THEN value END) AS a1c, max(CASE WHEN marker = 'ldl' THEN value END) AS ldl,
  max(CASE WHEN marker = 'sbp' THEN value END) AS sbp, max(CASE WHEN marker = 'bmi' THEN value END) AS bmi,
  CAST(coalesce(max(CASE WHEN marker = 'a1c' THEN high END), 0) AS INTEGER) AS a1c_high,
  CAST(coalesce(max(CASE WHEN marker = 'ldl' THEN high END), 0) AS INTEGER) AS ldl_high,
  CAST(coalesce(max(CASE WHEN marker = 'sbp' THEN high END), 0) AS INTEGER) AS sbp_high,
  CAST(coalesce(max(CASE WHEN marker = 'bmi' THEN high END), 0) AS INTEGER) AS bmi_high
FROM q JOIN pm USING (patid) JOIN ia USING (patid) GROUP BY q.patid, ia.index_age"""

MIDLIFE_PRIOR_EXCLUSION_SQL = f"""WITH panel AS ({MARKER_PANEL_SQL}), {MARKER_STACK_CTE},
m AS (SELECT DISTINCT patid FROM stack JOIN panel USING (patid) WHERE stack.high = 1 AND stack.age < index_age),
x AS (SELECT DISTINCT patid FROM panel JOIN demographic USING (patid) JOIN diagnosis USING (patid)
      WHERE year(coalesce(dx_date, admit_date)) - year(birth_date) < index_age AND regexp_matches(upper(trim(dx)),
        '^(C[0-9]|D0|D3[789]|D4[0-8]|1[4-9]|20|23|I50|428|N18|Z99[.]2|585[.]6|K72[.]1|K72[.]9|571[.]2|571[.]5|J44|J96[.]1|496|518[.]83'
        || '|I21|I25|410|414|I63|I69|434|438|G12[.]2|335[.]2|G10|333[.]4|G20|332|G30|331[.]0)'))
SELECT patid, index_age, CAST(patid IN (FROM m) AS INTEGER), CAST(patid IN (FROM x) AS INTEGER),
       CAST(patid NOT IN (FROM m) AND patid NOT IN (FROM x) AS INTEGER) FROM panel"""

DRUG_CLASS_EXPOSURE_SQL = """WITH p AS (
  SELECT patid, birth_date + INTERVAL 40 YEAR AS idx FROM demographic WHERE birth_date IS NOT NULL),
r AS (
  SELECT r.patid,
    max(CASE WHEN r.rxnorm_cui IN ('882101', '882102', '882103', '882104', '882105') THEN 1 ELSE 0 END) AS ahd,
    max(CASE WHEN r.rxnorm_cui IN ('883101', '883102', '883103', '883104') THEN 1 ELSE 0 END) AS add_,
    max(CASE WHEN r.rxnorm_cui IN ('884101', '884102', '884103') THEN 1 ELSE 0 END) AS lld
  FROM prescribing r JOIN p USING (patid) WHERE coalesce(r.rx_start_date, r.rx_order_date) >= p.idx GROUP BY r.patid),
f AS (
  SELECT p.patid, CAST(coalesce(r.ahd, 0) AS INTEGER) AS ahd_ind, CAST(coalesce(r.add_, 0) AS INTEGER) AS add_ind,
         CAST(coalesce(r.lld, 0) AS INTEGER) AS lld_ind
  FROM p LEFT JOIN r USING (patid))
SELECT patid, ahd_ind, add_ind, lld_ind,
  CASE ahd_ind + add_ind + lld_ind WHEN 0 THEN 'None' WHEN 1 THEN 'Single' ELSE 'Multi' END AS med_cnt_grp FROM f"""

UNCONTROLLED_BP_PATIENTS_SQL = """WITH ov AS (
  SELECT DISTINCT patid, encounterid FROM procedures
  WHERE trim(px) IN ('99201', '99202', '99203', '99204', '99205', '99211', '99212', '99213', '99214', '99215')),
hr AS (
  SELECT v.patid, v.encounterid, v.systolic FROM vital v JOIN ov USING (patid, encounterid)
  WHERE v.systolic >= 140 AND v.encounterid IS NOT NULL),
htn AS (
  SELECT DISTINCT patid FROM diagnosis WHERE upper(trim(dx)) LIKE 'I10%' OR upper(trim(dx)) LIKE 'I11%'
    OR upper(trim(dx)) LIKE 'I12%' OR upper(trim(dx)) LIKE 'I13%' OR upper(trim(dx)) LIKE 'I14%'
    OR upper(trim(dx)) LIKE 'I15%' OR upper(trim(dx)) LIKE 'I16%' OR upper(trim(dx)) LIKE '401%'
    OR upper(trim(dx)) LIKE '402%' OR upper(trim(dx)) LIKE '403%' OR upper(trim(dx)) LIKE '404%'
    OR upper(trim(dx)) LIKE '405%'),
f AS (
  SELECT patid, max(CASE WHEN systolic >= 160 THEN 1 ELSE 0 END) AS rule_a,
         max(CASE WHEN patid IN (SELECT patid FROM htn) THEN 1 ELSE 0 END) AS rule_b,
         CASE WHEN count(DISTINCT encounterid) >= 2 THEN 1 ELSE 0 END AS rule_c
  FROM hr GROUP BY patid)
SELECT patid, CAST(rule_a AS INTEGER) AS rule_a, CAST(rule_b AS INTEGER) AS rule_b, CAST(rule_c AS INTEGER) AS rule_c,
       CAST(rule_a + rule_b + rule_c AS INTEGER) AS n_rules
FROM f WHERE rule_a + rule_b + rule_c > 0"""


# --- operators ---------------------------------------------------------------------------------

def bmi_class(bmi: Column) -> Column:
    return (F.when(bmi < 18.5, "underweight").when(bmi < 25, "normal").when(bmi < 30, "overweight")
            .when(bmi.isNotNull(), "obese"))


def bmi_series_df(vital: DataFrame, demographic: DataFrame, min_age: int = 18) -> DataFrame:
    """BMI at every adult measurement: recorded BMI, else 703·wt/ht² with the median adult height."""
    v = vital.select("vitalid", "patid", "measure_date", "ht", "wt", "original_bmi") \
        .join(demographic.select("patid", "birth_date"), "patid") \
        .filter(years_crossed("birth_date", "measure_date") >= min_age)
    aht = v.filter(F.col("ht") > 0).groupBy("patid").agg(F.median("ht").alias("adult_ht"))
    j = v.join(aht, "patid", "left")
    bmi = F.coalesce(F.col("original_bmi"), F.lit(703.0) * F.col("wt") / (F.col("adult_ht") * F.col("adult_ht")))
    j = j.filter(F.col("original_bmi").isNotNull() | (F.col("wt").isNotNull() & F.col("adult_ht").isNotNull()))
    return j.select("vitalid", "patid", "measure_date", bmi.alias("bmi")).withColumn("bmi_class", bmi_class(F.col("bmi")))


def marker_stack_df(lab_result: DataFrame, vital: DataFrame, demographic: DataFrame) -> DataFrame:
    """One long table of marker observations: one scan of labs and one of vitals, tagged by marker."""
    lab_codes = {m: codes for m, (src, codes, _) in MARKERS.items() if src == "lab"}
    all_codes = [c for codes in lab_codes.values() for c in codes]
    tag = F.lit(None).cast("string")
    for m, codes in lab_codes.items():
        tag = F.when(F.col("lab_loinc").isin(list(codes)), F.lit(m)).otherwise(tag)
    lab = lab_result.filter(F.col("lab_loinc").isin(all_codes)).dropDuplicates(["lab_result_cm_id"]) \
        .select(tag.alias("marker"), F.col("lab_result_cm_id").alias("src_id"), "patid",
                F.coalesce("specimen_date", "result_date", "lab_order_date").alias("obs_date"),
                F.col("result_num").alias("value"))
    vit_markers = [(m, col) for m, (src, col, _) in MARKERS.items() if src == "vital"]
    vit = vital.select("vitalid", "patid", "measure_date", F.explode(F.array(*[
        F.struct(F.lit(m).alias("marker"), F.col(col).alias("value")) for m, col in vit_markers])).alias("m")) \
        .select("m.marker", F.col("vitalid").alias("src_id"), "patid", F.col("measure_date").alias("obs_date"), "m.value")
    stack = lab.unionByName(vit).filter(F.col("value").isNotNull() & ~F.isnan("value") & F.col("obs_date").isNotNull())
    thr = F.lit(None).cast("double")
    for m, (_, _, t) in MARKERS.items():
        thr = F.when(F.col("marker") == m, F.lit(t)).otherwise(thr)
    stack = stack.join(demographic.select("patid", "birth_date"), "patid", "left")
    return stack.select("marker", "src_id", "patid", "obs_date", "value",
                        F.when(F.col("value") >= thr, 1).otherwise(0).alias("high"),
                        years_crossed("birth_date", "obs_date").cast("int").alias("age"))


def marker_panel_df(stack: DataFrame, ages=(40, 60), min_types: int = 3, min_high: int = 2) -> DataFrame:
    """Patients with at least ``min_types`` marker types and ``min_high`` elevated types in the age band;
    the latest value (ties: larger) and any-high flag per marker, and the age at the earliest kept row."""
    k = stack.filter(F.col("age").between(*ages))
    pm = k.groupBy("patid", "marker").agg(
        F.max_by("value", F.struct("obs_date", "value")).alias("value"), F.max("high").alias("high"),
        F.min_by("age", "obs_date").alias("first_age"), F.min("obs_date").alias("first_date"))
    markers = list(MARKERS)
    wide = pm.groupBy("patid").pivot("marker", markers).agg(F.first("value").alias("v"), F.first("high").alias("h"))
    per = pm.groupBy("patid").agg(F.count(F.lit(1)).alias("n_types"), F.sum("high").alias("n_high"),
                                  F.min_by("first_age", "first_date").alias("index_age"))
    q = per.filter((F.col("n_types") >= min_types) & (F.col("n_high") >= min_high))
    out = q.join(wide, "patid")
    return out.select("patid", F.col("index_age").cast("int").alias("index_age"),
                      *[F.col(f"{m}_v").alias(m) for m in markers],
                      *[F.coalesce(F.col(f"{m}_h"), F.lit(0)).cast("int").alias(f"{m}_high") for m in markers])


def drug_class_flags(prescribing: DataFrame, anchors: DataFrame, index_col: str) -> DataFrame:
    """0/1 flag per drug class for prescriptions from the index date on, and None/Single/Multi."""
    rx = prescribing.select("patid", "rxnorm_cui", F.coalesce("rx_start_date", "rx_order_date").alias("d"))
    all_codes = [c for codes in DRUG_CLASSES.values() for c in codes]
    rx = rx.filter(F.col("rxnorm_cui").isin(all_codes)).join(anchors.select("patid", index_col), "patid") \
        .filter(F.col("d") >= F.col(index_col))
    flags = rx.groupBy("patid").agg(*[F.max(F.when(F.col("rxnorm_cui").isin(list(codes)), 1).otherwise(0)).alias(n)
                                      for n, codes in DRUG_CLASSES.items()])
    out = anchors.select("patid").join(flags, "patid", "left") \
        .select("patid", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in DRUG_CLASSES])
    n = sum((F.col(c) for c in DRUG_CLASSES), F.lit(0))
    return out.withColumn("med_cnt_grp", F.when(n == 0, "None").when(n == 1, "Single").otherwise("Multi"))


def office_visit_readings(procedures: DataFrame, vital: DataFrame, threshold: float = 140.0) -> DataFrame:
    ov = procedures.filter(F.trim("px").isin(list(OFFICE_VISIT_PX))).select("patid", "encounterid").distinct()
    hr = vital.filter((F.col("systolic") >= threshold) & F.col("encounterid").isNotNull()) \
        .select("patid", "encounterid", "systolic")
    return hr.join(ov, ["patid", "encounterid"], "left_semi")


# --- registered jobs -----------------------------------------------------------------------------

def bmi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI and WHO class at every adult measurement."""
    cdm = Cdm(spark, data_dir)
    return bmi_series_df(cdm.vital, cdm.demographic)


def bmi_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct adult patients and rows per WHO BMI class (a patient may count in several)."""
    cdm = Cdm(spark, data_dir)
    s = bmi_series_df(cdm.vital, cdm.demographic)
    agg = s.groupBy("bmi_class").agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"))
    classes = spark.createDataFrame([(c,) for c in BMI_CLASSES], "bmi_class string")
    return classes.join(agg, "bmi_class", "left").select(
        "bmi_class", F.coalesce("n_patients", F.lit(0)).cast("long").alias("n_patients"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def marker_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labs and vitals of four cardiometabolic markers in one long table with elevated flag and age."""
    cdm = Cdm(spark, data_dir)
    return marker_stack_df(cdm.lab_result, cdm.vital, cdm.demographic)


def marker_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients aged 40–60 with three or more marker types and two or more elevated types."""
    cdm = Cdm(spark, data_dir)
    return marker_panel_df(marker_stack_df(cdm.lab_result, cdm.vital, cdm.demographic))


def age40_anchor(demographic: DataFrame) -> DataFrame:
    return demographic.filter(F.col("birth_date").isNotNull()) \
        .select("patid", F.add_months("birth_date", 480).alias("idx"))


def drug_class_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Antihypertensive, antidiabetic and lipid-lowering use from age 40 on, with a None/Single/Multi group."""
    cdm = Cdm(spark, data_dir)
    return drug_class_flags(cdm.prescribing, age40_anchor(cdm.demographic), "idx")


def midlife_marker_study(spark: SparkSession, data_dir: str, premature_age: int = 75) -> DataFrame:
    """Midlife marker panel with drug classes from the index age on and premature death (earliest reported death
    date at an age of ``premature_age`` crossed years or less)."""
    cdm = Cdm(spark, data_dir)
    panel = marker_panel_df(marker_stack_df(cdm.lab_result, cdm.vital, cdm.demographic))
    # Ages are years crossed, so the index age begins with its calendar year.
    index = panel.join(cdm.demographic.select("patid", "birth_date"), "patid") \
        .select("patid", F.make_date(F.year("birth_date") + F.col("index_age"), F.lit(1), F.lit(1)).alias("idx"))
    drugs = drug_class_flags(cdm.prescribing, index, "idx")
    death = resolve_death_dates(cdm.death).select("patid", "death_date_earliest") \
        .join(cdm.demographic.select("patid", "birth_date"), "patid") \
        .select("patid", F.when(years_crossed("birth_date", "death_date_earliest") <= premature_age, 1)
                .otherwise(0).alias("premat_dth"))
    out = panel.join(drugs, "patid", "left").join(death, "patid", "left")
    return out.withColumn("premat_dth", F.coalesce("premat_dth", F.lit(0)).cast("int"))


def midlife_prior_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients of the midlife panel with an elevated marker or a high-risk disease before their index age."""
    cdm = Cdm(spark, data_dir)
    stack = marker_stack_df(cdm.lab_result, cdm.vital, cdm.demographic)
    marker = stack.filter("high = 1").groupBy("patid").agg(F.min("age").alias("marker_age"))
    disease = cdm.diagnosis.filter(HIGH_RISK_DISEASE.matches("dx")).groupBy("patid") \
        .agg(F.min(F.coalesce("dx_date", "admit_date")).alias("first_dx")).join(cdm.demographic.select("patid", "birth_date"), "patid") \
        .select("patid", years_crossed("birth_date", "first_dx").alias("disease_age"))
    out = marker_panel_df(stack).select("patid", "index_age").join(marker, "patid", "left").join(disease, "patid", "left")
    for name in ("marker", "disease"):
        out = out.withColumn(f"prior_{name}", F.when(F.col(f"{name}_age") < F.col("index_age"), 1).otherwise(0))
    return out.select("patid", "index_age", "prior_marker", "prior_disease",
                      F.when(F.col("prior_marker") + F.col("prior_disease") == 0, 1).otherwise(0).alias("eligible"))


def uncontrolled_bp_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with uncontrolled blood pressure by three rules, with the rules that fired."""
    cdm = Cdm(spark, data_dir)
    hr = office_visit_readings(cdm.procedures, cdm.vital)
    htn = cdm.diagnosis.filter(HYPERTENSION.matches("dx")).select("patid").distinct().withColumn("_htn", F.lit(1))
    f = hr.groupBy("patid").agg(F.max(F.when(F.col("systolic") >= 160, 1).otherwise(0)).alias("rule_a"),
                                F.when(F.count_distinct("encounterid") >= 2, 1).otherwise(0).alias("rule_c"))
    f = f.join(htn, "patid", "left").withColumn("rule_b", F.coalesce("_htn", F.lit(0)))
    out = f.select("patid", F.col("rule_a").cast("int"), F.col("rule_b").cast("int"), F.col("rule_c").cast("int"))
    out = out.withColumn("n_rules", (F.col("rule_a") + F.col("rule_b") + F.col("rule_c")).cast("int"))
    return out.filter(F.col("n_rules") > 0)


def datamart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datamart profile as one long table (section, level, n_patients, n_rows, first_date, last_date):
    patients by sex, race and ethnicity; visits by type and admission year; date extremes per event
    table; long inpatient stays with creatinine above 4; inpatient stays of patients under 18 (a birth date
    after admission doesn't count); adult patients per BMI class."""
    cdm = Cdm(spark, data_dir)
    schema_cols = ["section", "level", "n_patients", "n_rows", "first_date", "last_date"]

    def shape(df: DataFrame) -> DataFrame:
        for c, t in (("n_patients", "long"), ("n_rows", "long"), ("first_date", "date"), ("last_date", "date")):
            if c not in df.columns:
                df = df.withColumn(c, F.lit(None).cast(t))
        return df.select(*[F.col(c).cast(t) for c, t in zip(schema_cols, ["string", "string", "long", "long", "date", "date"])])

    parts = []
    demo = cdm.demographic
    for var in ("sex", "race", "hispanic"):
        parts.append(shape(demo.groupBy(F.coalesce(F.col(var), F.lit("missing")).alias("level"))
                           .agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"))
                           .withColumn("section", F.lit(var))))
    enc = cdm.encounter
    parts.append(shape(enc.groupBy(F.concat_ws("|", F.coalesce("enc_type", F.lit("missing")),
                                                F.year("admit_date").cast("string")).alias("level"))
                       .agg(F.count_distinct("patid").alias("n_patients"), F.count_distinct("encounterid").alias("n_rows"))
                       .withColumn("section", F.lit("visit_type_year"))))
    for name, date_col in (("encounter", "admit_date"), ("diagnosis", "dx_date"), ("procedures", "px_date"),
                           ("lab_result", "result_date"), ("vital", "measure_date"), ("prescribing", "rx_order_date")):
        t = cdm.table(name)
        parts.append(shape(t.agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"),
                                 F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
                           .withColumn("section", F.lit("date_range")).withColumn("level", F.lit(name))))
    los = F.datediff("discharge_date", "admit_date")
    stays = enc.filter(F.col("enc_type").isin("IP", "EI") & (los >= 2)).select("encounterid", "patid")
    creat = cdm.lab_result.filter(F.col("lab_loinc").isin(list(CREATININE_LOINC)) & (F.col("result_num") > 4)
                                  & ~F.isnan("result_num")).select("encounterid")
    ls = stays.join(creat, "encounterid", "left_semi")
    parts.append(shape(ls.agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"))
                       .withColumn("section", F.lit("long_stay_high_creatinine")).withColumn("level", F.lit("all"))))
    parts.append(shape(young_inpatients(enc, demo).agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"),
                                 F.min("admit_date").alias("first_date"), F.max("admit_date").alias("last_date"))
                       .withColumn("section", F.lit("paediatric_admission")).withColumn("level", F.lit("all"))))
    bs = bmi_series_df(cdm.vital, demo)
    parts.append(shape(bs.groupBy(F.col("bmi_class").alias("level"))
                       .agg(F.count_distinct("patid").alias("n_patients"), F.count(F.lit(1)).alias("n_rows"))
                       .withColumn("section", F.lit("bmi_class"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
