"""Delivery episodes and the singleton-delivery cohort.

Delivery diagnoses are collapsed to one event per patient and date, then grouped into episodes:
a new episode starts when the gap to the previous event exceeds 211 days (about seven months).
The window runs over distinct (patient, date) events, which are few per patient however many rows
a patient has, so a patient with a huge record does not make one task sort all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions.codes import clean_code, starts_with_any
from cohortspark.functions.dates import years_crossed
from cohortspark.operators.temporal import nearest
from cohortspark.plans.diabetes import adi_band, in_state_addresses
from cohortspark.sources.cdm import Cdm

EPISODE_GAP_DAYS = 211
# Delivery diagnoses for episode grouping: exact codes and code prefixes.
DELIVERY_EXACT = ("O80", "O82", "650")
DELIVERY_PREFIXES = ("Z37.0", "O60.1")

# Delivery-cohort code lists (ICD-10 and ICD-9). Outcome-of-delivery roots (vaginal or unspecified):
DELIVERY_ROOTS = ("O80", "O60", "O61", "O62", "O63", "O64", "O65", "O66", "O67", "O68", "O69", "O70", "O71",
                  "O72", "O73", "O74", "O75", "O76", "O77", "650", "660", "661", "662", "663", "664", "665")
# Caesarean delivery prefixes:
CAESAREAN_PREFIXES = ("O82", "669.7")
# Single live-born infant prefixes:
LIVE_BIRTH_PREFIXES = ("Z37.0", "V27.0")
# Exclusions on the delivery visit: previous caesarean, breech, multiple gestation or stillbirth.
EXCLUSION_PREFIXES = {
    "subsequent_caesarean": ("O34.21", "O66.41", "654.2"),
    "breech": ("O32.1", "O32.2", "652"),
    "multiple_or_stillbirth": ("Z37.1", "Z37.2", "Z37.3", "Z37.4", "Z37.5", "Z37.6", "Z37.7", "Z37.9", "651",
                               "V27.1", "V27.2", "V27.3", "V27.4", "V27.5", "V27.6", "V27.7", "V27.9"),
}

DELIVERY_EPISODES_SQL = """WITH ev AS (
  SELECT patid, coalesce(dx_date, admit_date) AS d, min(encounterid) AS enc FROM diagnosis
  WHERE upper(trim(dx)) IN ('O80', 'O82', '650') OR upper(trim(dx)) LIKE 'Z37.0%' OR upper(trim(dx)) LIKE 'O60.1%'
  GROUP BY patid, coalesce(dx_date, admit_date)),
g AS (
  SELECT *, CASE WHEN lag(d) OVER (PARTITION BY patid ORDER BY d) IS NULL
                   OR d - lag(d) OVER (PARTITION BY patid ORDER BY d) > 211 THEN 1 ELSE 0 END AS new_ep FROM ev),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY patid ORDER BY d ROWS UNBOUNDED PRECEDING) AS ep FROM g)
SELECT patid, CAST(ep AS INTEGER) AS deliv_order, min(d) AS deliv_date, arg_min(enc, d) AS encounterid,
       count(*) AS n_events
FROM e GROUP BY patid, ep"""


PREPREGNANCY_BMI_SQL = f"""WITH deliv AS (SELECT patid, deliv_order, deliv_date FROM ({DELIVERY_EPISODES_SQL})),
v AS (SELECT patid, measure_date, CASE WHEN NOT isnan(ht) THEN ht END AS ht, CASE WHEN NOT isnan(wt) THEN wt END AS wt,
             CASE WHEN NOT isnan(original_bmi) THEN original_bmi END AS original_bmi FROM vital),
h AS (SELECT patid, median(ht) AS ht FROM v GROUP BY patid),
w AS (SELECT patid, deliv_order, arg_min(wt, (-epoch(measure_date), wt)) AS wt FROM deliv JOIN v USING (patid)
      WHERE measure_date <= deliv_date - 270 AND wt IS NOT NULL GROUP BY ALL),
b AS (SELECT patid, deliv_order, arg_min(original_bmi, (-epoch(measure_date), original_bmi)) AS recorded FROM deliv JOIN v USING (patid)
      WHERE measure_date <= deliv_date - 270 AND original_bmi IS NOT NULL GROUP BY ALL)
SELECT patid, deliv_order, deliv_date, ht, wt, round(coalesce(recorded, CASE WHEN ht <> 0 THEN 703.0::DOUBLE * wt / (ht * ht) END)) AS bmi
FROM deliv LEFT JOIN h USING (patid) LEFT JOIN w USING (patid, deliv_order) LEFT JOIN b USING (patid, deliv_order)"""


def episodes(events: DataFrame, date_col: str, gap_days: int = EPISODE_GAP_DAYS, key: str = "patid",
             payload: str | None = None) -> DataFrame:
    """Number episodes per key: a new one starts at the first event and after any gap > ``gap_days``.
    ``events`` must hold one row per (key, date). Returns the rows with an ``episode`` column."""
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag(date_col).over(w)
    new = F.when(prev.isNull() | (F.datediff(F.col(date_col), prev) > gap_days), 1).otherwise(0)
    wcum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return events.withColumn("_new", new).withColumn("episode", F.sum("_new").over(wcum).cast("int")).drop("_new")


def delivery_episodes_df(diagnosis: DataFrame) -> DataFrame:
    code = clean_code("dx")
    rows = diagnosis.filter(code.isin(list(DELIVERY_EXACT)) | starts_with_any(code, DELIVERY_PREFIXES)) \
        .select("patid", "encounterid", F.coalesce("dx_date", "admit_date").alias("d"))
    ev = rows.groupBy("patid", "d").agg(F.min("encounterid").alias("enc"))
    ep = episodes(ev, "d")
    return ep.groupBy("patid", F.col("episode").alias("deliv_order")).agg(
        F.min("d").alias("deliv_date"), F.min_by("enc", "d").alias("encounterid"),
        F.count(F.lit(1)).alias("n_events"))


def delivery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery diagnoses grouped into episodes more than 211 days apart, numbered per patient."""
    return delivery_episodes_df(Cdm(spark, data_dir).diagnosis)


def bmi_sources(deliveries: DataFrame, vital: DataFrame, lag_days: int = 270) -> DataFrame:
    """(patid, deliv_order, recorded, wt, ht) per delivery: BMI and weight measured last up to ``lag_days``
    ahead of it (several on that day: the smallest), and the patient's median height at any time."""
    v = vital.select("patid", "measure_date", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("ht", "wt", "original_bmi")])
    anchors = deliveries.select("patid", "deliv_order", F.date_sub("deliv_date", lag_days).alias("until"))

    def last(column):
        return nearest(anchors, v.filter(F.col(column).isNotNull()), "patid", "until", "measure_date", [column], hi=0,
                       extra_order=[F.col(column)], anchor_keys=["deliv_order"]).select("patid", "deliv_order", column)
    ht = v.join(deliveries.select("patid").distinct(), "patid", "left_semi").groupBy("patid").agg(F.median("ht").alias("ht"))
    return anchors.join(last("original_bmi"), ["patid", "deliv_order"], "left").join(last("wt"), ["patid", "deliv_order"], "left") \
        .join(ht, "patid", "left").select("patid", "deliv_order", F.col("original_bmi").alias("recorded"), "wt", "ht")


# Recorded BMI, else the one from weight in pounds and height in inches.
BMI = "coalesce(recorded, 703.0D * wt / nullif(ht * ht, 0.0D))"


def prepregnancy_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """BMI before each pregnancy, to a whole number: the one recorded last at least 270 days ahead of the
    delivery, else computed from weight and height."""
    cdm = Cdm(spark, data_dir)
    deliveries = delivery_episodes_df(cdm.diagnosis).select("patid", "deliv_order", "deliv_date")
    return deliveries.join(bmi_sources(deliveries, cdm.vital), ["patid", "deliv_order"]) \
        .select("patid", "deliv_order", "deliv_date", "ht", "wt", F.round(F.expr(BMI)).alias("bmi"))


def delivery_cohort_study(spark: SparkSession, data_dir: str, since: str = "2014-01-01",
                          ages: tuple[int, int] = (10, 60), bmi_lag_days: int = 270) -> DataFrame:
    """Women's singleton live-birth deliveries of inpatient visits from ``since``, at ages 10–60, one row per
    episode: delivery order, mode (c = caesarean on any of the episode's first-visit codes, else v),
    age, race, ethnicity, pre-pregnancy BMI, and the deprivation band of the in-state address nearest the
    delivery. The BMI is the one recorded last up to ``bmi_lag_days`` ahead of delivery, else 703·wt/ht² from
    the last weight up to then and the patient's median height."""
    cdm = Cdm(spark, data_dir)
    dx = cdm.diagnosis.filter(F.col("enc_type").isin("EI", "IP")) \
        .select("patid", "encounterid", "dx_type", "admit_date", clean_code("dx").alias("c"))
    root = F.split_part(F.col("c"), F.lit("."), F.lit(1))
    outcome = dx.filter(root.isin(list(DELIVERY_ROOTS)) | starts_with_any(F.col("c"), CAESAREAN_PREFIXES)) \
        .select("patid", "encounterid", "dx_type", "admit_date",
                starts_with_any(F.col("c"), CAESAREAN_PREFIXES).cast("int").alias("csec"))
    live = dx.filter(starts_with_any(F.col("c"), LIVE_BIRTH_PREFIXES)).select("patid", "encounterid", "dx_type").distinct()
    excl_any = None
    for prefixes in EXCLUSION_PREFIXES.values():
        cond = starts_with_any(F.col("c"), prefixes)
        excl_any = cond if excl_any is None else (excl_any | cond)
    excluded = dx.filter(excl_any).select("patid", "encounterid").distinct()
    visits = outcome.join(live, ["patid", "encounterid", "dx_type"], "left_semi") \
        .filter(F.col("admit_date") >= F.lit(since).cast("date")) \
        .groupBy("patid", "encounterid", "admit_date").agg(F.max("csec").alias("csec"))
    per_day = visits.groupBy("patid", "admit_date").agg(F.min("encounterid").alias("encounterid"),
                                                          F.max("csec").alias("csec"))
    ep = episodes(per_day, "admit_date")
    first = ep.groupBy("patid", "episode").agg(
        F.min_by(F.struct("admit_date", "encounterid", "csec"), "admit_date").alias("f"))
    deliv = first.select("patid", F.col("episode").alias("deliv_order"), F.col("f.encounterid").alias("encounterid"),
                         F.col("f.admit_date").alias("deliv_date"),
                         F.when(F.col("f.csec") == 1, "c").otherwise("v").alias("deliv_method"))
    # Excluded deliveries go after numbering: they count in the order, and no later visit takes their place.
    deliv = deliv.join(excluded, ["patid", "encounterid"], "left_anti")
    demo = cdm.demographic.filter("sex = 'F'").select("patid", "birth_date", "race", "hispanic")
    deliv = deliv.join(demo, "patid").withColumn("age_at_deliv", years_crossed("birth_date", "deliv_date").cast("int")) \
        .filter(F.col("age_at_deliv").between(*ages))
    positive = {c: F.when(F.col(c) > 0, F.col(c)) for c in ("ht", "wt")}
    bmi = bmi_sources(deliv, cdm.vital.withColumns(positive), bmi_lag_days).select("patid", "deliv_order", F.expr(BMI).alias("bmi"))
    addr = nearest(deliv, in_state_addresses(cdm.address), "patid", "deliv_date", "address_period_start",
                   ["addressid", "fips_block_group_id_2020"], extra_order=[F.col("addressid")],
                   anchor_keys=["deliv_order"])
    adi = cdm.adi.select("geocodeid", "adi_staterank")
    area = addr.join(adi, F.col("fips_block_group_id_2020") == F.col("geocodeid")) \
        .select("patid", "deliv_order", "adi_staterank", adi_band(F.col("adi_staterank")).alias("adi_band"))
    out = deliv.join(bmi, ["patid", "deliv_order"], "left").join(area, ["patid", "deliv_order"], "left")
    return out.select("patid", "deliv_order", "encounterid", "deliv_date", "deliv_method", "age_at_deliv", "race",
                      "hispanic", "bmi", "adi_staterank", "adi_band")
