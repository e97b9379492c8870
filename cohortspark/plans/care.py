"""Use of care: supply of medication over the first treatment year, hospital readmissions, young inpatients.

Overlapping orders and stays are merged by a running maximum of their ends. The window runs over one row
per patient and start date, so its partitions are bounded by the days of the record, however many rows a
patient has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.functions.codes import ANTIDIABETIC_CODES, ANTIHYPERTENSIVE_CODES, LIPID_LOWERING_CODES, clean_code
from cohortspark.functions.dates import fractional_years
from cohortspark.sources.cdm import Cdm

DRUG_CLASSES = {"AHD": ANTIHYPERTENSIVE_CODES, "ADD": ANTIDIABETIC_CODES, "LLD": LIPID_LOWERING_CODES}
INPATIENT = ("IP", "EI")

# --- DuckDB reference SQL -------------------------------------------------------------------

MEDICATION_ADHERENCE_SQL = """WITH o AS (
  SELECT patid, CASE left(rxnorm_cui, 3) WHEN '882' THEN 'AHD' WHEN '883' THEN 'ADD' ELSE 'LLD' END AS drug_class,
         coalesce(rx_start_date, rx_order_date) AS d, CAST(least(floor(rx_days_supply), 365) AS INTEGER) AS supply
  FROM prescribing
  WHERE rxnorm_cui IN ('882101', '882102', '882103', '882104', '882105', '883101', '883102', '883103', '883104',
                       '884101', '884102', '884103')
    AND isfinite(rx_days_supply) AND rx_days_supply >= 1 AND coalesce(rx_start_date, rx_order_date) IS NOT NULL),
f AS (SELECT patid, drug_class, min(d) AS first_start, count(*) AS n_orders FROM o GROUP BY ALL),
days AS (SELECT patid, drug_class, d + CAST(unnest(range(supply)) AS INTEGER) AS covered FROM o)
SELECT patid, drug_class, first_start, n_orders, count(DISTINCT covered) AS days_covered, count(DISTINCT covered) / 365 AS pdc
FROM f JOIN days USING (patid, drug_class) WHERE covered < first_start + 365 GROUP BY ALL"""

READMISSION_30_DAY_SQL = """WITH s AS (
  SELECT patid, admit_date AS a, discharge_date AS d FROM encounter WHERE enc_type IN ('IP', 'EI') AND discharge_date >= admit_date),
h AS (
  SELECT patid, a, lead(a) OVER (PARTITION BY patid ORDER BY a) AS next_admit
  FROM (SELECT DISTINCT patid, a FROM s WHERE NOT EXISTS (FROM s t WHERE t.patid = s.patid AND t.a < s.a AND t.d >= s.a)))
SELECT patid, h.a, max(s.d), count(*), next_admit, next_admit - max(s.d), CASE WHEN next_admit - max(s.d) <= 30 THEN 1 ELSE 0 END
FROM h JOIN s USING (patid) WHERE s.a >= h.a AND (next_admit IS NULL OR s.a < next_admit) GROUP BY patid, h.a, next_admit"""

PAEDIATRIC_ADMISSIONS_SQL = """SELECT encounterid, patid, admit_date, discharge_date, (admit_date - birth_date) / 365.25 AS age
FROM encounter JOIN demographic USING (patid)
WHERE enc_type IN ('IP', 'EI') AND admit_date >= birth_date AND (admit_date - birth_date) / 365.25 < 18"""

DIABETES_INCIDENCE_RATES_SQL = """WITH seen AS (SELECT patid, min(admit_date) AS f, max(admit_date) AS l FROM encounter GROUP BY patid),
onset AS (
  SELECT patid, min(coalesce(dx_date, admit_date)) AS o FROM diagnosis
  WHERE upper(trim(dx)) LIKE '250%' OR upper(trim(dx)) LIKE 'E11%' GROUP BY patid),
days AS (
  SELECT patid, o, f + CAST(unnest(range(1, least(l, coalesce(o, l)) - f + 1)) AS INTEGER) AS d FROM seen LEFT JOIN onset USING (patid))
SELECT CAST(year(d) AS INTEGER) AS cal_year, sex, count(*) FILTER (d = o) AS n_cases, count(*) / 365.25 AS person_years,
       1000 * count(*) FILTER (d = o) / (count(*) / 365.25) AS rate_per_1000
FROM days JOIN demographic USING (patid) GROUP BY ALL"""


# --- operators ------------------------------------------------------------------------------

def supply_coverage(orders: DataFrame, keys: list[str], start: str, supply: str, days: int = 365) -> DataFrame:
    """Per ``keys``: first start, number of orders, and the distinct days that any order covers within
    ``days`` days of the first start. ``supply`` is in whole days, from one on."""
    per_start = orders.groupBy(*keys, start).agg(F.max(F.least(supply, F.lit(days))).cast("int").alias("_supply"),
                                                 F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    out = per_start.withColumn("_from", F.datediff(start, F.min(start).over(whole))) \
        .withColumn("_to", F.least(F.col("_from") + F.col("_supply"), F.lit(days))) \
        .withColumn("_done", F.coalesce(F.max("_to").over(before), F.lit(0)))
    fresh = F.greatest(F.col("_to") - F.greatest("_from", "_done"), F.lit(0))
    return out.groupBy(*keys).agg(F.min(start).alias("first_start"), F.sum("_n").alias("n_orders"), F.sum(fresh).alias("days_covered"))


def hospitalisations(stays: DataFrame) -> DataFrame:
    """Stays (patid, admit_date, discharge_date) that share a calendar day, also through others, as one row."""
    per_day = stays.groupBy("patid", "admit_date").agg(F.max("discharge_date").alias("discharge_date"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("patid").orderBy("admit_date")
    until = F.max("discharge_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = per_day.withColumn("_new", F.when(F.col("admit_date") <= until, 0).otherwise(1))
    return begins.withColumn("_stay", F.sum("_new").over(w)).groupBy("patid", "_stay") \
        .agg(F.min("admit_date").alias("admit_date"), F.max("discharge_date").alias("discharge_date"), F.sum("_n").alias("n_stays")) \
        .drop("_stay")


def young_inpatients(encounter: DataFrame, demographic: DataFrame, under: int = 18) -> DataFrame:
    """Inpatient visits of patients below an age, with the age; a birth date after admission doesn't count."""
    return encounter.filter(F.col("enc_type").isin(*INPATIENT)).join(demographic.select("patid", "birth_date"), "patid") \
        .withColumn("age_at_admit", fractional_years("birth_date", "admit_date")) \
        .filter((F.col("age_at_admit") >= 0) & (F.col("age_at_admit") < under)) \
        .select("encounterid", "patid", "admit_date", "discharge_date", "age_at_admit")


def incidence_rates(observed: DataFrame, first: str, last: str, onset: str, by: list[str]) -> DataFrame:
    """New cases and person-years per calendar year and ``by``, from one row per subject: at risk are the days after ``first`` up to
    ``last`` or the ``onset``, whichever is earlier."""
    end = F.least(last, onset)  # the one that isn't null, if only one is
    years = F.explode(F.sequence(F.year(F.date_add(first, 1)), F.year(end))).alias("cal_year")
    rows = observed.filter(end > F.col(first)).select(*by, first, last, onset, end.alias("_end"), years)
    begin = F.greatest(F.date_add(first, 1), F.make_date("cal_year", F.lit(1), F.lit(1)))
    days = F.datediff(F.least("_end", F.make_date("cal_year", F.lit(12), F.lit(31))), begin) + 1
    case = F.coalesce((F.col(onset) == F.col("_end")) & (F.year(onset) == F.col("cal_year")), F.lit(False))
    sums = rows.groupBy("cal_year", *by).agg(F.sum(case.cast("long")).alias("n_cases"), (F.sum(days) / 365.25).alias("person_years"))
    return sums.withColumn("rate_per_1000", 1000 * F.col("n_cases") / F.col("person_years"))


# --- registered jobs ------------------------------------------------------------------------

def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the first treatment year that supply covers, per patient and drug class. Orders without a date
    or a finite supply of at least a day don't count."""
    drug_class = F.coalesce(*[F.when(F.col("rxnorm_cui").isin(*codes), name) for name, codes in DRUG_CLASSES.items()])
    orders = Cdm(spark, data_dir).prescribing.select(
        "patid", drug_class.alias("drug_class"), F.coalesce("rx_start_date", "rx_order_date").alias("start"), "rx_days_supply")
    # NaN sorts above infinity, so the upper bound leaves out both.
    orders = orders.filter("drug_class IS NOT NULL AND start IS NOT NULL AND rx_days_supply >= 1 AND rx_days_supply < double('infinity')")
    return supply_coverage(orders, ["patid", "drug_class"], "start", "rx_days_supply") \
        .withColumn("pdc", F.col("days_covered") / 365)


def readmission_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalisations with the patient's next one, and whether it begins within 30 days of discharge."""
    stays = Cdm(spark, data_dir).encounter.filter(F.col("enc_type").isin(*INPATIENT) & (F.col("discharge_date") >= F.col("admit_date")))
    following = F.lead("admit_date").over(Window.partitionBy("patid").orderBy("admit_date"))
    out = hospitalisations(stays).withColumn("next_admit", following) \
        .withColumn("days_to_next", F.datediff("next_admit", "discharge_date"))
    return out.withColumn("readmit_30d", F.when(F.col("days_to_next") <= 30, 1).otherwise(0))


def paediatric_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inpatient admissions of patients under 18, with age at admission."""
    cdm = Cdm(spark, data_dir)
    return young_inpatients(cdm.encounter, cdm.demographic)


def diabetes_incidence_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """New diabetes cases per 1,000 person-years by calendar year and sex. Patients are observed from their first to their last visit."""
    cdm = Cdm(spark, data_dir)
    seen = cdm.encounter.groupBy("patid").agg(F.min("admit_date").alias("first_visit"), F.max("admit_date").alias("last_visit"))
    code = clean_code("dx")
    onset = cdm.diagnosis.filter(code.startswith("250") | code.startswith("E11")).groupBy("patid").agg(F.min(F.coalesce("dx_date", "admit_date")).alias("onset"))
    observed = seen.join(onset, "patid", "left").join(cdm.demographic.select("patid", "sex"), "patid")
    return incidence_rates(observed, "first_visit", "last_visit", "onset", ["sex"])
