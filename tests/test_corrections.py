"""Rules of the studies on a few rows made up for the test, and outputs of two releases side by side."""

import datetime as dt

import numpy as np
import pytest
from conftest import duck
from pyspark.errors import AnalysisException

from cohortspark.operators.hypothesis import kendall_tau_b
from cohortspark.operators.ranks import quantiles
from cohortspark.plans import als, care, culture, delivery, markers, patients
from cohortspark.sources.cdm import SCHEMAS, read_table

D = dt.date


@pytest.fixture()
def release(spark, tmp_path):
    """Writes a release whose tables hold the given rows and are otherwise empty."""
    def write(**tables):
        for name, schema in SCHEMAS.items():
            rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write


def test_deliveries_are_numbered_before_exclusions(spark, release):
    def visit(patid, enc, day, *codes):
        return [{"diagnosisid": enc * 10 + i, "patid": patid, "encounterid": enc, "enc_type": "IP", "admit_date": day, "dx": c, "dx_type": "10"}
                for i, c in enumerate(codes)]
    root, live = delivery.DELIVERY_ROOTS[0], delivery.LIVE_BIRTH_PREFIXES[0]
    excluded = next(iter(delivery.EXCLUSION_PREFIXES.values()))[0]
    dx = visit(1, 1, D(2015, 1, 1), root, live, excluded) + visit(1, 2, D(2015, 1, 9), root, live) \
        + visit(1, 3, D(2017, 1, 1), root, live) + visit(2, 4, D(2017, 1, 1), root, live)
    people = [{"patid": 1, "birth_date": D(1990, 1, 1), "sex": "F"}, {"patid": 2, "birth_date": D(1990, 1, 1), "sex": "M"}]
    got = delivery.delivery_cohort_study(spark, release(diagnosis=dx, demographic=people)).collect()
    assert [(r.patid, r.deliv_order, r.encounterid) for r in got] == [(1, 2, 3)]


def test_prepregnancy_bmi_from_height_and_weight(spark, release):
    dx = [{"diagnosisid": i, "patid": 1, "encounterid": 1, "enc_type": "IP", "admit_date": D(2017, 1, 1), "dx": c, "dx_type": "10"}
          for i, c in enumerate((delivery.DELIVERY_ROOTS[0], delivery.LIVE_BIRTH_PREFIXES[0]))]
    vital = [{"vitalid": i, "patid": 1, "measure_date": day, "ht": ht, "wt": wt} for i, (day, ht, wt) in enumerate(
        [(D(2015, 1, 1), 60.0, 140.0), (D(2016, 1, 1), 0.0, 150.0), (D(2016, 12, 1), 64.0, 200.0)])]
    people = [{"patid": 1, "birth_date": D(1990, 1, 1), "sex": "F"}]
    got = delivery.delivery_cohort_study(spark, release(diagnosis=dx, vital=vital, demographic=people)).collect()
    assert [r.bmi for r in got] == [pytest.approx(703 * 150 / 62 ** 2)]


def test_comorbidity_flags_add_up_to_the_number_of_groups(spark, sf001):
    flags = als.comorbidity_flags(spark, sf001).selectExpr("patid", " + ".join(als.CHARLSON_GROUPS) + " AS n")
    want = als.comorbidity_index(spark, sf001).select("patid", "n_groups")
    got = dict(map(tuple, flags.collect()))
    assert got == dict(map(tuple, want.collect())) and sum(got.values()) > 0


def test_profile_counts_admissions_under_eighteen(spark, release):
    people = [{"patid": i, "birth_date": day} for i, day in ((1, D(2005, 1, 1)), (2, D(1980, 1, 1)), (3, D(2030, 1, 1)))]
    visits = [{"encounterid": 10 * p + i, "patid": p, "enc_type": kind, "admit_date": D(2015, 1, 1)}
              for p in (1, 2, 3) for i, kind in enumerate(("IP", "EI", "AV"))]
    got = markers.datamart_profile(spark, release(demographic=people, encounter=visits)).filter("section = 'paediatric_admission'").first()
    assert (got.n_patients, got.n_rows) == (1, 2)


def test_midlife_drugs_count_from_the_index_age(spark, odd):
    study = markers.midlife_marker_study(spark, odd).select("patid", "index_age", "ahd_ind").toPandas()
    codes = ", ".join(f"'{c}'" for c in markers.DRUG_CLASSES["ahd_ind"])
    want = duck(odd).sql(f"""SELECT patid, index_age, coalesce(bool_or(year(coalesce(rx_start_date, rx_order_date)) - year(birth_date) >= index_age), false)::int
        FROM study JOIN demographic USING (patid) LEFT JOIN (FROM prescribing WHERE rxnorm_cui IN ({codes})) USING (patid) GROUP BY ALL""").fetchall()
    assert sorted(want) == sorted(study.itertuples(index=False, name=None)) and len(want) > 0


def test_kendall_tau_with_millions_of_ties(spark):
    rows = spark.range(3_000_000).selectExpr("CASE WHEN id < 10 THEN id ELSE 10 END AS x", "CASE WHEN id < 10 THEN id ELSE 10 END AS y")
    assert kendall_tau_b(rows, "x", "y").first()["tau_b"] == pytest.approx(1.0)


def test_outputs_of_two_releases_stay_apart(spark, sf001, odd):
    first = patients.patient_analytic_table(spark, sf001)
    n = first.count()
    patients.patient_analytic_table(spark, odd)
    assert first.count() == n


def test_supply_days_count_once_within_the_first_year(spark, release):
    orders = [(1, D(2020, 1, 1), 30.9), (1, D(2020, 1, 20), 30.0), (1, D(2020, 12, 25), 90.0), (1, D(2021, 2, 1), 30.0), (1, D(2020, 3, 1), float("nan")),
              (1, D(2020, 3, 1), float("inf")), (1, D(2020, 3, 1), 0.5), (1, D(2020, 3, 1), None), (2, D(2020, 1, 1), 1e12)]
    rx = [{"prescribingid": i, "patid": p, "rxnorm_cui": "882101", "rx_order_date": day, "rx_days_supply": n} for i, (p, day, n) in enumerate(orders)]
    got = {r.patid: (r.drug_class, r.first_start, r.n_orders, r.days_covered) for r in care.medication_adherence(spark, release(prescribing=rx)).collect()}
    assert got == {1: ("AHD", D(2020, 1, 1), 4, 49 + 6), 2: ("AHD", D(2020, 1, 1), 1, 365)}


def test_stays_that_share_a_day_are_one_hospitalisation(spark, release):
    day = D(2020, 1, 1).toordinal()
    stays = [(0, 5), (5, 7), (8, 9), (9, 9), (100, 120), (101, 102), (110, 121), (130, 129)]
    visits = [{"encounterid": i, "patid": 1, "enc_type": "IP", "admit_date": D.fromordinal(day + a), "discharge_date": D.fromordinal(day + b)}
              for i, (a, b) in enumerate(stays)]
    got = care.readmission_30_day(spark, release(encounter=visits)).orderBy("admit_date").collect()
    assert [((r.admit_date.toordinal() - day), r.discharge_date.toordinal() - day, r.n_stays, r.days_to_next, r.readmit_30d) for r in got] == \
        [(0, 7, 2, 1, 1), (8, 9, 2, 91, 0), (100, 121, 3, None, 0)]


def test_attrition_of_an_empty_release_has_zeros(spark, release):
    assert [tuple(r)[2:] for r in culture.cohort_attrition(spark, release()).orderBy("step").collect()] == [(0, 0, 0)] * 4


def test_race_columns_do_not_depend_on_the_data(spark, release):
    people = [{"patid": i, "race": r} for i, r in enumerate(("01", "UN", None, "x"))]
    got = patients.one_hot_encoding(spark, release(demographic=people)).orderBy("patid").collect()
    assert len(got[0]) == 10 and [sum(r[1:]) if r[1] is not None else None for r in got] == [0, 1, None, None]


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.range(1).withColumnRenamed("id", "patid").write.parquet(str(tmp_path / "demographic.parquet"))
    with pytest.raises(AnalysisException, match="birth_date"):
        read_table(spark, str(tmp_path), "demographic")


def test_quantiles_over_buckets(spark):
    values = [5.0, 1.0, 1.0, 1.0, 9.5, 2.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert quantiles(rows, "v", [0, 0.25, 0.5, 0.9, 1]).first()["q"] == pytest.approx(np.quantile(values[:-1], [0, 0.25, 0.5, 0.9, 1]))
    assert quantiles(rows.filter("v > 10"), "v", [0.5]).first()["q"] == [None]
