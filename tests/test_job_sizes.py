"""What large jobs read, and how they are cut into parts, so that neither tasks nor the driver are overburdened."""

from cohortspark.operators import cohort as C
from cohortspark.operators import glm
from cohortspark.plans import models, survival
from cohortspark.sources.cdm import Cdm


def test_stepwise_passes_read_written_rows(spark, sf001, monkeypatch):
    read, fit = [], glm.fit_glms

    def watched(df, *args, **kwargs):
        read.extend(df.inputFiles())
        return fit(df, *args, **kwargs)
    monkeypatch.setattr(glm, "fit_glms", watched)
    models.stepwise_aic(spark, sf001)
    assert read and all("/stage-" in f for f in read)


def test_cox_rows_are_joined_from_written_parts(spark, sf001):
    plan = survival.cox_data(Cdm(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Aggregate" not in plan


def test_survival_sums_up_cohort_patients_only(spark, sf001, monkeypatch):
    summed, resolve, last = [], C.resolve_death_dates, C.last_visit_on_or_before
    monkeypatch.setattr(C, "resolve_death_dates", lambda death: summed.append(death) or resolve(death))
    monkeypatch.setattr(C, "last_visit_on_or_before", lambda visits, end: summed.append(visits) or last(visits, end))
    cohort = C.als_cohort(Cdm(spark, sf001).diagnosis)
    survival.survival_data(Cdm(spark, sf001))
    assert len(summed) == 2 and all(df.count() and df.join(cohort, "patid", "left_anti").count() == 0 for df in summed)
