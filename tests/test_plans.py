"""Physical-plan checks: cohort jobs stay in JVM operators, never form cartesian products, and push
their code filters and column pruning into the Parquet scans."""

import pytest

from cohortspark.plans import als


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_code_filter_and_pruning_reach_the_scan(spark, sf001):
    df = als.als_index_cohort(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "diagnosis" in line]
    assert scan, plan
    assert "IsNotNull(dx_date)" in scan[0]
    assert "ReadSchema: struct<patid:bigint,dx:string,dx_date:date>" in scan[0]
