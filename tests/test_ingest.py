"""The extract loader: counts add up, and a rerun into the same folder rewrites instead of appending."""

import os
import tempfile

from cohortspark.sources.extract import load_extract


def test_rerun_gives_same_tables_and_counts(spark, odd):
    out = tempfile.mkdtemp(prefix="extract-")
    tables = ("lab_result", "encounter", "death")
    first = {r["table_name"]: r for r in load_extract(spark, odd, out, tables).collect()}
    n_first = {t: spark.read.parquet(os.path.join(out, "tables", t)).count() for t in tables}
    second = {r["table_name"]: r for r in load_extract(spark, odd, out, tables).collect()}
    n_second = {t: spark.read.parquet(os.path.join(out, "tables", t)).count() for t in tables}
    assert first == second and n_first == n_second
    for t, r in first.items():
        assert r["rows_read"] == r["rows_kept"] + r["rows_quarantined"] + r["rows_duplicate"]
        assert n_first[t] == r["rows_kept"]
    assert first["lab_result"]["rows_duplicate"] > 0
    q = spark.read.parquet(os.path.join(out, "quarantine", "encounter"))
    assert q.count() == first["encounter"]["rows_quarantined"]
    assert all(r["reasons"] for r in q.collect())
