"""Ingest job: load the raw extract into typed, validated tables for every later job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortspark.session import release_path
from cohortspark.sources.cdm import REQUIRED, SCHEMAS, TABLES
from cohortspark.sources.extract import MAX_DATE, MIN_DATE, load_extract


def _table_counts_sql(table: str) -> str:
    schema = SCHEMAS[table]
    conds = [f"{c} IS NULL" for c in REQUIRED.get(table, ())]
    for f in schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampNTZType)):
            conds.append(f"CAST({f.name} AS DATE) > DATE '{MAX_DATE}' OR CAST({f.name} AS DATE) < DATE '{MIN_DATE}'")
    if table == "encounter":
        conds.append("discharge_date < admit_date")
    bad = " OR ".join(f"coalesce({c}, false)" for c in conds) or "false"
    norm = ", ".join(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
                     if isinstance(f.dataType, T.DoubleType) else f.name for f in schema.fields)
    kept = "count(DISTINCT t)" if table == "lab_result" else "count(*)"
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS rows_read,
  (SELECT {kept} FROM (SELECT {norm} FROM {table} WHERE NOT ({bad})) t) AS rows_kept,
  (SELECT count(*) FROM {table} WHERE {bad}) AS rows_quarantined,
  (SELECT count(*) FROM {table} WHERE NOT ({bad})) - (SELECT {kept} FROM (SELECT {norm} FROM {table} WHERE NOT ({bad})) t)
    AS rows_duplicate"""


LOAD_CDM_EXTRACT_SQL = "\nUNION ALL\n".join(_table_counts_sql(t) for t in TABLES)


def load_cdm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load every table of the extract; one row of read/kept/quarantined/duplicate counts
    per table. Typed tables and quarantined rows (with reasons) are written under the warehouse."""
    return load_extract(spark, data_dir, release_path(spark, data_dir, "extract"))
