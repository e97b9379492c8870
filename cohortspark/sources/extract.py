"""Load a raw clinical extract into typed, validated tables.

Each table is read against its declared schema (codes stay text), NaN in floating columns becomes
NULL, and rows that break a promise are quarantined with their reasons: a NULL in a never-null
column, a date after the extract's end or before 1900, or a visit discharged before admission.
Exact repeated lab rows keep one copy. Every output folder is written with ``overwrite``, one
folder per table, so a rerun after a stop rewrites each table whole and never appends twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.sources.cdm import REQUIRED, SCHEMAS, TABLES, read_table

MIN_DATE, MAX_DATE = "1900-01-01", "2025-12-31"
DEDUPLICATE = ("lab_result",)


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(F.isnan(f.name), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def quarantine_reasons(df: DataFrame, table: str, min_date: str = MIN_DATE, max_date: str = MAX_DATE) -> Column:
    """Array of reasons a row is rejected (empty when it is kept)."""
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED.get(table, ())]
    lo, hi = F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            d = F.to_date(F.col(f.name))
            reasons.append(F.when((d > hi) | (d < lo), F.lit(f"date_out_of_range_{f.name}")))
    if table == "encounter":
        reasons.append(F.when(F.col("discharge_date") < F.col("admit_date"), F.lit("discharge_before_admit")))
    return F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>")


def load_table(spark: SparkSession, raw_dir: str, table: str, out_dir: str) -> DataFrame:
    """Validate one table, write its kept rows and quarantined rows, return its one-row count summary."""
    df = _nan_to_null(read_table(spark, raw_dir, table))
    tagged = df.withColumn("_reasons", quarantine_reasons(df, table)).persist(StorageLevel.DISK_ONLY)
    bad = tagged.filter(F.size("_reasons") > 0)
    good = tagged.filter(F.size("_reasons") == 0).drop("_reasons")
    kept = good.dropDuplicates() if table in DEDUPLICATE else good
    kept.write.mode("overwrite").parquet(f"{out_dir}/tables/{table}")
    bad.select(F.lit(table).alias("table_name"), F.concat_ws(",", "_reasons").alias("reasons"),
               F.to_json(F.struct(*df.columns)).alias("row")) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine/{table}")
    n_kept = spark.read.parquet(f"{out_dir}/tables/{table}").count()
    counts = tagged.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.sum((F.size("_reasons") > 0).cast("long")).alias("rows_quarantined")).first()
    read, quarantined = counts["rows_read"], counts["rows_quarantined"] or 0
    tagged.unpersist()
    return spark.createDataFrame([(table, read, n_kept, quarantined, read - n_kept - quarantined)],
                                 "table_name string, rows_read long, rows_kept long, rows_quarantined long, "
                                 "rows_duplicate long")


def load_extract(spark: SparkSession, raw_dir: str, out_dir: str, tables=TABLES) -> DataFrame:
    """Load every table of an extract; returns one row of counts per table."""
    parts = [load_table(spark, raw_dir, t, out_dir) for t in tables if t in SCHEMAS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
