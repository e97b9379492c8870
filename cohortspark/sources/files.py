"""File sinks and sources: Parquet snapshots, CSV and pipe-delimited text with declared schemas.

Writes use ``mode('overwrite')`` so a rerun replaces a stage instead of appending to it; Spark's
file commit protocol publishes a folder only when every task has committed, so a job that stops
half-way leaves no partial output behind for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise a stage as a Parquet snapshot (replaced on rerun) and return the re-read table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", null_value: str = "NA") -> None:
    (df.write.mode("overwrite").option("header", True).option("sep", sep)
       .option("nullValue", null_value).option("emptyValue", '""').csv(path))


def read_delimited(spark, path: str, schema: T.StructType, sep: str = ",", null_value: str = "NA") -> DataFrame:
    """Read delimited text with a header against a declared schema; codes stay text."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("nullValue", null_value).option("mode", "FAILFAST").csv(path))
