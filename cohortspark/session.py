"""Spark session helpers: recommended settings, output locations and lineage cuts.

The library never creates a session on its own inside an operator; callers pass one in.
``build_session`` is a convenience for scripts and tests.
"""

from __future__ import annotations

import atexit
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the cohort workloads: adaptive execution re-plans joins and
# coalesces small shuffle partitions, the skew-join rule splits a hot patient's partition,
# and a UTC session zone keeps date/time arithmetic free of daylight-saving shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "cohortspark",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    # Iterative jobs run many small executions; keep the driver's per-execution history short.
    conf["spark.sql.ui.retainedExecutions"] = "50"
    conf["spark.ui.retainedJobs"] = "100"
    conf["spark.ui.retainedStages"] = "100"
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Shared location for tables and exports: the session's warehouse directory, scheme included."""
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join((output_root(spark), *parts))


def release_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder of one data release: a rerun replaces it, and other releases have their own."""
    name = data_dir.rstrip("/")
    return output_path(spark, "releases", f"{name.split('/')[-1]}-{zlib.crc32(name.encode()):08x}", *parts)


def stage_folder(spark: SparkSession) -> str:
    """A new folder name for intermediate data in the folder that all executors share: the one in
    ``spark.checkpoint.dir``, else the session's checkpoint folder, else the warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() \
        or output_path(spark, "_stages")
    path = f"{base.rstrip('/')}/stage-{uuid.uuid4().hex}"
    if not _stages:
        atexit.register(_drop_at_exit)
    _stages[path] = spark
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet into a new ``stage_folder`` and reading it back.

    Iterative jobs (matching, chained imputation, bucketed scans) call this between stages so that a
    lost executor recomputes from the last written stage instead of from the first scan. Reading the
    files back also resets size statistics to the real file sizes; a plain RDD checkpoint keeps the
    estimate of the plan it replaced, which compounds over many rounds. The folder goes when the
    program ends, or earlier through ``drop_stages``.
    """
    path = stage_folder(df.sparkSession)
    df.write.mode("errorifexists").parquet(path)
    # The schema is given, so that a table without rows or columns of its own files reads back too.
    return df.sparkSession.read.schema(df.schema).parquet(path)


_stages: dict[str, SparkSession] = {}


def drop_stages(*frames: DataFrame) -> None:
    """Delete the stages behind ``frames``; without frames, all that this program has written."""
    wanted = {path for df in frames for f in df.inputFiles() for path in _stages if path.split("/")[-1] in f}
    for path in list(wanted if frames else _stages):
        spark = _stages.pop(path)
        jvm = spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _drop_at_exit() -> None:
    try:
        drop_stages()
    except Exception:  # the session has been stopped: its own clean-up decides about the folder
        pass
