"""Declared schemas and loaders for the clinical common-data-model extract.

Codes are strings (leading zeros matter) and ids are longs; nothing is inferred. ``Cdm`` gives
lazy, column-pruned access to the tables of one data release, so a job names a release folder
once and every table read is a Parquet scan whose filters and projections Catalyst pushes down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _F, _I, _TS = (T.StringType(), T.LongType(), T.DateType(), T.DoubleType(),
                           T.IntegerType(), T.TimestampNTZType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "demographic": _schema(("patid", _L), ("birth_date", _D), ("sex", _S), ("race", _S), ("hispanic", _S)),
    "encounter": _schema(("encounterid", _L), ("patid", _L), ("enc_type", _S), ("admit_date", _D),
                         ("admit_time", _S), ("discharge_date", _D), ("admitting_source", _S),
                         ("facility_type", _S), ("facility_location", _S), ("facilityid", _S),
                         ("discharge_disposition", _S), ("discharge_status", _S), ("drg", _S)),
    "diagnosis": _schema(("diagnosisid", _L), ("patid", _L), ("encounterid", _L), ("enc_type", _S),
                         ("admit_date", _D), ("dx", _S), ("dx_type", _S), ("dx_date", _D),
                         ("dx_source", _S), ("dx_origin", _S), ("pdx", _S)),
    "procedures": _schema(("proceduresid", _L), ("patid", _L), ("encounterid", _L), ("enc_type", _S),
                          ("admit_date", _D), ("px", _S), ("px_type", _S), ("px_date", _D), ("px_source", _S)),
    "lab_result": _schema(("lab_result_cm_id", _L), ("patid", _L), ("encounterid", _L), ("lab_loinc", _S),
                          ("raw_lab_name", _S), ("lab_order_date", _D), ("specimen_date", _D),
                          ("specimen_time", _S), ("result_date", _D), ("result_time", _S),
                          ("result_qual", _S), ("result_num", _F), ("result_unit", _S)),
    "vital": _schema(("vitalid", _L), ("patid", _L), ("encounterid", _L), ("measure_date", _D),
                     ("measure_time", _S), ("vital_source", _S), ("ht", _F), ("wt", _F),
                     ("original_bmi", _F), ("systolic", _F), ("diastolic", _F), ("smoking", _S)),
    "prescribing": _schema(("prescribingid", _L), ("patid", _L), ("encounterid", _L), ("rxnorm_cui", _S),
                           ("raw_rx_med_name", _S), ("rx_order_date", _D), ("rx_start_date", _D),
                           ("rx_end_date", _D), ("rx_dose_ordered", _F), ("rx_dose_ordered_unit", _S),
                           ("rx_quantity", _F), ("rx_refills", _F), ("rx_days_supply", _F),
                           ("rx_frequency", _S), ("rx_dose_form", _S)),
    "obs_clin": _schema(("obsclinid", _L), ("patid", _L), ("encounterid", _L), ("obsclin_date", _D),
                        ("obsclin_code", _S), ("obsclin_type", _S), ("raw_obsclin_name", _S),
                        ("obsclin_result_text", _S), ("obsclin_result_num", _F), ("obsclin_result_unit", _S)),
    "death": _schema(("patid", _L), ("death_date", _TS), ("death_date_impute", _S), ("death_source", _S),
                     ("death_match_confidence", _S)),
    "address": _schema(("addressid", _L), ("patid", _L), ("address_use", _S), ("address_type", _S),
                       ("address_preferred", _S), ("address_state", _S), ("address_zip5", _S),
                       ("address_period_start", _D), ("address_period_end", _D),
                       ("fips_block_group_id_2020", _S), ("fips_tract_id_2020", _S)),
    "adi": _schema(("geocodeid", _S), ("adi_natrank", _S), ("adi_staterank", _S)),
    "cci_ref": _schema(("code", _S), ("code_type", _S), ("code_grp", _S), ("score", _I)),
}

# Columns each table promises never to be null; the extract loader quarantines rows that break it.
REQUIRED: dict[str, tuple[str, ...]] = {
    "demographic": ("patid",),
    "encounter": ("encounterid", "patid", "admit_date"),
    "diagnosis": ("diagnosisid", "patid", "encounterid", "admit_date", "dx"),
    "procedures": ("proceduresid", "patid", "encounterid", "admit_date", "px"),
    "lab_result": ("lab_result_cm_id", "patid"),
    "vital": ("vitalid", "patid", "measure_date"),
    "prescribing": ("prescribingid", "patid"),
    "obs_clin": ("obsclinid", "patid"),
    "death": ("patid",),
    "address": ("addressid", "patid"),
    "adi": ("geocodeid",),
    "cci_ref": ("code", "code_type", "code_grp", "score"),
}

TABLES = tuple(SCHEMAS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of a release folder, conformed to its declared schema. A missing column is an error."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]) if name in SCHEMAS else df


class Cdm:
    """Lazy accessor for the tables of one release: ``Cdm(spark, path).diagnosis``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
