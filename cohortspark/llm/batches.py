"""Helpers shared by the text operators: Arrow batches through Python code, and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that Python code holds at a time, whatever size Spark's own batches have.
BATCH_ROWS = 512


def map_rows(df: DataFrame, fn: Callable[..., dict], schema: str) -> DataFrame:
    """Run ``fn`` over the rows of ``df`` in small batches; it takes one Python list per column and
    returns the result's columns by name."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                out = fn(*(c.to_pylist() for c in part.columns))
                yield pa.RecordBatch.from_pydict(out, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return df.mapInArrow(run, schema)


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, the same ones on every run: those whose hashed key lies
    under a threshold. All rows when the table has no more than that."""
    n = df.count()
    if n <= rows:
        return df
    scale = 1 << 30
    return df.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(scale)) < F.lit(int(scale * rows / n)))


def fold(doc_id: Column, parts: int) -> Column:
    """Fold number of a document: the CRC-32 of its id, written as text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def keep_rows(df: DataFrame, column: str, fn: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of ``df``, all columns as they are, for which ``fn`` says true; it takes values of ``column``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                yield part.filter(pa.array(fn(part.column(where).to_pylist()), pa.bool_()))

    where = df.columns.index(column)
    return df.mapInArrow(run, df.schema)


def replace_column(df: DataFrame, column: str, fn: Callable[[list], list]) -> DataFrame:
    """``df`` with new values in ``column``, one for each old one, and all other columns as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                old = part.column(where)
                yield part.set_column(where, part.schema.field(where), pa.array(fn(old.to_pylist()), old.type))

    where = df.columns.index(column)
    return df.mapInArrow(run, df.schema)
