"""Data-quality operators: grain checks, rule audits, outlier fences and missingness.

Statistics that define a fence (quartiles, mean and SD) are computed once per group as a small
aggregate and joined back; global scalars are fetched as one row. No operator sorts or windows the
whole table in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.session import checkpoint


def is_missing(df: DataFrame, c: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    dt = df.schema[c].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def present(df: DataFrame, c: str) -> Column:
    return ~is_missing(df, c)


def key_text(cols: Sequence[str]) -> Column:
    """Key values as text joined by '|', NULL as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def repeated_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """One row per key value occurring more than once: rows, distinct whole-row versions, conflict flag.
    Keys alone are counted first; whole rows are compared only for those that repeat."""
    again = checkpoint(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*keys))
    versions = join_null_safe(df, again, keys, "left_semi").groupBy(*keys, F.struct(*df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    agg = versions.groupBy(*keys).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return agg.filter(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
        F.col("n_rows").cast("long"), F.col("n_versions").cast("long"),
        F.when(F.col("n_versions") > 1, 1).otherwise(0).alias("conflict"))


def rule_counts(df: DataFrame, table_name: str, rules: dict[str, tuple[str, Column]]) -> DataFrame:
    """Rows checked and flagged per rule, in one aggregate. ``rules``: name → (tested column, condition)."""
    aggs = []
    for name, (col, cond) in rules.items():
        ok = present(df, col)
        aggs.append(F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias(f"{name}__checked"))
        aggs.append(F.sum(F.when(ok & F.coalesce(cond, F.lit(False)), 1).otherwise(0)).cast("long")
                    .alias(f"{name}__flagged"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"{n}__checked").alias("n_checked"),
                                         F.col(f"{n}__flagged").alias("n_flagged")) for n in rules]))
    return wide.select(stack.alias("r")).select("r.rule", F.lit(table_name).alias("table_name"),
                                                  F.coalesce("r.n_checked", F.lit(0)).alias("n_checked"),
                                                  F.coalesce("r.n_flagged", F.lit(0)).alias("n_flagged"))


def null_flagged(df: DataFrame, rules: dict[str, tuple[str, Column]]) -> DataFrame:
    """Copy of ``df`` with every flagged value set to NULL."""
    by_col: dict[str, list[Column]] = {}
    for col, cond in rules.values():
        by_col.setdefault(col, []).append(F.coalesce(cond, F.lit(False)))
    out = df
    for col, conds in by_col.items():
        bad = conds[0]
        for c in conds[1:]:
            bad = bad | c
        out = out.withColumn(col, F.when(bad, F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col)))
    return out


def quartile_fences(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Per group: interpolated Q1, Q3 and the Tukey fences Q1 − k·IQR and Q3 + k·IQR."""
    v = df.filter(present(df, value))
    q = v.groupBy(*by).agg(F.percentile(value, [0.25, 0.75]).alias("_q"))
    q = q.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("lower_fence", F.col("q1") - k * iqr).withColumn("upper_fence", F.col("q3") + k * iqr)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys where NULL matches NULL (a NULL group is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def scalar_stats(df: DataFrame, *aggs: Column) -> dict:
    """A handful of global statistics as Python values (one aggregate row)."""
    return df.agg(*aggs).first().asDict()
