"""Ordered per-subject scans that stay balanced when one subject holds a huge share of the rows.

A window ``PARTITION BY patid ORDER BY date`` sends all of one patient's rows to one task. These
helpers scan in two levels instead: first within (subject, date) segments, then over one summary
row per segment (a subject has at most a few thousand distinct dates), and join the carry-in
values back. The row-level work is partitioned by (subject, date), so a hot subject is spread over
as many tasks as it has dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward_backward(df: DataFrame, key: str, date_col: str, tiebreak: str, value: str,
                          out: str = "filled", source: str = "source") -> DataFrame:
    """Fill a missing value from the last earlier non-null value in (date, tiebreak) order, else the
    first later one. Adds ``out`` and ``source`` ('observed', 'forward', 'backward' or 'none')."""
    seg = [key, date_col]
    w_in = Window.partitionBy(*seg).orderBy(tiebreak)
    prev_in = F.last(value, ignorenulls=True).over(w_in.rowsBetween(Window.unboundedPreceding, -1))
    next_in = F.first(value, ignorenulls=True).over(w_in.rowsBetween(1, Window.unboundedFollowing))
    rows = df.withColumn("_prev_in", prev_in).withColumn("_next_in", next_in)
    present = F.when(F.col(value).isNotNull(), F.col(tiebreak))
    summ = df.groupBy(*seg).agg(F.max_by(value, present).alias("_seg_last"), F.min_by(value, present).alias("_seg_first"))
    w_seg = Window.partitionBy(key).orderBy(date_col)
    summ = summ.select(*seg,
                       F.last("_seg_last", ignorenulls=True).over(w_seg.rowsBetween(Window.unboundedPreceding, -1))
                       .alias("_carry_fwd"),
                       F.first("_seg_first", ignorenulls=True).over(w_seg.rowsBetween(1, Window.unboundedFollowing))
                       .alias("_carry_back"))
    j = rows.join(summ, seg)
    fwd = F.coalesce("_prev_in", "_carry_fwd")
    back = F.coalesce("_next_in", "_carry_back")
    filled = F.coalesce(F.col(value), fwd, back)
    src = (F.when(F.col(value).isNotNull(), "observed").when(fwd.isNotNull(), "forward")
           .when(back.isNotNull(), "backward").otherwise("none"))
    return j.withColumn(out, filled).withColumn(source, src) \
        .drop("_prev_in", "_next_in", "_carry_fwd", "_carry_back")


def interpolate_in_time(df: DataFrame, key: str, date_col: str, value: str, out: str = "filled", source: str = "source") -> DataFrame:
    """Fill a missing value (null, NaN or infinite) on the straight line in time between the subject's neighbouring values.

    A date's value is the mean of those measured on it, and it fills the other rows of the date. Adds ``out`` and ``source``
    ('observed', 'interpolated', or 'none' before the first and after the last value, and for rows without a date).
    """
    good = F.when(F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf")), F.col(value))
    days = df.filter(F.col(date_col).isNotNull()).groupBy(key, date_col).agg(F.avg(good).alias("_day"))
    known = F.when(F.col("_day").isNotNull(), F.struct(F.col(date_col).alias("at"), F.col("_day").alias("v")))
    w = Window.partitionBy(key).orderBy(date_col)
    days = days.select(key, date_col, "_day",
                       F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_a"),
                       F.first(known, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("_b"))
    a, b = F.col("_a.v"), F.col("_b.v")
    share = F.datediff(F.col(date_col), F.col("_a.at")) / F.datediff(F.col("_b.at"), F.col("_a.at"))
    line = F.least(F.greatest(a * (1 - share) + b * share, F.least(a, b)), F.greatest(a, b))  # rounding may not lead outside
    filled = F.coalesce(good, F.col("_day"), F.when(a.isNotNull() & b.isNotNull(), line))
    kind = F.when(good.isNotNull(), "observed").when(filled.isNotNull(), "interpolated").otherwise("none")
    return df.join(days, [key, date_col], "left").withColumn(out, filled).withColumn(source, kind).drop("_day", "_a", "_b")


def sequence_positions(df: DataFrame, key: str, date_col: str, tiebreak: str) -> DataFrame:
    """Position of each row in its subject's (date, tiebreak) order, rows on or before its date, and
    days since the previous row (0 within the same date, NULL for the first row)."""
    seg = [key, date_col]
    w_in = Window.partitionBy(*seg).orderBy(tiebreak)
    rows = df.withColumn("_pos_in", F.row_number().over(w_in))
    summ = df.groupBy(*seg).agg(F.count(F.lit(1)).alias("_n"))
    w_seg = Window.partitionBy(key).orderBy(date_col)
    summ = summ.select(*seg, "_n",
                       F.coalesce(F.sum("_n").over(w_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias("_before"),
                       F.lag(date_col).over(w_seg).alias("_prev_date"))
    j = rows.join(summ, seg)
    gap = F.when(F.col("_pos_in") > 1, F.lit(0)).otherwise(F.datediff(F.col(date_col), F.col("_prev_date")))
    return j.withColumn("seq_no", (F.col("_before") + F.col("_pos_in")).cast("long")) \
        .withColumn("upto_date", (F.col("_before") + F.col("_n")).cast("long")) \
        .withColumn("gap_days", gap.cast("int")) \
        .drop("_pos_in", "_n", "_before", "_prev_date")
