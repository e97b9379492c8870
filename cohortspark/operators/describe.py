"""Descriptive statistics and the data behind charts, computed as Spark aggregates.

Every operator reduces rows to per-group moments, exact percentiles, per-value counts or bins;
only those small summaries are combined further. Charts are not drawn: each function returns the
table a chart would be drawn from.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.distributions import norm_pdf_col, norm_ppf, norm_ppf_col
from cohortspark.operators import ranks as R
from cohortspark.operators.quality import join_null_safe, present


def _level(c: str, missing: str | None) -> Column:
    return F.coalesce(F.col(c), F.lit(missing)) if missing is not None else F.col(c)


def frequency(df: DataFrame, cols: Sequence[str], distinct_on: str | None = None, missing: str | None = None
              ) -> DataFrame:
    """Counts and shares per value of each variable (long form: variable, value, n, share)."""
    parts = []
    cnt = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    total_expr = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    total = df.agg(total_expr.alias("t")).first()["t"]
    for c in cols:
        g = df.groupBy(_level(c, missing).alias("value")).agg(cnt.alias("n"))
        parts.append(g.select(F.lit(c).alias("variable"), "value", "n", (F.col("n") / F.lit(total)).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def crosstab(df: DataFrame, row: str, col: str, distinct_on: str | None = None, missing: str | None = None
             ) -> DataFrame:
    """Cell counts with shares of the total, of the row and of the column (non-empty cells)."""
    cnt = F.count_distinct(distinct_on) if distinct_on else F.count(F.lit(1))
    base = df.select(_level(row, missing).alias(row), _level(col, missing).alias(col),
                     *( [F.col(distinct_on)] if distinct_on else []))
    cells = base.groupBy(row, col).agg(cnt.alias("n"))
    rows = base.groupBy(row).agg(cnt.alias("_rn"))
    cols = base.groupBy(col).agg(cnt.alias("_cn"))
    total = base.agg(cnt.alias("t")).first()["t"]
    j = join_null_safe(join_null_safe(cells, rows, [row]), cols, [col])
    return j.select(row, col, "n", (F.col("n") / F.lit(total)).alias("share_total"),
                    (F.col("n") / F.col("_rn")).alias("share_row"), (F.col("n") / F.col("_cn")).alias("share_col"))


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, missing, mean, variance, SD, min, quartiles (interpolated), max, IQR and mode per group."""
    ok = present(df, value)
    v = F.when(ok, F.col(value))
    g = df.groupBy(*by).agg(
        F.count(v).alias("n"), F.sum((~ok).cast("long")).alias("n_missing"), F.avg(v).alias("mean"),
        F.var_samp(v).alias("variance"), F.stddev_samp(v).alias("sd"), F.min(v).alias("min"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("_q"), F.max(v).alias("max"),
        F.mode(v, True).alias("mode"))
    return g.select(*by, "n", "n_missing", "mean", "variance", "sd", "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max",
                    (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"), "mode")


def shape(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skewness m3/m2^1.5 and kurtosis m4/m2² (normal = 3) per column, population moments."""
    parts = []
    for c in cols:
        v = df.filter(present(df, c))
        parts.append(v.agg(F.lit(c).alias("column_name"), F.count(c).alias("n"), F.skewness(c).alias("skewness"),
                           (F.kurtosis(c) + 3).alias("kurtosis")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(df: DataFrame, value: str, width: float) -> DataFrame:
    """Counts per left-closed bin [k·w, (k+1)·w), density n/(N·w) and the fitted normal density at
    the bin centre (mean and sample SD of all values)."""
    v = df.filter(present(df, value)).select(value)
    s = v.agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"), F.stddev_samp(value).alias("sd")).first()
    lo = (F.floor(F.col(value) / width) * width).cast("double")
    g = v.groupBy(lo.alias("bin_lo")).agg(F.count(F.lit(1)).alias("n"))
    centre = (F.col("bin_lo") + width / 2.0 - F.lit(s["m"])) / F.lit(s["sd"])
    return g.select("bin_lo", "n", (F.col("n") / F.lit(s["n"] * width)).alias("density"),
                    (norm_pdf_col(centre) / F.lit(s["sd"])).alias("normal"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values inside the fences) and outlier count per group."""
    v = df.filter(present(df, value))
    q = v.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - k * (F.col("q3") - F.col("q1"))) \
        .withColumn("_hi", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    j = join_null_safe(v.select(*by, value), q.select(*by, "_lo", "_hi"), by)
    x = F.col(value)
    w = j.groupBy(*by).agg(F.min(F.when(x >= F.col("_lo"), x)).alias("lower_whisker"),
                           F.max(F.when(x <= F.col("_hi"), x)).alias("upper_whisker"),
                           F.sum(((x < F.col("_lo")) | (x > F.col("_hi"))).cast("long")).alias("n_out"))
    out = join_null_safe(q, w, by)
    return out.select(*by, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_out")


def kernel_density(df: DataFrame, value: str, by: Sequence[str], grid: int = 512, fine: int = 511 * 16 + 1
                   ) -> DataFrame:
    """Gaussian kernel density with bandwidth 0.9·min(sd, IQR/1.34)·n^(−1/5) on ``grid`` points from
    min − 3h to max + 3h. Values are first linearly binned onto a fine grid per group (one row per
    occupied fine bin), so the kernel sum costs fine-bins × grid per group whatever the row count."""
    v = df.filter(present(df, value)).select(*by, value)
    st = v.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_sd"),
                            F.percentile(value, [0.25, 0.75]).alias("_q"), F.min(value).alias("_min"),
                            F.max(value).alias("_max"))
    h = F.lit(0.9) * F.least(F.col("_sd"), (F.col("_q")[1] - F.col("_q")[0]) / 1.34) * F.pow(F.col("_n"), -0.2)
    st = st.withColumn("_h", h).withColumn("_lo", F.col("_min") - 3 * F.col("_h")) \
        .withColumn("_step", (F.col("_max") + 3 * F.col("_h") - F.col("_lo")) / (fine - 1))
    j = v.join(st.select(*by, "_lo", "_step"), list(by))
    pos = (F.col(value) - F.col("_lo")) / F.col("_step")
    k0 = F.floor(pos).cast("long")
    frac = pos - k0
    binned = j.select(*by, F.explode(F.array(F.struct(k0.alias("k"), (1 - frac).alias("w")),
                                             F.struct((k0 + 1).alias("k"), frac.alias("w")))).alias("b"))
    bins = binned.groupBy(*by, F.col("b.k").alias("k")).agg(F.sum("b.w").alias("w")).filter(F.col("w") > 0)
    ratio = (fine - 1) // (grid - 1)
    spark = df.sparkSession
    points = spark.range(grid).select(F.col("id").cast("int").alias("point"))
    # Every group gets the ``grid`` evaluation points (a table of known, fixed size).
    gp = st.select(*by, "_n", "_h", "_lo", "_step").join(F.broadcast(points), F.lit(True))
    gp = gp.withColumn("x", F.col("_lo") + F.col("point") * ratio * F.col("_step"))
    # Grid points × occupied fine bins within a group: bounded by grid·fine, not by the row count.
    kk = gp.join(bins, list(by))
    u = (F.col("x") - (F.col("_lo") + F.col("k") * F.col("_step"))) / F.col("_h")
    dens = kk.groupBy(*by, "point", "x", "_n", "_h").agg(F.sum(F.col("w") * F.exp(-0.5 * u * u)).alias("_s"))
    return dens.select(*by, "point", "x",
                       (F.col("_s") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def qq_points(df: DataFrame, value: str, key: str) -> DataFrame:
    """Normal Q-Q data: i-th smallest value against Φ⁻¹((i − a)/(n + 1 − 2a)); the line through the
    quartiles. Positions come from bucketed prefix sums in the order of value and ``key``, not from a global
    sort, so rows that share a value spread over buckets."""
    v = df.filter(present(df, value)).select(F.struct(value, key).alias("_at"), F.lit(1).alias("_one"))
    n, (q1, q3) = v.count(), R.quantiles(df.filter(present(df, value)), value, [0.25, 0.75]).first()["q"]
    a = 3.0 / 8.0 if n <= 10 else 0.5
    z1, z3 = norm_ppf(0.25), norm_ppf(0.75)
    slope = (q3 - q1) / (z3 - z1)
    intercept = q1 - slope * z1
    rows = R.prefix_sums(v, "_at", ["_one"]).select((F.col("_one_before") + 1).cast("long").alias("i"), F.col(f"_at.{value}").alias("sample"))
    return rows.select("i", norm_ppf_col((F.col("i") - a) / F.lit(n + 1 - 2 * a)).alias("theoretical"), "sample",
                       F.lit(slope).alias("slope"), F.lit(intercept).alias("intercept"))


def loess(df: DataFrame, x: str, y: str, span: float = 0.75, degree: int = 2) -> DataFrame:
    """LOESS on an integer grid 0..max(x): at each point the q = ceil(span·n) nearest pairs get tricube
    weights and a weighted polynomial fit. Pairs are reduced to sums per distinct x first; because a
    pair at the q-th distance has weight zero, the fit depends only on those sums. Also the OLS line."""
    v = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).cast("double").alias("_x"),
                                                                      F.col(y).cast("double").alias("_y"))
    per = v.groupBy("_x").agg(F.count(F.lit(1)).alias("c"), F.sum("_y").alias("sy"))
    st = v.agg(F.count(F.lit(1)).alias("n"), F.max("_x").alias("mx"), F.regr_slope("_y", "_x").alias("b"),
               F.regr_intercept("_y", "_x").alias("a")).first()
    q = math.ceil(span * st["n"])
    spark = df.sparkSession
    grid = spark.range(int(st["mx"]) + 1).select(F.col("id").cast("double").alias("g"))
    # Grid points × distinct x values: both are bounded by the age range, not by the row count.
    j = grid.join(per, F.lit(True), "inner").withColumn("d", F.abs(F.col("_x") - F.col("g")))
    wq = Window.partitionBy("g").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("cum", F.sum("c").over(wq))
    dmax = j.filter(F.col("cum") >= q).groupBy("g").agg(F.min("d").alias("dmax"))
    j = j.join(dmax, "g")
    w = F.when(F.col("d") < F.col("dmax"), F.pow(1 - F.pow(F.col("d") / F.col("dmax"), 3), 3)).otherwise(0.0)
    xc = F.col("_x") - F.col("g")
    sums = j.groupBy("g").agg(*[F.sum(w * F.col("c") * F.pow(xc, k)).alias(f"m{k}") for k in range(2 * degree + 1)],
                              *[F.sum(w * F.pow(xc, k) * F.col("sy")).alias(f"t{k}") for k in range(degree + 1)])
    rows = []
    for r in sums.collect():
        m = np.array([[r[f"m{i + k}"] for k in range(degree + 1)] for i in range(degree + 1)], dtype=float)
        t = np.array([r[f"t{i}"] for i in range(degree + 1)], dtype=float)
        try:
            beta = np.linalg.solve(m, t)
            val = float(beta[0])
        except np.linalg.LinAlgError:
            val = None
        rows.append((int(r["g"]), val, float(st["a"] + st["b"] * r["g"])))
    return spark.createDataFrame(rows, "age int, loess double, line double")

