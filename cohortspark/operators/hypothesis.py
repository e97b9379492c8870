"""Hypothesis tests: contingency, t, ANOVA, rank and correlation tests.

Spark reduces the rows to cell counts, group moments or per-value counts (with bucketed prefix
sums where ranks are needed). The handful of resulting numbers is combined into the statistic and
its tail probability, and returned as a small DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions import distributions as D
from cohortspark.operators import ranks as R

Z975 = 1.959964


def _rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def cell_counts(df: DataFrame, a: str, b: str) -> list[tuple]:
    """Observed (a, b, n) cells; the number of cells is bounded by the level counts."""
    return [(r[0], r[1], r[2]) for r in df.groupBy(a, b).agg(F.count(F.lit(1))).collect()]


def chi_square_from_cells(cells: list[tuple]) -> dict:
    """Pearson chi-square over the full level grid (empty cells included), with Yates' form."""
    rows = sorted({c[0] for c in cells}, key=repr)
    cols = sorted({c[1] for c in cells}, key=repr)
    obs = {(c[0], c[1]): c[2] for c in cells}
    n = sum(obs.values())
    rt = {r: sum(obs.get((r, c), 0) for c in cols) for r in rows}
    ct = {c: sum(obs.get((r, c), 0) for r in rows) for c in cols}
    x2 = yates = 0.0
    for r in rows:
        for c in cols:
            e = rt[r] * ct[c] / n
            o = obs.get((r, c), 0)
            x2 += (o - e) ** 2 / e
            yates += (abs(o - e) - 0.5) ** 2 / e
    df = (len(rows) - 1) * (len(cols) - 1)
    return {"n": n, "statistic": x2, "yates": yates, "df": df, "r": len(rows), "c": len(cols)}


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    s = chi_square_from_cells(cell_counts(df, a, b))
    p = D.chi2_sf(s["statistic"], s["df"]) if s["df"] > 0 else None
    py = D.chi2_sf(s["yates"], s["df"]) if s["df"] > 0 else None
    return _rows(df.sparkSession, [(s["n"], s["statistic"], s["yates"], s["df"], p, py)],
                 "n long, statistic double, yates double, df int, p_value double, p_yates double")


def fisher_exact(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-sided Fisher and mid-p for a 2×2 table. The hypergeometric support is exploded into Spark
    rows and scored in Arrow batches, so a very large table spreads over tasks."""
    spark = df.sparkSession
    cells = cell_counts(df, a, b)
    rows = sorted({c[0] for c in cells}, key=repr)
    cols = sorted({c[1] for c in cells}, key=repr)
    obs = {(c[0], c[1]): c[2] for c in cells}
    x = obs.get((rows[0], cols[0]), 0)
    r1 = sum(obs.get((rows[0], c), 0) for c in cols)
    c1 = sum(obs.get((r, cols[0]), 0) for r in rows)
    n = sum(obs.values())
    lo, hi = max(0, r1 + c1 - n), min(r1, c1)

    lp_obs = D.hypergeom_logpmf(x, r1, c1, n)
    support = spark.range(lo, hi + 1).withColumn("lp", D.hypergeom_logpmf_col(F.col("id"), r1, c1, n))
    tail = support.filter(F.col("lp") <= lp_obs + math.log1p(1e-7)).agg(F.sum(F.exp("lp"))).first()[0] or 0.0
    p_obs = math.exp(lp_obs)
    return _rows(spark, [(n, min(1.0, tail), min(1.0, tail) - 0.5 * p_obs)], "n long, p_fisher double, p_midp double")


def welch_t(df: DataFrame, y: str, group: str, g1: str, g2: str) -> DataFrame:
    """Welch two-sample t test of mean(g1) − mean(g2): two-sided, 'less' and 'greater' rows."""
    st = {r[group]: r for r in df.filter(F.col(group).isin(g1, g2)).groupBy(group)
          .agg(F.count(y).alias("n"), F.avg(y).alias("m"), F.var_samp(y).alias("v")).collect()}
    a, b = st[g1], st[g2]
    diff = a["m"] - b["m"]
    se2 = a["v"] / a["n"] + b["v"] / b["n"]
    se = math.sqrt(se2)
    t = diff / se
    dfw = se2 ** 2 / ((a["v"] / a["n"]) ** 2 / (a["n"] - 1) + (b["v"] / b["n"]) ** 2 / (b["n"] - 1))
    q2, q1 = D.t_ppf(0.975, dfw), D.t_ppf(0.95, dfw)
    rows = [("two.sided", diff, t, dfw, D.t_two_sided(t, dfw), diff - q2 * se, diff + q2 * se),
            ("less", diff, t, dfw, 1 - D.t_sf(t, dfw), None, diff + q1 * se),
            ("greater", diff, t, dfw, D.t_sf(t, dfw), diff - q1 * se, None)]
    return _rows(df.sparkSession, rows, "alternative string, diff double, t double, df double, p_value double, "
                                         "lower double, upper double")


def one_way_anova(df: DataFrame, y: str, group: str) -> DataFrame:
    g = df.groupBy(group).agg(F.count(y).alias("n"), F.sum(y).alias("s"),
                              (F.var_samp(y) * (F.count(y) - 1)).alias("ssw")).collect()
    n = sum(r["n"] for r in g)
    grand = sum(r["s"] for r in g) / n
    ssb = sum(r["n"] * (r["s"] / r["n"] - grand) ** 2 for r in g)
    ssw = sum((r["ssw"] or 0.0) for r in g)
    dfb, dfw = len(g) - 1, n - len(g)
    msb, msw = ssb / dfb, ssw / dfw
    f = msb / msw
    return _rows(df.sparkSession, [("between", dfb, ssb, msb, f, D.f_sf(f, dfb, dfw)),
                                   ("within", dfw, ssw, msw, None, None)],
                 "source string, df long, ss double, ms double, f double, p_value double")


def kruskal_wallis(df: DataFrame, y: str, group: str) -> DataFrame:
    """Rank-sum test with tie correction; ranks come from per-value counts and bucketed prefix sums."""
    per = df.groupBy(group, y).agg(F.count(F.lit(1)).alias("c"))
    ranks = R.average_ranks(df, y).select(y, "rank", "n")
    j = per.join(ranks, y)
    rs = j.groupBy(group).agg(F.sum(F.col("c") * F.col("rank")).alias("r"), F.sum("c").alias("ng")).collect()
    ties = ranks.agg(F.sum(F.pow(F.col("n"), 3) - F.col("n")).alias("t"), F.sum("n").alias("N")).first()
    big_n = ties["N"]
    h = 12.0 / (big_n * (big_n + 1)) * sum(r["r"] ** 2 / r["ng"] for r in rs) - 3 * (big_n + 1)
    h /= 1 - ties["t"] / (big_n ** 3 - big_n)
    dfk = len(rs) - 1
    return _rows(df.sparkSession, [(big_n, h, dfk, D.chi2_sf(h, dfk))],
                 "n long, statistic double, df long, p_value double")


def spearman_rho(df: DataFrame, x: str, y: str) -> tuple[int, float]:
    """Rows and rank correlation. Ranks meet the counts of distinct pairs, not the rows, so a frequent value
    is one row in the joins. The mean rank is (n + 1) / 2."""
    cells = df.groupBy(x, y).agg(F.count(F.lit(1)).alias("_c"))
    rx, ry = (R.average_ranks(df, c).select(c, (F.col("rank") - (F.col("n_total") + 1) / 2).alias(f"_r{i}")) for i, c in enumerate((x, y)))
    a, b, c = (F.col(k) for k in ("_r0", "_r1", "_c"))
    r = cells.join(rx, x).join(ry, y).agg(F.sum(c).alias("n"), F.try_divide(F.sum(c * a * b), F.sqrt(F.sum(c * a * a) * F.sum(c * b * b))).alias("rho")).first()
    return r["n"], r["rho"]


def correlation_tests(df: DataFrame, x: str, y: str) -> DataFrame:
    p = df.agg(F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("r")).first()
    n, r = p["n"], p["r"]
    t = r * math.sqrt((n - 2) / (1 - r * r))
    zr = math.atanh(r)
    lo, hi = math.tanh(zr - Z975 / math.sqrt(n - 3)), math.tanh(zr + Z975 / math.sqrt(n - 3))
    _, rho = spearman_rho(df, x, y)
    ts = rho * math.sqrt((n - 2) / (1 - rho * rho))
    rows = [("pearson", n, r, t, D.t_two_sided(t, n - 2), lo, hi),
            ("spearman", n, rho, ts, D.t_two_sided(ts, n - 2), None, None)]
    return _rows(df.sparkSession, rows, "method string, n long, estimate double, statistic double, p_value double, "
                                        "lower double, upper double")


def kendall_tau_b(df: DataFrame, x: str, y: str, count: Column | None = None) -> DataFrame:
    """Kendall's tau-b with the tie-corrected normal approximation. Pairs are counted on distinct
    (x, y) cells by bitwise dominance counting, never by enumerating row pairs. With ``count`` a row stands for that many."""
    cells = df.groupBy(x, y).agg((F.count(F.lit(1)) if count is None else F.sum(count)).alias("n")).persist(StorageLevel.DISK_ONLY)
    disc = int(R.dominance_counts(cells, x, y, "n", "n").first()["pairs"] or 0)
    neg = cells.withColumn("_ny", -F.col(y))
    conc = int(R.dominance_counts(neg, x, "_ny", "n", "n").first()["pairs"] or 0)

    def tie_sums(col):
        # Cubes of a tie's size pass the range of long from two million rows on.
        t = cells.groupBy(col).agg(F.sum("n").cast("double").alias("t"))
        return t.agg(F.sum(F.col("t") * (F.col("t") - 1) / 2).alias("n1"),
                     F.sum(F.col("t") * (F.col("t") - 1) * (2 * F.col("t") + 5)).alias("v"),
                     F.sum(F.col("t") * (F.col("t") - 1)).alias("a"),
                     F.sum(F.col("t") * (F.col("t") - 1) * (F.col("t") - 2)).alias("b"),
                     F.sum("t").alias("n")).first()
    tx, ty = tie_sums(x), tie_sums(y)
    n = int(tx["n"])
    n0 = n * (n - 1) / 2
    tau = (conc - disc) / math.sqrt((n0 - tx["n1"]) * (n0 - ty["n1"]))
    v0 = n * (n - 1) * (2 * n + 5)
    var = ((v0 - tx["v"] - ty["v"]) / 18 + tx["a"] * ty["a"] / (2 * n * (n - 1))
           + tx["b"] * ty["b"] / (9 * n * (n - 1) * (n - 2)))
    z = (conc - disc) / math.sqrt(var)
    cells.unpersist()
    return _rows(df.sparkSession, [(n, tau, z, 2 * D.norm_sf(abs(z)))], "n long, tau_b double, z double, p_value double")


def ks_two_sample(df: DataFrame, y: str, group: str, g1: str, g2: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov: D is the largest gap between the empirical CDFs, evaluated at
    every distinct value from per-value counts and bucketed prefix sums."""
    d = df.filter(F.col(group).isin(g1, g2))
    vc = R.value_counts(d, y, extra={"a": F.col(group) == g1, "b": F.col(group) == g2})
    p = R.prefix_sums(vc, y, ["a", "b"])
    gap = F.abs((F.col("a_before") + F.col("a")) / F.col("a_total") - (F.col("b_before") + F.col("b")) / F.col("b_total"))
    r = p.agg(F.max(gap).alias("d"), F.first("a_total").alias("na"), F.first("b_total").alias("nb")).first()
    na, nb, dstat = r["na"], r["nb"], r["d"]
    pval = D.kolmogorov_sf(math.sqrt(na * nb / (na + nb)) * dstat)
    return _rows(df.sparkSession, [(na, nb, dstat, pval)], "n_f long, n_m long, d double, p_value double")


def odds_ratios(df: DataFrame, exposure: str, outcome: str) -> DataFrame:
    """Wald odds ratio of each exposure level against the first sorted level."""
    cells = {(r[0], r[1]): r[2] for r in cell_counts(df, exposure, outcome)}
    levels = sorted({k[0] for k in cells})
    ref = levels[0]
    c, d = cells.get((ref, 1), 0), cells.get((ref, 0), 0)
    rows = []
    for lv in levels[1:]:
        a, b = cells.get((lv, 1), 0), cells.get((lv, 0), 0)
        if min(a, b, c, d) == 0:
            rows.append((lv, a, b, c, d, None, None, None, None))
            continue
        orr = a * d / (b * c)
        se = math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        z = math.log(orr) / se
        rows.append((lv, a, b, c, d, orr, math.exp(math.log(orr) - Z975 * se), math.exp(math.log(orr) + Z975 * se),
                     2 * D.norm_sf(abs(z))))
    return _rows(df.sparkSession, rows, "level string, a long, b long, c long, d long, odds_ratio double, "
                                        "lower double, upper double, p_value double")


def midp_odds_ratio(a: int, b: int, c: int, d: int) -> tuple[float | None, float | None, float | None]:
    """Median-unbiased odds ratio of the table (a, b), (c, d) and its 95% interval: where the chance of fewer than ``a``,
    plus half that of ``a`` itself, is 0.5, 0.975 and 0.025 with all margins fixed. None where no finite ratio
    above zero gives it.

    Only counts near ``a`` are summed. At the ratios sought, those left out have no weight in double precision, so tables of
    any size take little time.
    """
    low, high = max(0, a - d), min(a + b, a + c)
    if low == high:
        return None, None, None
    reach = 100 + int(60 * math.sqrt(1 / sum(1 / (x + 1) for x in (a, b, c, d))))
    x = np.arange(max(low, a - reach), min(high, a + reach) + 1, dtype=float)
    # Log weight of each count relative to the first, but for the ratio.
    steps = np.log(a + b - x[:-1]) + np.log(a + c - x[:-1]) - np.log(x[1:]) - np.log(d - a + x[1:])
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    share = np.where(x < a, 1.0, np.where(x == a, 0.5, 0.0))

    def below(log_ratio: float) -> float:
        w = weights + log_ratio * x
        w = np.exp(w - w.max())
        return float((w * share).sum() / w.sum())

    def ratio(wanted: float) -> float | None:
        # With a at the end of its range, the chance can't pass a half.
        if (a == low and wanted >= 0.5) or (a == high and wanted <= 0.5):
            return None
        lo, hi = -1.0, 1.0
        while below(lo) < wanted:
            lo *= 2
        while below(hi) > wanted:
            hi *= 2
        for _ in range(200):
            middle = (lo + hi) / 2
            lo, hi = (middle, hi) if below(middle) > wanted else (lo, middle)
        return math.exp((lo + hi) / 2)

    return ratio(0.5), ratio(0.975), ratio(0.025)


def midp_odds_ratios(df: DataFrame, level: str, event: str) -> DataFrame:
    """``midp_odds_ratio`` of ``event`` (0/1) for each level against the first sorted one. Rows with a null count for nothing."""
    cells = {(r[0], r[1]): r[2] for r in cell_counts(df.filter(F.col(level).isNotNull() & F.col(event).isNotNull()), level, event)}
    levels = sorted({k[0] for k in cells})
    rows = []
    for lv in levels[1:]:
        counts = [cells.get((x, y), 0) for x in (lv, levels[0]) for y in (1, 0)]
        rows.append((lv, *counts, *midp_odds_ratio(*counts)))
    return _rows(df.sparkSession, rows, "level string, a long, b long, c long, d long, odds_ratio double, lower double, upper double")


def association_strength(df: DataFrame, a: str, b: str) -> tuple[int, float, int, int]:
    s = chi_square_from_cells(cell_counts(df, a, b))
    return s["n"], s["statistic"], s["r"], s["c"]


def auc_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: positives, negatives, and the negatives below / positives above it."""
    vc = R.value_counts(df, score, by, extra={"pos": F.col(label) == 1, "neg": F.col(label) == 0})
    return R.prefix_sums(vc, score, ["pos", "neg"], by)
