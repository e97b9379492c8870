"""Interval estimates, trees, imputation draws and leave-one-out errors against direct versions of the same rules."""

import itertools
import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortspark.operators import glm as G
from cohortspark.operators import hypothesis as H
from cohortspark.operators import profile, tree
from cohortspark.operators.scan import interpolate_in_time
from cohortspark.plans import ml, models, patients, statistics


def deviance(x, y, j=None, value=0.0):
    """Least deviance of a logistic model, with coefficient j held at a value if given."""
    free = [i for i in range(x.shape[1]) if i != j]
    offset = x[:, j] * value if j is not None else np.zeros(len(y))
    b = np.linalg.lstsq(x[:, free], -offset, rcond=None)[0]
    for _ in range(60):
        p = 1 / (1 + np.exp(-(x[:, free] @ b + offset)))
        b += np.linalg.solve(x[:, free].T @ (x[:, free] * (p * (1 - p))[:, None]), x[:, free].T @ (y - p))
    p = 1 / (1 + np.exp(-(x[:, free] @ b + offset)))
    return -2 * np.log(np.where(y == 1, p, 1 - p)).sum()


def test_profile_bounds_lie_where_the_deviance_has_risen(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(50, 10, 60), rng.integers(0, 2, 60)
    y = (rng.random(60) < 1 / (1 + np.exp(-(a - 55) / 6 - b))).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"y": y, "a": a, "b": b})).unionByName(spark.createDataFrame([(1, None, 1)], "y int, a double, b int"))
    fit, bounds = profile.profile_intervals(df, "y", ["a", "b"])
    x = np.column_stack([np.ones(60), a, b])
    for j, (lower, upper) in enumerate(bounds):
        assert lower < fit.coef[j] < upper
        for bound in (lower, upper):
            assert deviance(x, y, j, bound) - deviance(x, y) == pytest.approx(profile.CHI2_95, abs=1e-5)


def test_profile_of_a_two_by_two_table(spark):
    rows = [(1, 1)] * 20 + [(0, 1)] * 10 + [(1, 0)] * 10 + [(0, 0)] * 20
    fit, bounds = profile.profile_intervals(spark.createDataFrame(rows, "y int, x int"), "y", ["x"])
    assert fit.coef[1] == pytest.approx(1.3863, abs=1e-4) and bounds[1] == pytest.approx((0.3383, 2.4987), abs=1e-4)


def test_separated_rows_have_no_bounds(spark):
    rows = [(int(i > 5), i) for i in range(12)]
    with pytest.warns(UserWarning):
        _, bounds = profile.profile_intervals(spark.createDataFrame(rows, "y int, x int"), "y", ["x"])
    assert bounds == [(None, None)] * 2


def test_profile_job(spark, odd):
    got = {r.term: r for r in models.profile_intervals(spark, odd).collect()}
    wald = {r.term: r for r in models.logistic_regression(spark, odd).collect()}
    for term in ["(Intercept)", *models.DEATH_TERMS]:
        r = got[term]
        assert r.lower < r.estimate < r.upper and r.estimate == pytest.approx(wald[term].estimate, abs=1e-6)
        assert r.or_upper == pytest.approx(math.exp(r.upper))


def below(a, b, c, d, ratio):
    """Chance of fewer than a, and half that of a, by whole numbers."""
    w = {x: math.comb(a + b, x) * math.comb(c + d, a + c - x) * ratio ** x for x in range(max(0, a - d), min(a + b, a + c) + 1)}
    return (sum(v for x, v in w.items() if x < a) + w[a] / 2) / sum(w.values())


def test_midp_odds_ratio_against_enumeration():
    assert H.midp_odds_ratio(20, 10, 10, 20) == pytest.approx((3.8717, 1.3428, 11.9413), abs=1e-3)
    for table in itertools.product([0, 1, 3, 7], repeat=4):
        for got, wanted in zip(H.midp_odds_ratio(*table), (0.5, 0.975, 0.025)):
            if got is not None:
                assert below(*table, got) == pytest.approx(wanted, abs=1e-9)
            else:  # no ratio gives it, however small or large
                assert not below(*table, 1e-9) > wanted + 1e-6 > wanted - 1e-6 > below(*table, 1e9)
    a, b, c, d = 4_000_000_000, 3_000_000_000, 2_000_000_000, 5_000_000_000
    assert H.midp_odds_ratio(a, b, c, d)[0] == pytest.approx(a * d / b / c, rel=1e-6)


def test_midp_job(spark, odd):
    for r in statistics.midp_odds_ratio(spark, odd).collect():
        assert (r.odds_ratio, r.lower, r.upper) == H.midp_odds_ratio(r.a, r.b, r.c, r.d) and r.level > "F"


def direct_tree(df, features, depth, min_leaf, k=1):
    out = {k: (None, None, len(df), int(df.y.sum()))}

    def misfit(part):
        return part.y.sum() * (len(part) - part.y.sum()) / len(part)
    best = None
    for f in features if depth else []:
        for v in sorted(df[f].unique())[:-1]:
            left, right = df[df[f] <= v], df[df[f] > v]
            if min(len(left), len(right)) >= min_leaf and (best is None or misfit(left) + misfit(right) < best[0] - 1e-9):
                best = misfit(left) + misfit(right), f, v, left, right
    if best and best[0] < misfit(df) - 1e-9:
        out[k] = (best[1], best[2], *out[k][2:])
        out |= direct_tree(best[3], features, depth - 1, min_leaf, 2 * k) | direct_tree(best[4], features, depth - 1, min_leaf, 2 * k + 1)
    return out


def test_tree_and_pruning_against_direct_versions(spark):
    rng = np.random.default_rng(6)
    df = pd.DataFrame({"a": rng.integers(0, 9, 300), "b": rng.normal(size=300).round(2), "c": rng.integers(0, 2, 300)})
    df["y"] = (rng.random(300) < .2 + .5 * ((df.a > 4) & (df.b > 0))).astype(int)
    nodes = tree.grow_tree(spark.createDataFrame(df), "y", ["a", "b", "c"])
    assert {t.node: (t.feature, t.threshold, t.n, t.events) for t in nodes} == direct_tree(df, ["a", "b", "c"], 3, 5)
    inner = [t.node for t in nodes if t.feature]
    sizes = []
    for cp in (0, 0.001, 0.01, 0.05, 1):
        def cost(cut):  # of the tree with these nodes turned into leaves
            left = [t for t in nodes if not any(t.node >> i in cut for i in range(1, 5))]
            leaves = [t for t in left if t.node in cut or not t.feature]
            return round(sum(t.misfit for t in leaves) + cp * nodes[0].misfit * len(leaves), 8), len(leaves)
        best = min(cost(set(cut)) for k in range(len(inner) + 1) for cut in itertools.combinations(inner, k))
        leaves = [t for t in tree.prune_tree(nodes, cp) if not t.feature]
        assert (round(sum(t.misfit for t in leaves) + cp * nodes[0].misfit * len(leaves), 8), len(leaves)) == best
        sizes.append(len(leaves))
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == 1
    assert tree.grow_tree(spark.createDataFrame(df).limit(0), "y", ["a"]) == [] == tree.prune_tree([], 0)


def test_pruned_tree_job(spark, odd):
    got = ml.tree_pruning(spark, odd).toPandas()
    whole, pruned = (got[got.cp == cp].set_index("node") for cp in (0, 0.01))
    assert set(pruned.index) <= set(whole.index) and len(whole) > 1
    for t in (whole, pruned):
        inner = t[t.feature.notna()]
        assert all(t.n[k] == t.n[2 * k] + t.n[2 * k + 1] and t.n_died[k] == t.n_died[2 * k] + t.n_died[2 * k + 1] for k in inner.index)


def test_leave_one_out_equals_refitting(spark):
    rng = np.random.default_rng(2)
    df = pd.DataFrame({"a": rng.normal(50, 9, 30), "b": [1] + [0] * 29, "c": 0, "y": rng.normal(120, 9, 30)})
    got = G.leave_one_out(spark.createDataFrame(df).coalesce(1), "y", ["a", "b", "c"]).toPandas()
    assert pd.isna(got.predicted[0]) and pd.isna(got.error[0])  # no other row has b = 1
    for i in range(1, 30):
        rest = df.drop(i)
        x = np.column_stack([np.ones(29), rest.a, rest.b])
        coef = np.linalg.lstsq(x, rest.y, rcond=None)[0]
        assert got.predicted[i] == pytest.approx(coef[0] + coef[1] * df.a[i], rel=1e-9)


def test_leave_one_out_job(spark, odd):
    got = models.leave_one_out(spark, odd).toPandas()
    assert len(got) > 100 and (got.observed - got.predicted - got.error).abs().max() < 1e-9


def test_interpolation_across_gaps_ends_and_repeated_dates(spark):
    day = date(2020, 1, 1)
    rows = [(1, 0, None), (2, 10, 100.0), (3, 10, 120.0), (4, 10, None), (5, 12, float("nan")), (6, 20, 60.0), (7, 30, float("inf")), (8, 15, None), (9, None, None), (10, None, 5.0)]
    df = spark.createDataFrame([(i, 1, None if d is None else day + timedelta(d), w) for i, d, w in rows] + [(11, 2, day, None)], "id long, p long, d date, w double")
    got = {r.id: (r.filled, r.source) for r in interpolate_in_time(df, "p", "d", "w").collect()}
    assert got == {1: (None, "none"), 2: (100.0, "observed"), 3: (120.0, "observed"), 4: (110.0, "interpolated"), 5: (pytest.approx(100.0), "interpolated"), 6: (60.0, "observed"),
                   7: (None, "none"), 8: (85.0, "interpolated"), 9: (None, "none"), 10: (5.0, "observed"), 11: (None, "none")}


def test_interpolated_weight_job(spark, odd):
    got = patients.interpolated_weight(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/vital.parquet").count()
    assert {r.source for r in got.select("source").distinct().collect()} == {"observed", "interpolated", "none"}


def test_kendall_counts_pairs_of_ten_billion_rows(spark):
    few = [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 3, 2), (3, 3, 2)]
    many = [(x, y, n * 10 ** 9) for x, y, n in few]
    a, b = (H.kendall_tau_b(spark.createDataFrame(rows, "x int, y int, n long"), "x", "y", F.col("n")).first() for rows in (few, many))
    assert b.n == 10 ** 10 == a.n * 10 ** 9 and b.tau_b == pytest.approx(a.tau_b, rel=0.15)
    x, y = (np.repeat([r[i] for r in few], [r[2] for r in few]) for i in (0, 1))
    assert a.tau_b == pytest.approx(pd.Series(x).corr(pd.Series(y), method=lambda p, q: tau(p, q)))


def tau(x, y):
    dx, dy = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
    return (dx * dy).sum() / math.sqrt((dx ** 2).sum() * (dy ** 2).sum())
