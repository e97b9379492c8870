"""Full matching against a direct Python version of the same rule, plus its promised properties."""

import random

import pytest

from cohortspark.plans.causal import full_match


def brute(rows):
    t = sorted({s for _, a, s in rows if a == 1})
    u = sorted({s for _, a, s in rows if a == 0})

    def nearest(x, pool):
        return min(pool, key=lambda p: (abs(p - x), p))
    g_u = {s: nearest(s, t) for s in u}
    recv = sorted(set(g_u.values()))
    g_t = {s: (s if s in recv else nearest(s, recv)) for s in t}
    mins = {}
    for s, g in g_t.items():
        mins[g] = min(mins.get(g, s), s)
    order = {g: i + 1 for i, g in enumerate(sorted(mins, key=lambda g: mins[g]))}
    return {pid: order[(g_t if a == 1 else g_u)[s]] for pid, a, s in rows}


def test_matches_direct_rule_and_properties(spark):
    rnd = random.Random(7)
    # Made-up scores for the test: ties, repeated values and an unbalanced arm split.
    rows = [(i, int(rnd.random() < 0.3), round(rnd.random(), 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "patid long, treat int, ps double")
    got = {r["patid"]: r for r in full_match(df).collect()}
    want = brute(rows)
    assert {p: r["subclass"] for p, r in got.items()} == want
    by_sub = {}
    for r in got.values():
        by_sub.setdefault(r["subclass"], set()).add(r["treat"])
    assert all(v == {0, 1} for v in by_sub.values())
    untreated = [r["weight"] for r in got.values() if r["treat"] == 0]
    assert sum(untreated) / len(untreated) == pytest.approx(1.0)
    assert all(r["weight"] == 1.0 for r in got.values() if r["treat"] == 1)
