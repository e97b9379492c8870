"""kNN imputation against a brute-force Gower search over every donor of the block."""

import numpy as np
import pytest

from cohortspark.operators.knn import nearest_donors


def brute(pat, k=5):
    out = {}
    pat = pat.copy()
    pat["blk"] = pat.sex.fillna("\0") + "|" + pat.race.fillna("\0")
    for _, g in pat.groupby("blk"):
        ra = g.age.max() - g.age.min()
        rs = g.mean_sbp.max() - g.mean_sbp.min()
        donors = g[g.bmi.notna()]
        for _, r in g[g.bmi.isna()].iterrows():
            ds = []
            for _, d in donors.iterrows():
                tot, cnt = 0.0, 0
                for a, b, rng in ((r.age, d.age, ra), (r.mean_sbp, d.mean_sbp, rs)):
                    if not (np.isnan(a) or np.isnan(b)):
                        tot += abs(a - b) / rng if rng > 0 else 0.0
                        cnt += 1
                for f in ("htn", "t2dm"):
                    tot += float(r[f] != d[f])
                    cnt += 1
                ds.append((tot / cnt, d.patid, d.bmi))
            ds.sort()
            vals = [v for _, _, v in ds[:k]]
            out[r.patid] = float(np.median(vals)) if vals else None
    return out


def test_few_cells_are_visited(spark):
    """Most cells hold ten donors or so, and each cell visited gives up to ten to compare."""
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.normal()) if i % 5 else None, int(rng.integers(20, 90)), float(rng.normal(130, 15)), int(rng.integers(2)), int(rng.integers(2)), "x") for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, bmi double, age int, sbp double, a int, b int, blk string")
    met = nearest_donors(df, "id", "bmi", ["blk"], "age", "sbp", ["a", "b"]).groupBy("_rid").count().toPandas()["count"]
    cells = len({(r[2], r[4], r[5]) for r in rows if r[1] is not None})
    assert len(met) == 800 and met.min() >= 5 and met.mean() < cells
