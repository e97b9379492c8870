"""Exact k-nearest-donor imputation with Gower distance, without enumerating donor pairs.

Features: numeric ones range-scaled within the block (|Δ| / range) and binary ones as 0/1
mismatch; the distance is the mean over features present in both patients. Donors are grouped
into cells that share the binary features, the coarse numeric feature (an integer such as age)
and the presence pattern. Inside one cell every term but the fine numeric feature is constant,
so the distance grows with |Δ fine| alone: the k nearest donors of a cell are among the k just
below and the k just above the recipient's value in that cell's sorted order. Those positions come
from bucketed prefix sums.

A recipient visits cells by the smallest distance that any of their donors can have. The first few,
with k donors between them, give a distance that the k-th nearest donor can't exceed; after that only
cells that can beat it are visited. Which cells are near depends on the recipient's own cell alone, so the
order is worked out per pair of cells, however many recipients there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.operators import ranks as R
from cohortspark.session import checkpoint

_NULL_COARSE = -(10 ** 9)


def nearest_donors(df: DataFrame, key: str, target: str, block: Sequence[str], coarse: str, fine: str,
                   binary: Sequence[str], k: int = 5) -> DataFrame:
    """(_rid, _dk, _dv, _dist): for every row without ``target`` the donors it has been compared with, the k
    nearest of its block among them."""
    block, binary = list(block), list(binary)
    bkey = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in block])
    d = df.select(key, target, coarse, fine, *binary, bkey.alias("_blk"))
    rng = d.groupBy("_blk").agg((F.max(coarse) - F.min(coarse)).cast("double").alias("_rc"),
                                (F.max(fine) - F.min(fine)).cast("double").alias("_rf"))
    d = checkpoint(d.join(rng, "_blk").withColumn("_ck", F.coalesce(F.col(coarse).cast("long"), F.lit(_NULL_COARSE)))
                   .withColumn("_fp", F.col(fine).isNotNull()))
    cell_cols = ["_blk", *binary, "_ck", "_fp"]
    donors, recips = d.filter(F.col(target).isNotNull()), d.filter(F.col(target).isNull())

    sizes = {"_coarse": "_rc", "_fine": "_rf"}

    def distance(a: dict[str, Column], b: dict[str, Column]) -> Column:
        """Mean over the features that both have: the numeric ones as a share of their range, and the binary ones."""
        total, count = F.lit(0.0), F.lit(0)
        for c in a:
            both = a[c].isNotNull() & b[c].isNotNull()
            if c in sizes:
                term = F.when(F.col(sizes[c]) > 0, F.abs(a[c] - b[c]) / F.col(sizes[c])).otherwise(0.0)
            else:
                term = (a[c] != b[c]).cast("double")
            total, count = total + F.when(both, term).otherwise(0.0), count + both.cast("int")
        return F.when(count > 0, total / count)

    # Pairs of cells, one with recipients and one with donors, by the smallest distance between the two.
    cells = donors.groupBy(*cell_cols, "_rc", "_rf").agg(F.count("*").alias("_n"))
    own = recips.select("_blk", *[F.col(c).alias(f"_own{c}") for c in cell_cols[1:]]).distinct()

    def features(prefix: str) -> dict[str, Column]:
        age = F.when(F.col(f"{prefix}_ck") != _NULL_COARSE, F.col(f"{prefix}_ck"))
        return {"_coarse": age, "_fine": F.when(F.col(f"{prefix}_fp"), 0.0)} | {b: F.col(f"{prefix}{b}") for b in binary}
    pairs = own.join(cells, "_blk").withColumn("_least", distance(features("_own"), features(""))).filter("_least is not null")
    before = Window.partitionBy("_blk", *[f"_own{c}" for c in cell_cols[1:]]).orderBy("_least", *cell_cols[1:]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    pairs = checkpoint(pairs.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)) < k))
    same_cell = [F.col(f"r.{c}").eqNullSafe(F.col(f"p._own{c}")) for c in cell_cols[1:]]

    def visits(rows: DataFrame, wanted: Column) -> DataFrame:
        on = F.col("r._blk") == F.col("p._blk")
        for c in same_cell:
            on = on & c
        return rows.alias("r").join(pairs.alias("p"), on).filter(wanted) \
            .select(F.col(f"r.{key}").alias("_rid"), F.col(f"r.{fine}").alias("_rv"), *[F.col(f"p.{c}").alias(c) for c in cell_cols])

    def compared(q: DataFrame) -> DataFrame:
        cand = _cell_donors(q, donors.select(F.col(key).alias("_dk"), F.col(fine).alias("_dv"), *cell_cols), cell_cols, k)
        r = recips.select(F.col(key).alias("_rid"), F.col(coarse).alias("_a__coarse"), F.col(fine).alias("_a__fine"), *[F.col(b).alias(f"_a_{b}") for b in binary], "_rc", "_rf")
        dn = donors.select(F.col(key).alias("_dk"), F.col(target).alias("_dv"), F.col(coarse).alias("_b__coarse"), F.col(fine).alias("_b__fine"), *[F.col(b).alias(f"_b_{b}") for b in binary])
        sides = [{c: F.col(f"{s}{c}") for c in ("_coarse", "_fine", *binary)} for s in ("_a_", "_b_")]
        return cand.join(r, "_rid").join(dn, "_dk").select("_rid", "_dk", "_dv", distance(*sides).alias("_dist")).filter("_dist is not null")

    first = checkpoint(compared(visits(recips, F.col("p._first"))))
    limit = first.groupBy("_rid").agg(F.sort_array(F.collect_list("_dist")).alias("_ds")) \
        .select(F.col("_rid").alias(key), F.get("_ds", F.lit(k - 1)).alias("_limit"))
    nearer = F.col("r._limit").isNull() | (F.col("p._least") <= F.col("r._limit") + 1e-9)
    return first.union(compared(visits(recips.join(limit, key, "left"), ~F.col("p._first") & nearer)))


def _cell_donors(q: DataFrame, donors: DataFrame, cell_cols: list[str], k: int) -> DataFrame:
    """(_rid, _dk): the donors of a cell that can be among the k nearest to a recipient's value ``_rv``, for each
    recipient and cell in ``q``."""
    by_value = q.filter(F.col("_fp") & F.col("_rv").isNotNull())
    by_key = q.filter(~(F.col("_fp") & F.col("_rv").isNotNull()))

    def positioned(order_donor, order_query):
        rows = donors.select(*cell_cols, F.lit(1).alias("_isd"), "_dk", order_donor.alias("_o")).unionByName(
            by_value.select(*cell_cols, F.lit(0).alias("_isd"), F.col("_rid").alias("_dk"), order_query.alias("_o")))
        return checkpoint(R.prefix_sums(rows, "_o", ["_isd"], cell_cols))

    # Below side: order (value, queries first, larger key first) so the nearest-below donors with
    # the smallest keys sit just before the query. Above side: (value, queries first, smaller key).
    def okey(v, t, kk):
        return F.struct(v.cast("double").alias("v"), F.lit(t).alias("t"), kk.cast("long").alias("k"))
    below = positioned(okey(F.col("_dv"), 1, -F.col("_dk")), okey(F.col("_rv"), 0, F.lit(0)))
    above = positioned(okey(F.col("_dv"), 1, F.col("_dk")), okey(F.col("_rv"), 0, F.lit(0)))
    cands = []
    for side, lo_off, hi_off in ((below, -k, -1), (above, 0, k - 1)):
        qs = side.filter(F.col("_isd") == 0).select(*cell_cols, F.col("_dk").alias("_rid"),
                                                     F.col("_isd_before").alias("_pos0"))
        ds = side.filter(F.col("_isd") == 1).select(*cell_cols, F.col("_dk"), F.col("_isd_before").alias("_pos"))
        span = F.explode(F.sequence(F.greatest(F.col("_pos0") + lo_off, F.lit(0)), F.col("_pos0") + hi_off))
        wanted = qs.filter(F.col("_pos0") + hi_off >= 0).select(*cell_cols, "_rid", span.alias("_pos"))
        cands.append(wanted.join(ds, [*cell_cols, "_pos"]).select("_rid", "_dk"))
    # Cells where the fine feature is not compared: the k smallest keys of the cell.
    kpos = R.prefix_sums(donors.select(*cell_cols, "_dk", F.lit(1).alias("_one")), "_dk",
                         ["_one"], cell_cols).filter(F.col("_one_before") < k).select(*cell_cols, "_dk")
    cands.append(by_key.join(kpos, cell_cols).select("_rid", "_dk"))
    return cands[0].unionByName(cands[1]).unionByName(cands[2]).distinct()


def knn_impute(df: DataFrame, key: str, target: str, block: Sequence[str], coarse: str, fine: str,
               binary: Sequence[str], k: int = 5) -> DataFrame:
    """Fill NULL ``target`` with the median of the k nearest donors (ties: smaller key) in the same
    block. Returns key, filled value and an imputed flag; recipients without donors stay NULL."""
    w = Window.partitionBy("_rid").orderBy("_dist", "_dk")
    near = nearest_donors(df, key, target, block, coarse, fine, binary, k)
    top = near.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") <= k)
    filled = top.groupBy("_rid").agg(F.median("_dv").alias("_fill"))
    out = df.select(key, target).join(filled.withColumnRenamed("_rid", key), key, "left")
    return out.select(key, F.coalesce(F.col(target), F.col("_fill")).alias(f"{target}_imputed"),
                      F.when(F.col(target).isNull() & F.col("_fill").isNotNull(), 1).otherwise(0).alias("imputed"))
