"""Global ranks, prefix sums and pair counts without a single-partition window.

Rank statistics (Spearman, Kruskal–Wallis, ROC/AUC, Kolmogorov–Smirnov, Kendall, Harrell's C) all
reduce to counts per distinct value and the number of values before each one. Rows are first
collapsed to one row per distinct value (so a value shared by a third of the rows is one row),
then range-partitioned into buckets; each bucket runs its own running sum, and a tiny table of
bucket totals supplies the offsets. No task ever holds more than one bucket of distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.session import checkpoint


def prefix_sums(counts: DataFrame, order: str, weights: Sequence[str], by: Sequence[str] = (),
                n_buckets: int | None = None) -> DataFrame:
    """For each row of ``counts`` (one row per distinct (by, order) value) add ``<w>_before``: the sum
    of ``w`` over rows of the same ``by`` group with a smaller ``order`` value, and ``<w>_total``.
    ``n_buckets`` defaults to the session's shuffle partitions."""
    by = list(by)
    if n_buckets is None:
        n_buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, so the bucket assignment is materialised once (a reliable
    # checkpoint) and both the bucket totals and the local running sums read the same buckets.
    rp = checkpoint(counts.repartitionByRange(n_buckets, *[F.col(c) for c in by], F.col(order))
                    .withColumn("_bucket", F.spark_partition_id()))
    tot = rp.groupBy(*by, "_bucket").agg(*[F.sum(w).alias(f"_bt_{w}") for w in weights])
    wb = Window.partitionBy(*by).orderBy("_bucket")
    wall = Window.partitionBy(*by)
    tot = tot.select(*by, "_bucket",
                     *[F.coalesce(F.sum(f"_bt_{w}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       .alias(f"_off_{w}") for w in weights],
                     *[F.sum(f"_bt_{w}").over(wall).alias(f"{w}_total") for w in weights])
    wi = Window.partitionBy(*by, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = rp.select("*", *[F.coalesce(F.sum(w).over(wi), F.lit(0)).alias(f"_loc_{w}") for w in weights])
    j = local.join(F.broadcast(tot), [*by, "_bucket"]) if not by else local.join(tot, [*by, "_bucket"])
    return j.select(*counts.columns, *[(F.col(f"_off_{w}") + F.col(f"_loc_{w}")).alias(f"{w}_before") for w in weights],
                    *[F.col(f"{w}_total") for w in weights])


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), extra: dict[str, Column] | None = None
                 ) -> DataFrame:
    """Rows collapsed to one per distinct (by, value): ``n`` and any extra conditional counts."""
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(c.cast("long")).alias(k) for k, c in (extra or {}).items()]
    return df.groupBy(*by, value).agg(*aggs)


def average_ranks(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Per distinct value: its average rank (ties share the mean of their positions), and its count."""
    vc = value_counts(df, value, by)
    p = prefix_sums(vc, value, ["n"], by)
    return p.select(*by, value, "n", (F.col("n_before") + (F.col("n") + 1) / 2.0).alias(out), "n_total")


def quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """One row with ``q``: interpolated quantiles of the non-null values, exact however many values there are.
    An empty column gives nulls."""
    at = prefix_sums(value_counts(df.filter(F.col(value).isNotNull()), value), value, ["n"])

    def value_at(position):
        return F.max(F.when((F.col("n_before") <= position) & (position < F.col("n_before") + F.col("n")), F.col(value)))
    steps = [F.lit(p) * (F.col("n_total") - 1) for p in probs]
    found = at.agg(F.array(*[F.struct(value_at(F.floor(s)).alias("a"), value_at(F.ceil(s)).alias("b"), F.max(s - F.floor(s)).alias("f"))
                             for s in steps]).alias("_f"))
    return found.select(F.transform("_f", lambda x: x["a"] + (x["b"] - x["a"]) * x["f"]).alias("q"))


def dominance_counts(cells: DataFrame, x: str, y: str, weight_a: str, weight_b: str, by: Sequence[str] = ()
                     ) -> DataFrame:
    """Σ over pairs (i weighted by ``weight_a``, j weighted by ``weight_b``) with x_j > x_i and y_j < y_i.

    ``cells`` holds one row per distinct (x, y) with the two weights. The y values are replaced by
    their dense rank r; for every bit b of r, pairs whose ranks share the bits above b and differ at
    b are counted with a prefix sum over x inside each (b, prefix) group — O(cells · log cells) work
    spread over (b, prefix) groups, never a pair enumeration. Returns ``by`` plus ``pairs``.
    """
    by = list(by)
    ranks = cells.select(*by, y).distinct().withColumn("_one", F.lit(1))
    ranks = prefix_sums(ranks, y, ["_one"], by).select(*by, y, F.col("_one_before").cast("long").alias("_r"))
    c = cells.join(ranks, [*by, y])
    n_bits = max(1, int(c.agg(F.max("_r")).first()[0] or 0).bit_length())
    levels = F.explode(F.sequence(F.lit(0), F.lit(n_bits - 1))).alias("_b")
    c = c.select(*by, x, "_r", weight_a, weight_b, levels)
    bit = F.expr("shiftright(_r, _b) & 1")
    prefix = F.expr("shiftright(_r, _b + 1)")
    c = c.select(*by, "_b", prefix.alias("_p"), x,
                 F.when(bit == 1, F.col(weight_a)).otherwise(F.lit(0)).alias("_a"),
                 F.when(bit == 0, F.col(weight_b)).otherwise(F.lit(0)).alias("_bb"))
    g = c.groupBy(*by, "_b", "_p", x).agg(F.sum("_a").alias("_a"), F.sum("_bb").alias("_bb"))
    # For each i-cell (bit 1, weight a) count j-cells (bit 0, weight b) with larger x in the same group.
    w_after = Window.partitionBy(*by, "_b", "_p").orderBy(F.desc(x)).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_b_after", F.coalesce(F.sum("_bb").over(w_after), F.lit(0)))
    # From some 4 billion rows on, the number of pairs passes the range of long.
    pairs = F.col("_a").cast("decimal(19,0)") * F.col("_b_after").cast("decimal(19,0)")
    return g.groupBy(*by).agg(F.sum(pairs).alias("pairs"))


def prefix_last(rows: DataFrame, order: str, value: str, out: str, n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in ``order`` (a global as-of
    scan). Runs per range bucket; each bucket's carry-in comes from a table of bucket tails (one row
    per bucket), so no single task sees all rows."""
    if n_buckets is None:
        n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rp = checkpoint(rows.repartitionByRange(n_buckets, F.col(order)).withColumn("_bucket", F.spark_partition_id()))
    tails = rp.groupBy("_bucket").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_tail"))
    wb = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select("_bucket", F.last("_tail", ignorenulls=True).over(wb).alias("_carry"))
    wi = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rp.withColumn("_loc", F.last(value, ignorenulls=True).over(wi))
    j = local.join(F.broadcast(carry), "_bucket")
    return j.withColumn(out, F.coalesce("_loc", "_carry")).drop("_bucket", "_loc", "_carry")
