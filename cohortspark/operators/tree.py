"""Classification tree for a 0/1 outcome: exact Gini splits, and pruning by cost and complexity.

A level of the tree takes one aggregate: for each node and feature, rows and events per distinct value.
Running sums over the values give both sides of every possible split, so no task holds a node's rows. Only the
best split of each node reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators import ranks as R
from cohortspark.session import checkpoint

EPS = 1e-9


@dataclass(frozen=True)
class TreeNode:
    """Node 1 is the root; rows with feature <= threshold go to node 2k, others to 2k + 1. Leaves have no feature."""

    node: int
    n: int
    events: int
    feature: str | None = None
    threshold: float | None = None

    @property
    def misfit(self) -> float:
        return self.events * (self.n - self.events) / self.n if self.n else 0.0


def _best_splits(rows: DataFrame, features: list[str], min_leaf: int) -> list:
    """Per node the split that leaves the least misfit; of equal ones the first feature's, then the lowest threshold."""
    long = rows.select("_node", "_y", F.posexplode(F.array(*features)).alias("_f", "_v"))
    counts = long.groupBy("_node", "_f", "_v").agg(F.count("*").alias("_n"), F.sum("_y").alias("_e"))
    sums = R.prefix_sums(counts, "_v", ["_n", "_e"], ["_node", "_f"])
    n, e = (F.col(f"{c}_before") + F.col(c) for c in ("_n", "_e"))
    sides = sums.select("_node", "_f", "_v", n.alias("n"), e.alias("e"), (F.col("_n_total") - n).alias("n2"), (F.col("_e_total") - e).alias("e2"),
                        F.col("_n_total").alias("all"), F.col("_e_total").alias("events")).filter((F.col("n") >= min_leaf) & (F.col("n2") >= min_leaf))
    left = F.col("e") * (F.col("n") - F.col("e")) / F.col("n") + F.col("e2") * (F.col("n2") - F.col("e2")) / F.col("n2")
    # Rounding, so that equal splits stay equal whatever the order of their sums.
    best = F.min(F.struct(F.round(left, 9).alias("misfit"), "_f", "_v", "n", "e", "n2", "e2", "all", "events")).alias("s")
    return sides.groupBy("_node").agg(best).select("_node", "s.*").collect()  # one row per node of a level


def grow_tree(df: DataFrame, y: str, features: Sequence[str], max_depth: int = 3, min_leaf: int = 5) -> list[TreeNode]:
    """Nodes of the tree, split wherever that lowers the misfit and leaves ``min_leaf`` rows on both sides. Neither ``y`` nor
    a feature may be null. A table without rows gives no nodes."""
    features = list(features)
    rows = checkpoint(df.select(F.lit(1).cast("long").alias("_node"), F.col(y).cast("long").alias("_y"),
                                *[F.col(f).cast("double").alias(f) for f in features]))
    total = rows.agg(F.count("*").alias("n"), F.sum("_y").alias("e")).first()
    if not total.n:
        return []
    nodes = {1: TreeNode(1, total.n, total.e)}
    for _ in range(max_depth):
        splits = [s for s in _best_splits(rows, features, min_leaf) if s.misfit < nodes[s["_node"]].misfit - EPS]
        if not splits:
            break
        after = F.lit(None).cast("long")  # rows of finished leaves go
        for s in splits:
            k, name = s["_node"], features[s["_f"]]
            nodes[k] = replace(nodes[k], feature=name, threshold=s["_v"])
            nodes[2 * k], nodes[2 * k + 1] = TreeNode(2 * k, s["n"], s["e"]), TreeNode(2 * k + 1, s["n2"], s["e2"])
            after = F.when(F.col("_node") == k, 2 * F.col("_node") + (F.col(name) > s["_v"]).cast("long")).otherwise(after)
        rows = rows.withColumn("_node", after).filter("_node is not null")
    return [nodes[k] for k in sorted(nodes)]


def prune_tree(nodes: Sequence[TreeNode], cp: float) -> list[TreeNode]:
    """The subtree with the least misfit plus ``cp`` times the root's misfit for each leaf; of equal ones the smallest."""
    tree = {t.node: t for t in nodes}
    if not tree:
        return []
    price = cp * tree[1].misfit

    def best(k: int) -> tuple[float, list[TreeNode]]:
        leaf = tree[k].misfit + price
        if tree[k].feature is None:
            return leaf, [tree[k]]
        (cost, left), (cost2, right) = best(2 * k), best(2 * k + 1)
        if leaf <= cost + cost2 + EPS:
            return leaf, [replace(tree[k], feature=None, threshold=None)]
        return cost + cost2, [tree[k], *left, *right]

    return sorted(best(1)[1], key=lambda t: t.node)
