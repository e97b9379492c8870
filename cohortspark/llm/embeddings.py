"""Near-duplicate embeddings by an exact range join in metric space.

Vectors are compared within their label. Scaled to length one, two vectors of cosine c lie
sqrt(2 - 2c) apart, so "cosine at least c" is a range query in a metric space. Pivots divide each
label's vectors into cells by the nearest pivot. A vector also goes, as a guest, to every other cell
whose vectors the triangle inequality allows within range, and each cell then finds the links of its own
vectors without the rest. A cell that receives many vectors is compared in blocks, one pair of blocks at a time.
Where vectors form no clusters, as many of high dimension do, each would visit most cells. A sample shows that, and
such a label stays one cell, which sends each vector to fewer tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import bounded_sample
from cohortspark.llm.components import components
from cohortspark.llm.simhash import least_linked
from cohortspark.session import checkpoint

CELL_ROWS = 4096       # vectors at home in a cell, about
MAX_PIVOTS = 4096      # pivots of all labels together, at most: they travel to every task
BLOCK_ROWS = 16384     # vectors on each side of one comparison, about
# Vectors that visit more of the cells than this are sent to fewer tasks by comparing all pairs of blocks: a block
# holds four times as many as a cell, and each vector is sent to it twice.
WORTHWHILE_SHARE = 2 * CELL_ROWS / BLOCK_ROWS
SPREAD_ROWS = 1024     # vectors dealt out to cells at a time
SLACK = 1e-9           # keeps rounding in a distance from hiding a neighbour


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares of very large or small values finite.
    v = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]


def cells_in_reach(v: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each unit vector, and a matrix of all cells that may hold a vector within ``reach``.

    If y belongs to pivot j and d(x, y) <= reach, then d(x, j) <= d(x, i) + 2 reach for x's own pivot i.
    In Euclidean space x is also at most ``reach`` beyond the plane midway between the two pivots.
    """
    square = np.maximum(0, 2 - 2 * (v @ pivots.T))
    d = np.sqrt(square)
    home = d.argmin(axis=1)
    rows = np.arange(len(v))
    apart = np.sqrt(np.maximum(0, 2 - 2 * (pivots @ pivots.T)))[home]
    near = (d <= d[rows, home][:, None] + 2 * reach + SLACK) \
        & (square - square[rows, home][:, None] <= 2 * apart * reach + SLACK)
    near[rows, home] = True
    return home, near


def visited_share(pivots: np.ndarray, reach: float) -> float:
    """Share of the cells that a vector visits, as half of the pivots, which are vectors too, visit cells around the others."""
    return float(np.mean([cells_in_reach(pivots[at:at + 512:2], pivots[1::2], reach)[1].mean() for at in range(0, len(pivots), 512)])) \
        if len(pivots) > 1 else 1.0


def cell_links(v: np.ndarray, copies: np.ndarray, home: np.ndarray, other: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector at home, the number of vectors among the others linked to it, copies counted and itself
    left out; and for every vector the first one that these links lead to. A vector can be both."""
    own, against, label, counts = np.flatnonzero(home), np.flatnonzero(other), np.arange(len(v)), []
    for at in range(0, len(own), 512):
        part = own[at:at + 512]
        linked = (v[part] @ v[against].T >= cosine) | (part[:, None] == against)
        counts.append(linked @ copies[against] - other[part])
        x, y = np.nonzero(linked)
        label = least_linked(len(v), part[x], against[y], label)
    return np.concatenate(counts) if counts else np.zeros(0, np.int64), label


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def near_embeddings(rows: DataFrame, cosine: float = 0.98, vec_id: str = "vec_id", embedding: str = "embedding",
                    label: str = "label") -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows``.

    Vectors link when their labels are equal and not null, their lengths are equal and their cosine in
    double precision reaches ``cosine``. A vector that is null, empty or zero, or has a null or
    non-finite component, links with nothing: it forms a component of its own. Equal vectors are
    compared once and counted as often as they occur. component_id is the smallest vec_id that links
    lead to; rows with a null id never name a component that has another id.
    """
    value = F.col(embedding).cast("array<double>")
    usable = F.coalesce(F.col(label).isNotNull() & (F.size(value) > 0) & F.exists(value, lambda x: x != 0)
                        & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    base = rows.select(F.col(vec_id).alias("vec_id"), F.struct(F.col(label).alias("l"), F.size(value).alias("n")).alias("block"),
                       value.alias("v"), usable.alias("usable"))
    # The hash only names a distinct vector; equal hashes of unequal vectors are told apart by the vector.
    distinct = checkpoint(base.filter("usable").groupBy("block", "v")
                          .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                          .withColumn("node", F.monotonically_increasing_id()))
    reach = float(np.sqrt(2 - 2 * cosine))
    pivots = {block: own for block, own in _pivots(distinct).items() if visited_share(own, reach) <= WORTHWHILE_SHARE}

    def reached(batches):
        """Parts of each batch with one block: its vectors' home cells, and all pairs of a vector and a cell in reach."""
        for batch in batches:
            for start in range(0, batch.num_rows, SPREAD_ROWS):
                rows = batch.slice(start, SPREAD_ROWS)
                blocks = [tuple(b.values()) for b in rows.column(0).to_pylist()]
                for block in sorted(set(blocks), key=repr):
                    part = rows.take(pa.array([i for i, b in enumerate(blocks) if b == block]))
                    own = pivots.get(block)
                    if own is None:
                        home, near = np.zeros(part.num_rows, int), np.ones((part.num_rows, 1), bool)
                    else:
                        home, near = cells_in_reach(unit_rows(_matrix(part.column(1))), own, reach)
                    yield block, part, home, *np.nonzero(near)

    def sizes(batches):
        for _, part, home, x, cell in reached(batches):
            cells, at = np.unique(cell, return_inverse=True)
            first = part.column(0).take(pa.array(np.zeros(len(cells), int)))
            yield pa.RecordBatch.from_arrays([first, pa.array(cells, pa.int32()), pa.array(np.bincount(at[home[x] == cell], minlength=len(cells))),
                                              pa.array(np.bincount(at))], ["block", "cell", "own", "everyone"])

    kind = distinct.schema["block"].dataType.simpleString()
    vectors = distinct.select("block", "v", "node", "copies", F.pmod(F.xxhash64("node"), F.lit(1 << 40)).alias("salt"))
    large = vectors.mapInArrow(sizes, f"block {kind}, cell int, own long, everyone long").groupBy("block", "cell") \
        .agg(F.sum("own").alias("own"), F.sum("everyone").alias("everyone")).filter(F.col("everyone") > BLOCK_ROWS).collect()
    # Blocks of the vectors at home, and of all vectors, in cells that need more than one.
    blocks_of = {(tuple(r.block), r.cell): (-(-r.own // BLOCK_ROWS) or 1, -(-r.everyone // BLOCK_ROWS)) for r in large}

    def spread(batches):
        for block, part, home, x, cell in reached(batches):
            salt = part.column(4).to_numpy()
            split = np.array([blocks_of.get((block, c), (1, 1)) for c in range(cell.max() + 1)])[cell]
            mine, theirs = salt[x] % split[:, 0], salt[x] // split[:, 0] % split[:, 1]
            at_home = home[x] == cell
            # Every vector meets all blocks at home; a vector at home also meets all blocks of the others.
            for i in range(split[:, 0].max()):
                for j in range(split[:, 1].max()):
                    own, other = at_home & (mine == i) & (j < split[:, 1]), (theirs == j) & (i < split[:, 0])
                    sent = np.flatnonzero(own | other)
                    for start in range(0, len(sent), 8 * SPREAD_ROWS):
                        some = sent[start:start + 8 * SPREAD_ROWS]
                        row = pa.array(x[some])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(row), pa.array(cell[some], pa.int32()), pa.array(np.full(len(some), i), pa.int32()),
                             pa.array(np.full(len(some), j), pa.int32()), pa.array(own[some]), pa.array(other[some]),
                             part.column(2).take(row), part.column(3).take(row), part.column(1).take(row)],
                            ["block", "cell", "i", "j", "home", "other", "node", "copies", "v"])

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        home, node = table["home"].to_numpy(), table["node"].to_numpy()
        v = unit_rows(_matrix(table["v"].combine_chunks()))
        counts, least = cell_links(v, table["copies"].to_numpy(), home, table["other"].to_numpy(), cosine)
        others = np.flatnonzero(least != np.arange(len(node)))
        return pa.table({"node": np.concatenate([node[home], node[others]]),
                         "n_links": pa.array(np.concatenate([counts, np.zeros(len(others), np.int64)]),
                                             mask=np.arange(len(counts) + len(others)) >= len(counts)),
                         "other": pa.array(np.concatenate([node[home], node[least[others]]]))})

    found = checkpoint(vectors.mapInArrow(spread, f"block {kind}, cell int, i int, j int, home boolean, other boolean, node long, copies long, v array<double>")
                       .groupBy("block", "cell", "i", "j").applyInArrow(link, "node long, n_links long, other long"))
    groups = checkpoint(components(found.filter("n_links is null").select("node", "other")))
    named = distinct.join(found.filter("n_links is not null").groupBy("node").agg(F.sum("n_links").alias("n_links")), "node") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(ids, "component").select("block", "v", "n_links", "component_id")
    linked = base.filter("usable").join(classes, ["block", "v"]).select("vec_id", "n_links", "component_id")
    alone = base.filter("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _pivots(distinct: DataFrame) -> dict[tuple, np.ndarray]:
    """Pivots by block, drawn evenly from all distinct vectors: one for each CELL_ROWS, and MAX_PIVOTS
    at most. A block without a pivot is one cell."""
    wanted = min(MAX_PIVOTS, distinct.count() // CELL_ROWS)
    if not wanted:
        return {}
    sample = bounded_sample(distinct, F.col("v").cast("string"), wanted).select("block", "v").orderBy("v").collect()
    by_block: dict[tuple, list] = {}
    for block, v in sample:
        by_block.setdefault(tuple(block), []).append(v)
    return {block: unit_rows(np.array(vs)) for block, vs in by_block.items()}


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.98 or more within one label."""
    return near_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
