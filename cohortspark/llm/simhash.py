"""Near-duplicate documents by SimHash, with an exact search in a vantage-point tree.

Every document gets a 64-bit fingerprint of its word shingles. A tree of vantage points divides the
distinct fingerprints into shards: each node splits by Hamming distance from its point. A fingerprint
is at home in one shard and visits every other that the triangle inequality can't rule out, so each
shard finds all its links on its own. Within a shard the same kind of tree goes on down to small leaves,
where distances are counted bit by bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import bounded_sample, map_rows
from cohortspark.llm.components import components
from cohortspark.llm.exact import with_location
from cohortspark.session import checkpoint

SHARD_ROWS = 131_072    # fingerprints at home in a shard, about; the more, the fewer shards a fingerprint visits
LEAF_ROWS = 192         # fingerprints compared directly at the foot of a shard's own tree
SAMPLE_ROWS = 65_536    # fingerprints that choose the upper tree's points and radii, at most
SAMPLE_PER_SHARD = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash. A-Z are lower-cased; words are runs without ASCII white space; a text of
    fewer words than a shingle is one shingle; a text without words (or null) has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in
                          zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``."""
    kind = docs.schema[doc_id].dataType.simpleString()
    return map_rows(docs.select(F.col(doc_id), F.col(text)),
                    lambda ids, texts: {"doc_id": ids, "fp": [fingerprint(t, shingle_words) for t in texts]},
                    f"doc_id {kind}, fp long")


def grow_tree(points: np.ndarray, leaves: int, seed: int = 7) -> list:
    """Upper tree from sampled fingerprints: nested [point, radius, inner, outer], and a shard number at
    each leaf. Any points give exact results; the sample only keeps the shards of like size."""
    rng, shards = np.random.default_rng(seed), iter(range(1 << 62))

    def grow(part: np.ndarray, leaves: int):
        if leaves > 1 and len(part) > 1:
            point = part[rng.integers(len(part))]
            d = np.bitwise_count(part ^ point)
            radius = int(np.median(d))
            inner, outer = part[d <= radius], part[d > radius]
            if len(outer):
                return [int(point), radius, grow(inner, leaves // 2), grow(outer, leaves - leaves // 2)]
        return next(shards)

    return grow(points, leaves)


def route(tree, fps: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (position in ``fps``, shard, at home) of all shards that may hold a fingerprint within
    ``reach`` bits."""
    out = []

    def down(node, at: np.ndarray, home: np.ndarray):
        if not len(at):
            return
        if isinstance(node, int):
            out.append((at, np.full(len(at), node, np.int64), home))
            return
        d = np.bitwise_count(fps[at] ^ np.uint64(node[0])).astype(np.int16)
        inner, outer = d <= node[1] + reach, d > node[1] - reach
        down(node[2], at[inner], (home & (d <= node[1]))[inner])
        down(node[3], at[outer], (home & (d > node[1]))[outer])

    down(tree, np.arange(len(fps)), np.ones(len(fps), bool))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def least_linked(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over the links a-b, starting from
    earlier labels if given."""
    label = np.arange(n) if label is None else label
    while len(a):
        la, lb = label[a], label[b]
        differ = la != lb
        if not differ.any():
            break
        a, b, la, lb = a[differ], b[differ], la[differ], lb[differ]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(label, nxt := label[label]):
            label = nxt
    return label


def shard_links(fps: np.ndarray, home: np.ndarray, reach: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Links within a shard as a forest: each linked fingerprint with the first one of its local group.
    Every fingerprint at home is compared with all rows that the tree can't rule out."""
    rng = np.random.default_rng(seed)
    label = np.arange(len(fps))
    todo = [(np.flatnonzero(home), np.arange(len(fps)))]
    while todo:
        own, near = todo.pop()
        if not len(own) or not len(near):
            continue
        if len(own) > LEAF_ROWS:
            point = fps[own[rng.integers(len(own))]]
            d, e = (np.bitwise_count(fps[x] ^ point).astype(np.int16) for x in (own, near))
            radius = int(np.median(d))
            if radius == d.max():
                radius -= 1
            todo += [(own[d <= radius], near[e <= radius + reach]), (own[d > radius], near[e > radius - reach])]
            continue
        for at in range(0, len(near), 16_384):
            part = near[at:at + 16_384]
            x, y = np.nonzero(np.bitwise_count(fps[own][:, None] ^ fps[part][None, :]) <= reach)
            label = least_linked(len(fps), own[x], part[y], label)
    linked = np.flatnonzero(label != np.arange(len(fps)))
    return fps[linked], fps[label[linked]]


def near_links(distinct: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, no repeats) within ``reach`` bits."""
    n = distinct.count()
    shards = max(1, -(-n // SHARD_ROWS))
    sample = bounded_sample(distinct, F.col("fp"), min(SAMPLE_ROWS, shards * SAMPLE_PER_SHARD)).toPandas()["fp"]
    tree = grow_tree(np.sort(sample.to_numpy(np.int64)).view(np.uint64), shards)

    def spread(batches):
        for batch in batches:
            fps = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            at, shard, home = route(tree, fps.view(np.uint64), reach)
            yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int64()), pa.array(fps[at], pa.int64()),
                                              pa.array(home.astype(bool), pa.bool_())], ["shard", "fp", "home"])

    def link(table: pa.Table) -> pa.Table:
        fps = table["fp"].to_numpy()
        order = np.argsort(fps)
        a, b = shard_links(fps[order].view(np.uint64), table["home"].to_numpy()[order], reach)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (distinct.select("fp").mapInArrow(spread, "shard long, fp long, home boolean")
            .groupBy("shard").applyInArrow(link, "a long, b long"))


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """(doc_id, fp, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and component_id is the
    smallest doc_id that links lead to, the document's own included. Documents without words share the
    fingerprint zero and link like any others. Rows that repeat an id each get their row; a null id is
    never a component_id unless its whole group has none. An empty table gives an empty result; other
    columns of ``docs`` are not read.
    """
    marks = checkpoint(fingerprints(docs, doc_id, text, shingle_words))
    distinct = checkpoint(marks.groupBy("fp").agg(F.min("doc_id").alias("least")))
    groups = checkpoint(components(near_links(distinct, max_bits)))
    named = distinct.join(groups, distinct["fp"] == groups["node"], "left") \
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marks.join(named.join(ids, "component").select("fp", "component_id"), "fp") \
        .select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                         max_bits: int = 2, from_files: bool = False) -> DataFrame:
    """One row of ``docs`` from each group, the one of the smallest doc_id, with all its columns. Rows that
    repeat an id are told apart by their place in the files; ``from_files`` says that ``docs`` are the rows of files as they were read."""
    docs, place = with_location(docs, from_files)
    marked = docs.select(F.struct(F.col(doc_id).alias("id"), place.alias("place")).alias("doc_id"), F.col(text).alias("text"))
    groups = simhash_groups(marked, shingle_words=shingle_words, max_bits=max_bits)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id.place").alias("dropped_place"))
    return docs.join(dropped, place == F.col("dropped_place"), "left_anti")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, fingerprints at most two bits apart."""
    out = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
