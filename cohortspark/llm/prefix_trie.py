"""A trie of conversations by their shared first turns, for reuse of what a model has computed for a prefix.

Every sequence of first turns is a node. Crowded nodes, which very many conversations pass, form the top of the
trie; they are few, and every task knows them. Each conversation leaves the top somewhere, and all that go on
with the same turn from there meet in one task. It inserts them, batch by batch, into a z-fast trie: a run of turns without
branches or ends is one node, stored under the digest of its prefix at the depth that divides by the largest power
of two. A binary search over such depths finds where a conversation leaves the trie. In the end the
runs are spread out into one row for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows
from cohortspark.session import checkpoint

DIGEST = 16                 # bytes of a prefix's digest
CROWD = 256                 # a node with more conversations can be crowded
MOST_CROWDED = 100_000      # crowded nodes of one depth, at most
TASK_CONVERSATIONS = 50_000  # inserted by one task, about
ROWS_AT_ONCE = 50_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that divides by the largest power of two."""
    return high & -1 << ((low ^ high).bit_length() - 1)


def prefix(path: bytes, depth: int) -> bytes:
    """Digest of the first ``depth`` turns. A path holds those of 1, 2, 3 turns and so on."""
    return path[DIGEST * (depth - 1):DIGEST * depth]


class Node:
    """The turns low + 1 to high of ``path``, which all conversations below share."""

    __slots__ = ("low", "high", "path", "sizes", "parent", "ends", "n", "least", "children", "leaves", "saved")

    def __init__(self, low: int, high: int, path: bytes, sizes: list[int], parent: Node | None):
        self.low, self.high, self.path, self.sizes, self.parent = low, high, path, sizes, parent
        self.ends: list[int] = []
        self.n = self.children = self.leaves = self.saved = 0
        self.least: int | None = None


class ZFastTrie:
    """Conversations that share ``top`` first turns or more with others of the same branch."""

    def __init__(self) -> None:
        self.by_handle: dict[bytes, Node] = {}
        self.by_branch: dict[bytes, Node] = {}  # by the digest at the first turn of their own

    def _put(self, node: Node) -> None:
        self.by_handle[prefix(node.path, two_fattest(node.low, node.high))] = node
        self.by_branch[prefix(node.path, node.low + 1)] = node

    def exit_node(self, path: bytes, top: int) -> tuple[Node | None, int]:
        """The node in which ``path`` leaves the trie, and how many turns they share."""
        low, high, node = top, len(path) // DIGEST, None
        while low < high:
            middle = two_fattest(low, high)
            found = self.by_handle.get(prefix(path, middle))
            if found is None:
                high = middle - 1
            elif prefix(path, found.high) != prefix(found.path, found.high):
                return found, self._shared(path, found, middle)
            else:
                low, node = found.high, found
        found = self.by_branch.get(prefix(path, low + 1)) if low < len(path) // DIGEST else None
        return (found, self._shared(path, found, low + 1)) if found else (node, low)

    @staticmethod
    def _shared(path: bytes, node: Node, low: int) -> int:
        high = min(node.high, len(path) // DIGEST)
        while low < high:
            middle = (low + high + 1) // 2
            if prefix(path, middle) == prefix(node.path, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, conv_id: int, path: bytes, sizes: list[int], top: int) -> None:
        node, depth = self.exit_node(path, top)
        if node and depth < node.high:
            upper = Node(node.low, depth, node.path, node.sizes, node.parent)
            del self.by_handle[prefix(node.path, two_fattest(node.low, node.high))]
            node.low, node.parent = depth, upper
            self._put(upper)
            self._put(node)
            node = upper
        if depth < len(path) // DIGEST:
            node = Node(depth, len(path) // DIGEST, path, sizes, node)
            self._put(node)
        node.ends.append(conv_id)

    def nodes(self) -> list[Node]:
        """All nodes from the top down, with what their subtrees sum to."""
        order = sorted(self.by_branch.values(), key=lambda node: node.high)
        for node in reversed(order):
            node.n += len(node.ends)
            node.least = min([*node.ends, *([] if node.least is None else [node.least])])
            node.leaves = node.leaves or 1
            up = node.parent
            if up:
                up.n += node.n
                up.least = node.least if up.least is None else min(up.least, node.least)
                up.children += 1
                up.leaves += node.leaves
                up.saved += node.saved + (node.n - 1) * sum(node.sizes[node.low:node.high])
        return order


def ends_digest(conv_ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(conv_ids))).encode()).hexdigest() if conv_ids else NO_ENDS


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): digests of all first turns of each conversation, and the UTF-8 bytes of each text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    listed = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(conv_ids, digests, sizes):
        paths = []
        for own in digests:
            path, last = [], b""
            for digest in own:
                last = hashlib.blake2b(last + digest, digest_size=DIGEST).digest()
                path.append(last)
            paths.append(b"".join(path))
        return {"conv_id": conv_ids, "path": paths, "sizes": sizes}

    return map_rows(listed.select("conv_id", "turns.digest", "turns.size"), chain, "conv_id long, path binary, sizes array<int>")


def crowded_nodes(paths: DataFrame, crowd: int) -> dict[bytes, dict]:
    """The root and all nodes that more than ``crowd`` conversations pass, by digest."""
    root = paths.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")).first()
    if not root.n:
        return {}
    crowd = max(crowd, root.n // MOST_CROWDED)
    at = F.explode(F.sequence(F.lit(1), (F.length("path") / DIGEST).cast("int")))
    passed = paths.filter(F.length("path") > 0).select("conv_id", "path", at.alias("depth")) \
        .select("conv_id", "depth", F.expr(f"substring(path, {DIGEST} * depth - {DIGEST - 1}, {DIGEST})").alias("digest")) \
        .groupBy("digest", "depth").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).filter(F.col("n") > crowd)
    above = F.expr(f"if(depth > 1, substring(path, {DIGEST} * depth - {2 * DIGEST - 1}, {DIGEST}), X'')")
    found = passed.join(paths, "conv_id").select("digest", "depth", "n", "conv_id", above.alias("above"), F.expr("sizes[depth - 1]").alias("size"))
    top = {b"": {"depth": 0, "n": root.n, "conv_id": root.conv_id, "above": None, "size": 0}}
    for row in found.collect():  # MOST_CROWDED for each depth, at most
        top[bytes(row.digest)] = {"depth": row.depth, "n": row.n, "conv_id": row.conv_id, "above": bytes(row.above), "size": row["size"]}
    return top


def crowded_ends(ended: DataFrame) -> dict[bytes, str]:
    """Digest of the conversations that end at each crowded node, from (node, conv_id). However many end at one node, they are
    sorted and written out in parts; one task then only runs over the parts' texts."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[bytes, list[int]] = {}
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(node, []).append(conv_id)
            yield pa.record_batch({"node": pa.array(runs, pa.binary()), "first": pa.array([r[0] for r in runs.values()], pa.int64()),
                                   "ids": [",".join(map(str, r)) for r in runs.values()]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(2)):
                if new != node:
                    if state:
                        yield pa.record_batch({"node": pa.array([node], pa.binary()), "digest": [state.hexdigest()]})
                    node, state = new, hashlib.sha256(ids.as_py().encode())
                else:
                    state.update(b"," + ids.as_py().encode())
        if state:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "digest": [state.hexdigest()]})

    parts = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(write, "node binary, first long, ids string")
    found = parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, digest string")
    return {bytes(r.node): r.digest for r in found.collect()}


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, crowd: int = CROWD) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    A node at depth d is a distinct sequence of d first turns; turns are equal when role and text are. Its row gives
    the smallest conversation that begins so (``conv_id``), ``depth``, the parent's ``conv_id``, the conversations that begin so, child nodes,
    childless nodes below or at the node, the bytes of text that a cache of prefixes saves in its subtree, and the SHA-256 of
    the ids of conversations that end there.

    Turns go by ``turn``, null first, then by role and a digest of the text; repeated turns all count. Null role or text
    is empty. Rows without conv_id are left out. ``conversations`` (conv_id) may name some that have no turns; they end at the root. Without
    any conversation there are no nodes. Other columns are not read. A conversation's digests, some 24 bytes a turn, form one row.
    """
    spark = turns.sparkSession
    paths = checkpoint(conversation_paths(turns, conversations))
    top = crowded_nodes(paths, crowd)
    if not top:
        return spark.createDataFrame([], NODE)
    sent = spark.sparkContext.broadcast({digest: node["conv_id"] for digest, node in top.items()})

    def leave(conv_ids, found, sizes):
        """Where each conversation leaves the top. Whatever is above a crowded node is crowded too, so a binary search finds it."""
        out = {"conv_id": conv_ids, "path": found, "sizes": sizes, "top": [], "node": [], "branch": []}
        for path in found:
            low, high = 0, len(path) // DIGEST
            while low < high:
                middle = two_fattest(low, high)
                if prefix(path, middle) in sent.value:
                    low = middle
                else:
                    high = middle - 1
            out["top"].append(low)
            out["node"].append(prefix(path, low) if low else b"")
            out["branch"].append(prefix(path, low + 1) or None)
        return out

    left = map_rows(paths, leave, "conv_id long, path binary, sizes array<int>, top int, node binary, branch binary")

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ZFastTrie()
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(*row)
        names = [f.split()[0] for f in NODE.split(", ")] + ["above"]
        rows = []
        for node in trie.nodes():
            saved, ends, children = node.saved, ends_digest(node.ends), node.children
            run = []
            for depth in range(node.high, node.low, -1):
                saved += (node.n - 1) * node.sizes[depth - 1]
                run.append([node.least, depth, node.least, node.n, children, node.leaves, saved, ends, None])
                ends, children = NO_ENDS, 1
            above = None if node.parent else prefix(node.path, node.low) if node.low else b""
            run[-1][2], run[-1][8] = node.parent.least if node.parent else sent.value[above], above
            rows += run
            while len(rows) >= ROWS_AT_ONCE:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows[:ROWS_AT_ONCE])))), schema=arrow)
                rows = rows[ROWS_AT_ONCE:]
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=arrow)

    arrow = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in NODE.split(", ")] + [("above", pa.binary())])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) + top[b""]["n"] // TASK_CONVERSATIONS
    below = checkpoint(left.filter("branch is not null").select("conv_id", "path", "sizes", "top", "branch")
                       .repartition(tasks, "branch").drop("branch").mapInArrow(grow, NODE + ", above binary"))

    for node in top.values():
        node |= {"children": 0, "leaves": 0, "saved": 0}
    for row in below.filter("above is not null").groupBy("above").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).collect():
        top[bytes(row[0])] |= dict(zip(("children", "leaves", "saved"), row[1:]))
    ends = crowded_ends(left.filter("branch is null").select("node", "conv_id"))
    rows = []
    for digest, node in sorted(top.items(), key=lambda item: -item[1]["depth"]):
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["size"]
        up = top.get(node["above"])
        if up:
            up["children"] += 1
            up["leaves"] += node["leaves"]
            up["saved"] += node["saved"]
        rows.append((node["conv_id"], node["depth"], up and up["conv_id"], node["n"], node["children"], node["leaves"], node["saved"], ends.get(digest, NO_ENDS)))
    return below.drop("above").union(spark.createDataFrame(rows, NODE))
