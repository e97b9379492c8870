"""Packing documents into training sequences of fixed length by the sum-of-squares rule.

Documents are tokenised, closed with an end token and cut where longer than a sequence. Each piece then
goes where the squared counts of open sequences per remaining gap sum to the least, which keeps every
size of gap rare and so leaves few sequences with room at the end. Only the pieces' lengths move between
executors; the tokens stay where they are until sequences are written.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows
from cohortspark.session import checkpoint

GROUP_PIECES = 100_000  # pieces packed together by one task, about

# How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
# White space as the pattern means it, in runs that would take it too much memory.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

_encoders: dict[str, "TextEncoder"] = {}


class TextEncoder:
    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.split = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
        self.whole = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``. Very long runs of white space are encoded apart, cut where the pattern cuts them: before the
        last character if text follows."""
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            last = run.end() == len(text) or text.startswith(tuple(END_OF_TEXT), run.end())
            end = run.end() if last else run.end() - 1
            parts += [self.split.encode_to_numpy(text[at:run.start()], allowed_special="all"), self.whole.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, self.split.encode_to_numpy(text[at:], allowed_special="all")])


def encoder(ranks_file: str) -> TextEncoder:
    if ranks_file not in _encoders:
        _encoders[ranks_file] = TextEncoder(ranks_file)
    return _encoders[ranks_file]


def tokenised_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
                     doc_id: str = "doc_id", text: str = "text", id_bytes: int = 4) -> DataFrame:
    """(doc_id, piece, start, length, ids) with the tokens of every row of ``docs`` and an end token, ids
    as little-endian unsigned numbers of ``id_bytes`` bytes: 4, or 2 to halve what is stored and moved. A document longer than ``capacity`` is cut into full pieces,
    except the first, which takes what is left over. Null text is empty: a piece with the end token alone."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(doc_ids, texts):
        out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
        encode = encoder(ranks_file)
        for d, t in zip(doc_ids, texts):
            ids = np.append(encode.encode(t or ""), np.uint32(end_id))
            data = ids.astype(f"<u{id_bytes}").tobytes()
            start = 0
            end = (len(ids) - 1) % capacity + 1
            while start < len(ids):
                for name, value in zip(out, (d, len(out["piece"]), start, end - start, data[id_bytes * start:id_bytes * end])):
                    out[name].append(value)
                start, end = end, end + capacity
        firsts = [i for i, s in enumerate(out["start"]) if s == 0]
        for a, b in zip(firsts, [*firsts[1:], len(out["start"])]):
            out["piece"][a:b] = range(b - a)
        return out

    return map_rows(docs.select(F.col(doc_id), F.col(text)), cut,
                    f"doc_id {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest placed first. A new sequence is opened only
    when no open one has room, which leaves fewer of them than opening one whenever the sum favours it."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the gap they have left
    count = np.zeros(capacity + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gaps = np.flatnonzero(count[size:capacity]) + size
        gap = capacity
        if len(gaps):
            # Growth of the sum of squares; a gap that closes is no longer counted.
            growth = np.where(gaps > size, 2 * count[gaps - size] + 1, 0) - 2 * count[gaps] + 1
            gap = int(gaps[growth.argmin()])
        if gap == capacity:
            which, used = used, used + 1
        else:
            which = open_at[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = which, capacity - gap
        if gap > size:
            open_at[gap - size].append(which)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with sequence_id and offset. No length may
    exceed ``capacity``. ``pieces`` should lie in files, as their order there deals them out to tasks. Sequences have no gaps between their pieces, only at their end."""
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece"]).reset_index(drop=True)
        sequence, offset = place(pdf["length"].to_numpy(), capacity)
        return pdf.assign(sequence_id=sequence * groups + pdf["_group"], offset=offset).drop(columns="_group")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return pieces.withColumn("_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups))).groupBy("_group").applyInPandas(run, schema)


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, n_tokens, doc_ids and the token ids in order. Both tables name a piece by
    ``row``, as document ids may repeat."""
    rows = pieces.select("row", "doc_id", "ids").join(placed.select("row", "sequence_id", "offset", "length"), "row")
    parts = rows.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return parts.select("sequence_id", "n_tokens", F.col("parts.doc_id").alias("doc_ids"), ids.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = tokenised_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return pack(checkpoint(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
