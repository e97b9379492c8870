"""Byte-pair encoding of whole texts, long ones in parallel, and decoding.

A long text is halved until its parts are short enough, wherever the cuts fall. The parts are encoded as
rows of their own, and then joined in pairs, as a tree: a window around each cut is encoded again, and
grows until its tokens agree with those of the part on the left and of the part on the right. The result is
the encoding of the undivided text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows
from cohortspark.llm.words import WordIds

PART_CHARS = 32_768
WINDOW_CHARS = 64
AGREE = 2  # tokens in a row that must be the same on either side of a cut


def _marked(tokenizer, text: str) -> list[tuple[int, int, int]]:
    e = tokenizer.encode(text, add_special_tokens=False)
    return [(i, a, b) for i, (a, b) in zip(e.ids, e.offsets)]


def _common(a: list, b: list) -> int:
    n = 0
    while n < len(a) and n < len(b) and a[n] == b[n]:
        n += 1
    return n


def join_encodings(tokenizer, left_text: str, left: np.ndarray, right_text: str, right: np.ndarray,
                   window: int = WINDOW_CHARS) -> np.ndarray:
    """Ids of ``left_text + right_text`` from the ids of both."""
    while True:
        a, b = left_text[-window:], right_text[:window]
        if len(a) == len(left_text) and len(b) == len(right_text):
            return np.array([t[0] for t in _marked(tokenizer, a + b)], np.int32)
        whole = _marked(tokenizer, a + b)
        at = {t: i for i, t in enumerate(whole)}
        # Tokens of each side whose place in the text is known: the window alone ends, or begins, like them.
        ours = _marked(tokenizer, a)
        known = _common([t[0] for t in ours[::-1]], left[::-1].tolist() if len(left) <= len(ours) else left[-len(ours):][::-1].tolist())
        begin = next(((at[ours[-k]], k) for k in range(known, AGREE - 1, -1)
                      if all(at.get(ours[-k + j], -1) == at.get(ours[-k], -9) + j for j in range(AGREE))), None)
        if len(a) == len(left_text):
            begin = (0, len(left))
        theirs = [(i, s + len(a), e + len(a)) for i, s, e in _marked(tokenizer, b)]
        known = _common([t[0] for t in theirs], right[:len(theirs)].tolist())
        end = next(((at[theirs[k]], k) for k in range(known - 1, AGREE - 2, -1)
                    if all(at.get(theirs[k - j], -1) == at.get(theirs[k], -9) - j for j in range(AGREE))), None)
        if len(b) == len(right_text):
            end = (len(whole) - 1, len(right) - 1)
        if begin and end and begin[0] <= end[0]:
            middle = np.array([t[0] for t in whole[begin[0]:end[0] + 1]], np.int32)
            return np.concatenate([left[:len(left) - begin[1]], middle, right[end[1] + 1:]])
        window *= 2


def join_tree(tokenizer, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Join neighbouring parts level by level."""
    while len(ids) > 1:
        pairs = range(0, len(ids) - 1, 2)
        odd = [texts[-1]] * (len(ids) % 2), [ids[-1]] * (len(ids) % 2)
        ids = [join_encodings(tokenizer, texts[i], ids[i], texts[i + 1], ids[i + 1]) for i in pairs] + odd[1]
        texts = [texts[i] + texts[i + 1] for i in pairs] + odd[0]
    return ids[0]


def encode_decode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                  part_chars: int = PART_CHARS) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``: its token ids without special tokens added, and the
    text that the tokenizer gives back for them. Null text counts as empty and has no ids. Repeated rows and
    ids each get their row; other columns are not read."""
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    size = F.char_length("text")

    def encode(ids, texts):
        words = WordIds.load(tokenizer_file)
        found = words.encode(texts)
        return {"doc_id": ids, "ids": found, "decoded": [*map(words.decode, found)]}

    short = map_rows(rows.filter(size <= part_chars).select("doc_id", "text"), encode,
                     f"doc_id {kind}, ids array<int>, decoded string")

    # 2^k parts of equal length, so that joining them in pairs retraces the halving.
    parts = F.pow(F.lit(2), F.ceil(F.log2(size / part_chars))).cast("int")
    step = F.ceil(size / parts).cast("int")
    long = rows.filter(size > part_chars).select("doc_id", "row", "text", step.alias("step"),
                                                 F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")) \
        .select("doc_id", "row", "part", F.substring("text", F.col("part") * F.col("step") + 1, F.col("step")).alias("text"))

    def encode_part(ids, row, part, texts):
        return {"doc_id": ids, "row": row, "part": part, "text": texts, "ids": WordIds.load(tokenizer_file).encode(texts)}

    def join(table: pa.Table) -> pa.Table:
        words = WordIds.load(tokenizer_file)
        table = table.sort_by("part")
        ids = join_tree(words.tokenizer, table["text"].to_pylist(), [np.array(x, np.int32) for x in table["ids"].to_pylist()])
        return pa.table({"doc_id": table["doc_id"][:1], "ids": pa.array([ids], pa.list_(pa.int32())), "decoded": [words.decode(ids)]})

    encoded = map_rows(long.repartition("row", "part"), encode_part, f"doc_id {kind}, row long, part int, text string, ids array<int>")
    return short.union(encoded.groupBy("row").applyInArrow(join, f"doc_id {kind}, ids array<int>, decoded string"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = encode_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
