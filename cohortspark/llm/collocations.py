"""Phrases of two to four words that occur far more often than their parts would suggest.

Only the longest windows are counted: from every word, the word itself and the three that lead it, padded with
nulls at the end of a piece of text. Spark's ROLLUP then sums windows into the counts of all shorter
phrases, as each phrase begins a window wherever it occurs.

Most windows of a corpus are rare, and no phrase of the result lies in them. A table of hashed counters, filled in a
pass before, tells which phrases are certainly rare, and windows end before those. Where the table can't tell, a
window stays whole, so counts are exact whatever the corpus holds. The table has many more counters than a task
could hold: tasks send the numbers of those that they met, and each part of the table is summed by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortspark.session import checkpoint

LEADS = ["word", "lead1", "lead2", "lead3"]
COUNTERS = 1 << 30         # in all; a task holds one bit for each. Enough for some 30 GB of text
BLOCK = 1 << 24            # counters that are summed together
COUNTED_AT_ONCE = 1 << 24  # phrases whose counters a task holds, about
WINDOWS_AT_ONCE = 1_000_000  # words that a task holds, about
ROWS_AT_ONCE = 100_000
SLICE = 1 << 20            # bytes of a text that are split at once, about
NO_LANG = "und"

BREAK = b"\xff"            # in no UTF-8 text; stands where a piece of text ends
_plain = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)


class _Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return self[key]


def numbered_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], dict[str, np.ndarray]]]:
    """Words of the texts in batches of (lang, text): the distinct words, and per language the numbers of
    all words in order, with 0 where a piece of text ends."""
    numbers, found, size = _Numbers({BREAK: 0}), {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = (text.as_py() or "").encode().translate(_plain)
            ids = found.setdefault(NO_LANG if lang is None else lang, [])
            at = 0
            while at < len(data):
                end = data.find(b" ", at + SLICE)
                end = len(data) if end < 0 else end
                words = data[at:end].replace(BREAK, b" \xff ").split()
                ids.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(words)
                at = end
            ids.append(np.zeros(1, np.int32))
            if size >= WINDOWS_AT_ONCE:
                yield list(numbers), {k: np.concatenate(v) for k, v in found.items()}
                numbers, found, size = _Numbers({BREAK: 0}), {}, 0
    if found:
        yield list(numbers), {k: np.concatenate(v) for k, v in found.items()}


def phrase_counters(words: list[bytes], lang: str, ids: np.ndarray, counters: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, 3 and 4 words: how many lead the first, where they begin, and the counter of each. The
    receiver may send back which of them may go on to more words."""
    hashes = pd.util.hash_array(np.array([*words, lang.encode()], object), categorize=False)
    padded = np.append(ids, np.zeros(len(LEADS), np.int32))
    at = np.flatnonzero(ids)
    key = hashes[padded[at]] ^ hashes[-1]
    for lead in range(len(LEADS)):
        if lead:
            on = padded[at + lead] > 0
            at = at[on]
            key = (key[on] ^ (key[on] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[padded[at + lead]]
        mixed = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        go_on = yield lead, at, mixed >> np.uint64(65 - counters.bit_length())
        if go_on is not None:
            at, key = at[go_on], key[go_on]


def pack_counters(found: np.ndarray, min_count: int, size: int) -> Iterator[tuple[int, int, bytes]]:
    """Counters that were met, in order and once for each time, in blocks of ``size``: block, how many, and the steps from one to the next. None
    is kept more than ``min_count`` times."""
    more = np.append(np.ones(min(min_count, len(found)), bool), found[min_count:] != found[:-min_count])
    found = found[more]
    blocks, starts = np.unique(found // size, return_index=True)
    for block, part in zip(blocks.tolist(), np.split(found, starts[1:])):
        steps = np.diff(part - np.uint32(block * size), prepend=np.uint32(0))
        # Low bytes first, then all the higher ones, which are mostly zero.
        yield block, len(part), pa.compress(steps.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_counters(n: int, steps: bytes) -> np.ndarray:
    """Counters of one block, numbered from its start."""
    planes = np.frombuffer(pa.decompress(steps, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.cumsum(planes.T.copy().view(np.uint32).ravel(), dtype=np.int64)


def frequent_counters(texts: DataFrame, min_count: int, counters: int = COUNTERS) -> dict[int, bytes]:
    """Which of ``counters`` counters, a power of two up to 2^32, have reached ``min_count``: compressed bits by block, without blocks
    that have none. Phrases of the others are certainly rarer."""
    size = min(BLOCK, counters)
    kind = np.uint8 if min_count < 128 else np.uint32

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[pa.RecordBatch]:
            met = np.concatenate(found)
            found.clear()
            met.sort()
            for block, n, steps in pack_counters(met, min_count, size):
                yield pa.record_batch({"block": pa.array([block], pa.int32()), "n": pa.array([n], pa.int32()), "steps": pa.array([steps], pa.binary())})

        found, held = [], 0
        for words, langs in numbered_words(batches):
            for lang, ids in langs.items():
                for _, _, counter in phrase_counters(words, lang, ids, counters):
                    found.append(counter.astype(np.uint32))
                    held += len(counter)
            if held >= COUNTED_AT_ONCE:
                yield from send()
                held = 0
        if held:
            yield from send()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n, steps in zip(*(c.to_pylist() for c in batch.columns)):
                counts = total.setdefault(block, np.zeros(size, kind))
                at = unpack_counters(n, steps)
                np.add.at(counts, at, kind(1))
                counts[at] = np.minimum(counts[at], min_count)
        for block, counts in total.items():
            reached = counts >= min_count
            if reached.any():
                yield pa.record_batch({"block": pa.array([block], pa.int32()),
                                       "bits": pa.array([pa.compress(np.packbits(reached).tobytes(), "zstd", asbytes=True)], pa.binary())})

    blocks = texts.mapInArrow(count, "block int, n int, steps binary").repartition(counters // size, "block").mapInArrow(add, "block int, bits binary")
    return {row.block: bytes(row.bits) for row in blocks.collect()}  # one bit a counter at most


def counter_bits(blocks: dict[int, bytes], counters: int) -> np.ndarray:
    size = min(BLOCK, counters) // 8
    bits = np.zeros(counters // 8, np.uint8)
    for block, packed in blocks.items():
        bits[block * size:(block + 1) * size] = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8)
    return bits


def count_windows(texts: DataFrame, frequent: dict[int, bytes], counters: int = COUNTERS) -> DataFrame:
    """(lang, word, lead1, lead2, lead3, n): how often each window occurs. Windows end before phrases that are certainly rare."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = counter_bits(sent.value, counters)
        for words, langs in numbered_words(batches):
            spelled = pa.array([None, *words[1:]], pa.binary()).cast(pa.string())
            for lang, ids in langs.items():
                columns = np.zeros((len(LEADS), len(ids)), np.int32)
                phrases = phrase_counters(words, lang, ids, counters)
                step = next(phrases, None)
                while step:
                    lead, at, counter = step
                    stays = (bits[counter >> np.uint64(3)] >> (7 - (counter & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                    columns[lead, at[stays]] = ids[at[stays] + lead]
                    try:
                        step = phrases.send(stays)
                    except StopIteration:
                        step = None
                table = pa.table(dict(zip(LEADS, columns[:, ids > 0]))).group_by(LEADS, use_threads=False).aggregate([([], "count_all")])
                table = table.sort_by([(c, "ascending") for c in LEADS])  # neighbours that begin alike take less room on their way
                for part in table.to_batches(max_chunksize=ROWS_AT_ONCE):
                    yield pa.record_batch({"lang": pa.array([lang] * len(part), pa.string())} |
                                          {c: spelled.take(part.column(c)) for c in LEADS} | {"n": part.column("count_all")})

    found = texts.mapInArrow(run, "lang string, " + "".join(f"{c} string, " for c in LEADS) + "n long")
    return found.groupBy("lang", *LEADS).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """(lang, words, n) for every phrase that occurs ``min_count`` times; no words at all stand for all words of the language.

    The longest phrases are whole windows, which are counted already, so only their beginnings move once more."""
    # One condition on the count as well: on words alone, Spark would filter before it counts, and count twice.
    longest = windows.filter(F.when(F.col("n") >= min_count, F.col(LEADS[-1]).isNotNull())).select("lang", F.array(*LEADS).alias("words"), "n")
    begins = LEADS[:-1]
    summed = windows.rollup("lang", *begins).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    last = F.coalesce(*[F.when(F.col("left_out") == 2 ** k - 1, F.col(c)) for k, c in enumerate(begins[::-1])])
    whole = F.col("left_out") == 2 ** len(begins) - 1
    shorter = summed.filter(whole | (last.isNotNull() & (F.col("n") >= min_count))) \
        .select("lang", F.array_compact(F.array(*begins)).alias("words"), "n")
    return longest.unionByName(shorter)


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 30, contained_percent: int = 80,
                 lang: str = "lang", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) with the ``top`` phrases of each language.

    A phrase of two to four words that occurs ``a`` times, ``min_count`` at least, is cut in two where ``2000000 * a / (l + r)`` is
    smallest, ``l`` and ``r`` being how often its parts occur, and that is its score; of equal cuts the first counts.
    It is left out if a longer such phrase holds it and occurs ``contained_percent`` of its times. ``n`` counts all words of
    the language. Ranks go by score, then ``a``, then phrase.

    Phrases stay within a piece of text between full stops, commas and the like. Letters A to Z count as lower case.
    Null text has no words, and a null language is ``und``. Repeated rows count as often as they occur; an empty table
    gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = checkpoint(phrase_counts(count_windows(texts, frequent_counters(texts, min_count, counters), counters), min_count))
    phrases = counts.filter("size(words) > 0").select("lang", F.concat_ws(" ", "words").alias("phrase"), "n")
    long = counts.filter("size(words) > 1").select("lang", "words", F.concat_ws(" ", "words").alias("phrase"), F.col("n").alias("a"))

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")) \
        .select("lang", "phrase", "a", "k", F.expr("concat_ws(' ', slice(words, 1, k))").alias("left"),
                F.expr("concat_ws(' ', slice(words, k + 1, size(words)))").alias("right"))
    cuts = cuts.join(phrases.toDF("lang", "left", "l"), ["lang", "left"]).join(phrases.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")

    inside = long.filter("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("size")) \
        .select("lang", "a", F.explode(F.expr("transform(sequence(1, size(words) - size + 1), i -> concat_ws(' ', slice(words, i, size)))")).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    held = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * contained_percent
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(~F.coalesce(held, F.lit(False)))

    # The first of each of many parts of a language, and then the first of those.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("size(words) = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
