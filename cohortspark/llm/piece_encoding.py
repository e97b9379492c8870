"""Encoding and decoding with a SentencePiece model of the byte-pair kind, many words at a time.

Within a word the best-scored pair of neighbouring symbols is joined first. Here all new words of a batch lie
in flat arrays, one symbol after another. In each round every word finds the rank of its best pair, joins all
places that have it, from the left, and the arrays close up; it ends when no pair is left. A word that isn't
done after MOST_ROUNDS, such as a very long run of spaces, is finished pair by pair from a queue. Words recur,
so each Python process keeps the ids of short ones.
"""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortspark.llm.batches import map_rows

SPACE = "▁"          # how the vocabulary writes a space
KEPT_WORDS = 500_000      # then the memory starts afresh
KEPT_CHARS = 48           # longer words are not kept, so the memory stays below some 150 MB
MOST_ROUNDS = 64
NONE = np.iinfo(np.int32).max

_loaded: dict[str, "PieceEncoder"] = {}


class PairTable:
    """Values of pairs of small numbers, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int], width: int):
        self.width = width
        keys = np.array([a * width + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.values = np.append(np.array(list(pairs.values()), np.int64)[order], NONE).astype(np.int32)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Value of each pair (a, b), NONE where there is none. Negative numbers belong to no pair."""
        key = a.astype(np.int64) * self.width + b
        at = np.searchsorted(self.keys, key)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.values[at], NONE)


class PieceEncoder:
    """Encodes like the sentencepiece library, for models that leave the text as it is but for a space put before it."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special}
        # Characters that occur in pieces only are symbols too, with numbers after those of the pieces.
        symbols = dict(pieces)
        for c in sorted(set("".join(pieces)).difference(pieces)):
            symbols[c] = len(ids) + len(symbols) - len(pieces)
        width = len(ids) + len(symbols) - len(pieces)

        self.size = len(ids)
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.unknown = model.unk_id()
        self.has_bytes = self.unknown not in self.byte_ids
        scores = np.array([model.get_score(i) for i in ids])
        self.rank = np.full(width + 1, NONE, np.int32)
        self.rank[:self.size] = np.unique(-scores, return_inverse=True)[1]
        joined = {}
        self.alone = np.zeros(width, bool)  # pieces whose joining can bring up a pair at least as good
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                a, b = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if a is not None and b is not None:
                    joined[a, b] = i
                    for part in (a, b):
                        self.alone[part] |= part < self.size and self.rank[i] <= self.rank[part]
        self.joined = PairTable(joined, width)
        # No piece holds other neighbours than these, so a word falls apart between any others.
        self.neighbours = PairTable({(ord(a), ord(b)): 1 for p in pieces for a, b in zip(p, p[1:])}, 0x110000)
        self.char_symbol = np.full(0x110000, -1, np.int32)
        for c, i in symbols.items():
            if len(c) == 1:
                self.char_symbol[ord(c)] = i
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        if any(SPACE in p.lstrip(SPACE) for p in pieces):  # pieces that reach over the end of a word
            self.words = lambda text: [text] if text else []
        self.written = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i) else
                        bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else
                        model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.known: dict[str, bytes] = {}

    @classmethod
    def load(cls, model_file: str) -> "PieceEncoder":
        if model_file not in _loaded:
            _loaded[model_file] = cls(model_file)
        return _loaded[model_file]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as 32-bit numbers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        n = len(chars)
        symbol = self.char_symbol[chars]
        apart = np.ones(n, bool)  # whether a part begins here
        apart[1:] = self.neighbours.find(chars[:-1], chars[1:]) == NONE
        apart[np.cumsum(lengths)[:-1]] = True

        final = np.full(n, -2, np.int32)  # symbols at the place of their first character, in the end
        place = np.arange(n)
        part = np.cumsum(apart) - 1
        merged = np.full(n, NONE, np.int32)
        inside = np.flatnonzero(~apart[1:])
        merged[inside] = self.joined.find(symbol[inside], symbol[inside + 1])
        rounds = 0
        while len(symbol):
            rounds += 1
            if rounds > MOST_ROUNDS:
                self._join_one_by_one(symbol, place, part, final)
                break
            ranks = np.where(merged == NONE, NONE, self.rank[np.minimum(merged, self.size)])
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(begins, append=len(part))
            best = np.minimum.reduceat(ranks, begins)
            going = np.repeat(best != NONE, sizes)
            final[place[~going]] = symbol[~going]
            hit = going & (ranks == np.repeat(best, sizes))
            at = np.flatnonzero(hit)
            # Of places that overlap, every second one from the left.
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            # Where joining can bring up a better pair, only the leftmost place of the part is joined now.
            first = np.diff(part[at], prepend=-1) != 0
            if len(at):
                firsts = np.flatnonzero(first)
                wait = np.logical_or.reduceat(self.alone[merged[at]], firsts)
                at = at[first | ~np.repeat(wait, np.diff(firsts, append=len(at)))]
            symbol[at] = merged[at]
            going[at + 1] = False
            new = np.zeros(len(symbol), bool)
            new[at] = True
            symbol, place, part, merged, new = symbol[going], place[going], part[going], merged[going], new[going]
            # The pairs on either side of a joined symbol are new.
            new[:-1] |= new[1:]
            again = np.flatnonzero(new)
            merged[again] = NONE
            again = again[again + 1 < len(part)]
            again = again[part[again] == part[again + 1]]
            merged[again] = self.joined.find(symbol[again], symbol[again + 1])
        return self._written_ids(final, chars, lengths)

    def _join_one_by_one(self, symbol: np.ndarray, place: np.ndarray, part: np.ndarray, final: np.ndarray) -> None:
        """Join the best pair, and the leftmost of equal ones, until none is left, and put the symbols in ``final``."""
        symbols, after = symbol.tolist(), [*range(1, len(symbol) + 1)]
        before, parts = [*range(-1, len(symbol) - 1)], [*part.tolist(), -1]
        table = {}

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and parts[i] == parts[j]:
                pair = symbols[i], symbols[j]
                if pair not in table:
                    table[pair] = int(self.joined.find(*np.array([pair]).T)[0])
                if table[pair] != NONE:
                    heapq.heappush(queue, (self.rank.item(table[pair]), i, *pair, table[pair]))

        queue: list[tuple[int, int, int, int, int]] = []
        for i in range(len(symbols)):
            offer(i)
        while queue:
            _, i, a, b, new = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j == len(symbols) or symbols[j] != b or parts[i] != parts[j]:
                continue  # one of the two has been joined meanwhile
            symbols[i], symbols[j], after[i] = new, -2, after[j]
            if after[j] < len(symbols):
                before[after[j]] = i
            if before[i] >= 0:
                offer(before[i])
            offer(i)
        left = np.array(symbols, np.int32)
        final[place[left != -2]] = left[left != -2]

    def _written_ids(self, final: np.ndarray, chars: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Ids per word; characters without a piece become their UTF-8 bytes."""
        ends = np.cumsum(lengths)
        counts = (final != -2).astype(np.int64)
        odd = np.flatnonzero((final == -1) | (final >= self.size))
        spelled = [self.byte_ids[list(chr(c).encode())] if self.has_bytes else np.array([self.unknown], np.int32) for c in chars[odd].tolist()]
        counts[odd] = [*map(len, spelled)]
        to = np.cumsum(counts)
        out = np.empty(to[-1] if len(to) else 0, np.int32)
        plain = (final >= 0) & (final < self.size)
        out[to[plain] - 1] = final[plain]
        for end, ids in zip(to[odd].tolist(), spelled):
            out[end - len(ids):end] = ids
        data, bounds = out.tobytes(), [0, *(4 * to[ends - 1]).tolist()]
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        wanted = set().union(*split)
        new = list(wanted.difference(self.known))
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = list(wanted)
        if new:
            self.known.update(zip(new, self.merge_words(new)))
        out = [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]
        for word in new:
            if len(word) > KEPT_CHARS:
                del self.known[word]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        return b"".join(map(self.written.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


def encode_decode(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs``: its piece ids without begin or end ids, and the text
    that they stand for.

    Null text counts as empty and has no ids. Repeated rows and ids each get their row, an empty table gives
    an empty result, and other columns are not read. Texts of any length are encoded whole.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(ids, texts):
        encoder = PieceEncoder.load(model_file)
        found = encoder.encode([t or "" for t in texts])
        return {"doc_id": ids, "ids": found, "decoded": [*map(encoder.decode, found)]}

    return map_rows(docs.select(F.col(doc_id), F.col(text)), run, f"doc_id {kind}, ids array<int>, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece count of every document, and digests of its ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    out = encode_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return out.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
