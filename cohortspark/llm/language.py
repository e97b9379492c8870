"""Language of a text from unigram models over the pieces of a public vocabulary.

Each language has a probability for every piece. A word's likelihood is the sum over all ways to cut it
into pieces, found by the forward algorithm, and a text's is the product over its words. Words recur, so
each Python process works out a word once.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import bounded_sample, fold, map_rows

SAMPLE_ROWS = 12_000  # labelled documents whose pieces are counted, at most
SMOOTHING = 0.1       # added to every count
UNKNOWN = 1e-9        # probability of a character that no piece holds, the same for all languages
KEPT_WORDS = 500_000  # then the memory starts afresh
UNDETERMINED = "und"

_ascii_letters = re.compile("[a-z]+")
_letters = re.compile(r"[^\W\d_]+")
START = "▁"      # the vocabulary's sign for the start of a word
CODE_BITS = 21   # of a character


def _words(text: str | None) -> list[str]:
    text = (text or "").lower()
    if text.isascii():
        return _ascii_letters.findall(text)
    words = _letters.findall(text)
    if "".join(words).isalpha() or not words:
        return words
    # Fractions, raised numbers and the like count as parts of words in patterns, but aren't letters.
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


class LanguageModel:
    def __init__(self, langs: list[str], pieces: dict[str, np.ndarray]):
        self.langs = langs
        row = {p: i + 1 for i, p in enumerate(pieces)}  # row 0: no such piece
        self.table = np.vstack([np.zeros(len(langs)), *pieces.values()])
        self.longest = max(map(len, pieces), default=1)
        # A tree of the pieces' beginnings: each node leads on by a character, and has the row of the piece that ends there.
        nodes: dict[str, int] = {"": 0}
        edges = []
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in nodes:
                    nodes[piece[:size]] = len(nodes)
                    edges.append((nodes[piece[:size - 1]] << CODE_BITS | ord(piece[size - 1]), nodes[piece[:size]]))
        self.edges, self.ends = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
        self.rows = np.fromiter((row.get(beginning, 0) for beginning in nodes), np.int32, len(nodes))
        self.known: dict[str, int] = {}
        self.likelihoods = np.zeros((0, len(langs)))

    def piece_rows(self, texts: list[str]) -> list[np.ndarray]:
        """For pieces of 1, 2, … characters: the row of the piece that begins at each place of each text, 0 where there is
        none. The texts are equally long."""
        codes = np.array(texts).view(np.uint32).reshape(len(texts), -1).astype(np.int64)
        length = codes.shape[1]
        at, codes, found = np.arange(codes.size), codes.ravel(), []
        node = np.zeros(len(at), np.int64)
        for size in range(1, min(length, self.longest) + 1):
            fits = at % length <= length - size
            at, node = at[fits], node[fits]
            step = node << CODE_BITS | codes[at + size - 1]
            edge = np.minimum(np.searchsorted(self.edges, step), len(self.edges) - 1)
            known = self.edges[edge] == step
            at, node = at[known], self.ends[edge[known]]
            rows = np.zeros(codes.size, np.int32)
            rows[at] = self.rows[node]
            found.append(rows.reshape(len(texts), length))
        return found

    def word_likelihoods(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, summed over all its segmentations."""
        out = np.empty((len(words), len(self.langs)))
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w) + 1, []).append(i)
        for length, at in by_length.items():
            pieces = self.piece_rows([START + words[i] for i in at])
            ahead = [np.ones((len(at), len(self.langs)))]  # likelihood of each beginning, as far back as a piece reaches
            scale = np.zeros(len(at))
            for end in range(1, length + 1):
                rows = pieces[0][:, end - 1]
                p = self.table[rows]
                p[rows == 0] = UNKNOWN
                total = ahead[-1] * p
                for size in range(2, min(end, self.longest) + 1):
                    rows = pieces[size - 1][:, end - size]
                    some = np.flatnonzero(rows)
                    if len(some):
                        total[some] += ahead[-size][some] * self.table[rows[some]]
                ahead = [*ahead[-self.longest + 1:], total] if self.longest > 1 else [total]
                if end % 16 == 0:  # long runs of letters would underflow
                    most = total.max(axis=1)
                    scale += np.log(most)
                    ahead = [a / most[:, None] for a in ahead]
            out[at] = np.log(ahead[-1]) + scale[:, None]
        return out

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text, all languages being equally likely before."""
        if not self.langs:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = [*map(_words, texts)]
        new = list(set().union(*words).difference(self.known))
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            self.likelihoods = self.likelihoods[:0]
            new = list(set().union(*words))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        if new:
            self.likelihoods = np.vstack([self.likelihoods, self.word_likelihoods(new)])
        langs, scores = [], np.zeros(len(texts))
        for i, ws in enumerate(words):
            if not ws:
                langs.append(UNDETERMINED)
                continue
            total = self.likelihoods[np.fromiter(map(self.known.__getitem__, ws), np.int64, len(ws))].sum(axis=0)
            best = int(total.argmax())
            langs.append(self.langs[best])
            scores[i] = 1 / np.exp(np.maximum(total - total[best], -700)).sum()
        return langs, scores


def train(labelled: DataFrame, vocabulary_file: str, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Piece probabilities per language from ``labelled`` (doc_id, text, lang). About ``sample_rows`` rows at
    most are read; rows without text or language are left out. What reaches the driver is one count per
    piece and language."""
    sample = bounded_sample(labelled.filter("lang is not null and text is not null"), F.col("doc_id"), sample_rows)

    def count(langs, texts):
        model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
        counts: dict[str, Counter] = {}
        for lang, text in zip(langs, texts):
            counts.setdefault(lang, Counter()).update(_words(text))
        rows = []
        for lang, words in counts.items():
            pieces = Counter()
            for cut, n in zip(model.encode(list(words), out_type=str, num_threads=1), words.values()):
                for p in cut:
                    pieces[p] += n
            rows += [(lang, p, n) for p, n in pieces.items()]
        return dict(zip(("lang", "piece", "n"), map(list, zip(*rows)))) if rows else {"lang": [], "piece": [], "n": []}

    counts = map_rows(sample.select("lang", "text"), count, "lang string, piece string, n long") \
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    at = {p: i for i, p in enumerate(pieces)}
    table = np.full((len(pieces), len(langs)), SMOOTHING)
    for lang, piece, n in counts.itertuples(index=False):
        if piece in at:
            table[at[piece], langs.index(lang)] += n
    return LanguageModel(langs, dict(zip(pieces, table / table.sum(axis=0))))


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang, score) for every row of ``docs``, from its whole text. A text that is null or has no
    letter is ``und`` with score 0, and so is every text if no language was learned. Of languages that are
    equally likely the first by name is given. Other columns are not read."""
    kind = docs.schema[doc_id].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(ids, texts):
        langs, scores = sent.value.predict(texts)
        return {"doc_id": ids, "lang": langs, "score": scores}

    return map_rows(docs.select(F.col(doc_id), F.col(text)), run, f"doc_id {kind}, lang string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = train(docs.filter(fold(F.col("doc_id"), 5) != 0).select("doc_id", "text", "lang"), vocabulary)
    return identify(docs, model).select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
                                        F.col("lang").alias("lang_pred"), "score")
