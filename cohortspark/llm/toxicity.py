"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has its own learning rate, and the L1 penalty leaves
most of them at exactly zero, so the model stays small enough to travel to every task. Training reads a
bounded sample of the labelled documents.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import bounded_sample, fold, keep_rows, map_rows

SAMPLE_ROWS = 24_000  # labelled documents that training reads, at most: one task learns from them in turn
EPOCHS = 3
BITS = 20             # hashed features: 2^20; one more weight is the intercept
# Of 47 settings, those with the smallest log loss in cross-validation over the training rows.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 1e-4
THRESHOLD = 0.3

_word = re.compile(r"\w+")


def features(text: str | None) -> np.ndarray:
    """Hashed features of a whole text: words, pairs of neighbours, and pairs with one word between."""
    words = _word.findall((text or "").lower())
    w = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint64, len(words))
    pairs, skips = w[:-1] * np.uint64(0x9E3779B1) + w[1:], w[:-2] * np.uint64(0x85EBCA77) + w[2:]
    mixed = np.concatenate([w, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - BITS)).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights after FTRL-proximal over the rows, in order, EPOCHS times. A row has each feature once."""
    n, z = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(z, n):
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for at, y in zip(rows, labels):
            at = np.append(at, len(z) - 1)
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
    return weights(z, n)


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights from ``labelled`` (doc_id, text, label 0 or 1); about ``sample_rows`` rows at most are read.
    Without rows every weight is zero."""
    sample = bounded_sample(labelled.filter("label in (0, 1)"), F.col("doc_id"), sample_rows)
    rows = map_rows(sample.select(F.xxhash64("doc_id", F.lit("order")).alias("at"), F.col("label").cast("int"), "text"),
                    lambda at, labels, texts: {"at": at, "label": labels, "features": [np.unique(features(t)) for t in texts]},
                    "at long, label int, features array<int>")

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["at", "label"])
        w = fit(pdf["features"].tolist(), pdf["label"].to_numpy())
        return pd.DataFrame({"feature": np.flatnonzero(w), "weight": w[w != 0]})

    found = rows.groupBy().applyInPandas(learn, "feature int, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1)
    weights[found["feature"].to_numpy(int)] = found["weight"]
    return weights


class Scorer:
    """Probability that a whole text is toxic. A null or empty text has the score of one without features."""

    def __init__(self, spark: SparkSession, weights: np.ndarray):
        at = np.flatnonzero(weights[:-1]).astype(np.int32)
        self.sent = spark.sparkContext.broadcast((at, weights[at], float(weights[-1])))
        self.table: np.ndarray | None = None

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        at, values, intercept = self.sent.value
        if self.table is None:
            self.table = np.zeros(1 << BITS)
            self.table[at] = values
        sums = np.full(len(texts), intercept)
        for i, text in enumerate(texts):
            found = features(text)
            sums[i] += self.table[np.unique(found[self.table[found] != 0])].sum()  # a feature counts once
        return 1 / (1 + np.exp(-np.clip(sums, -35, 35)))


def score(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``. Other columns are not read."""
    kind = docs.schema[doc_id].dataType.simpleString()
    scorer = Scorer(docs.sparkSession, weights)
    return map_rows(docs.select(F.col(doc_id), F.col(text)), lambda ids, texts: {"doc_id": ids, "score": scorer(texts)},
                    f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, weights: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns. Rows whose words don't raise the score above
    that of an empty text stay too, so that empty texts stay, and all texts when the model has learned nothing."""
    scorer = Scorer(docs.sparkSession, weights)

    def stay(texts: list[str | None]) -> list[bool]:
        scores = scorer([None, *texts])
        return ((scores < threshold) | (scores <= scores[0]))[1:].tolist()

    return keep_rows(docs, text, stay)


def learned(spark: SparkSession, data_dir: str) -> np.ndarray:
    """Weights learned from the labelled documents outside fold 2 of 4."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return train(docs.join(labels.filter(fold(F.col("doc_id"), 4) != 2), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; fold 2 of 4 is held out from training."""
    out = score(spark.read.parquet(f"{data_dir}/documents.parquet"), learned(spark, data_dir))
    return out.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
