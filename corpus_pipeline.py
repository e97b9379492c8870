"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it has kept, and its decisions take effect: toxic
documents go, then exact copies, then near copies; secrets are masked; and what is left is packed into
sequences of token ids. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import exact, packing, secret_scan, simhash, toxicity
from cohortspark.session import checkpoint


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.drop_toxic(docs, toxicity.learned(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact.drop_exact_duplicates(docs, from_files=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of three-word shingles lie within two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2, from_files=True)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked and n_chars counted anew."""
    masked = secret_scan.mask_secrets(docs, _tokenizer("word_bpe_49k.json"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 1024 token ids, of 16 bits each, with the documents that each holds."""
    pieces = checkpoint(packing.tokenised_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken"), id_bytes=2)
                        .withColumn("row", F.monotonically_increasing_id()))
    return packing.sequences(pieces, packing.pack(pieces.select("row", "doc_id", "piece", "length")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, data_dir))
    return docs
