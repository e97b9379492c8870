"""The stages from documents to training sequences, on documents made up for this test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from cohortspark.llm import packing

WORDS = "river stone light cloud house green paper music table water north seven horse apple train glass".split()
INSULT = "you zorking blatherskite"  # stands for abuse
SECRET = "password = hunter2Xk91pq"  # opens nothing
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def unpacked(sequences):
    """The text of every sequence, and all document ids."""
    encoder = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = []
    for r in sequences:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.n_tokens <= 1024
        texts.append(encoder.split.decode(ids.tolist()))
    return " ".join(texts), {i for r in sequences for i in r.doc_ids}


def test_each_decision_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    clean = [" ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "ed"]) for _ in range(60)) for _ in range(300)]
    toxic = [f"{' '.join(rng.choices(WORDS, k=20))} {INSULT} {' '.join(rng.choices(WORDS, k=20))}" for _ in range(150)]
    docs = [*enumerate(clean), *enumerate(toxic, 1000)]
    labels = [(i, 1, int(i >= 1000)) for i, _ in docs]
    docs += [(2000, clean[0]), (2001, clean[1].upper()), (2002, f"{clean[2]} {SECRET} {clean[3]}"), (2003, None), (2004, "")]
    text, kept = unpacked(corpus_pipeline.run(spark, write(spark, tmp_path, docs, labels)).collect())
    assert "zorking" not in text and not kept & set(range(1000, 2000))
    assert "hunter2" not in text and 2002 in kept
    assert len(kept & {0, 2000}) == len(kept & {1, 2001}) == len(kept & {2003, 2004}) == 1
    assert set(range(2, 300)) <= kept


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_without_text_or_labels(spark, tmp_path, docs):
    _, kept = unpacked(corpus_pipeline.run(spark, write(spark, tmp_path, docs, [])).collect())
    assert kept == {i for i, _ in docs}
