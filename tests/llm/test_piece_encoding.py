"""SentencePiece encoding against the sentencepiece library."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cohortspark.llm import piece_encoding

ALPHABETS = ["abcdefghijklmnopqrstuvwxyz", "ab", "th e in  ", "'srtevmld!?.-=", "aé̀ ñ", "12 3a", "日本語漢字かな的是",
             "😀👩‍👧a ", "한국어가", "  \n\t▁", "\x00<s>0x41", "-=_*#/ "]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("rounds", [piece_encoding.MOST_ROUNDS, 2])
def test_ids_and_text_equal_the_library(model_file, monkeypatch, rounds):
    """Also when nearly all words are finished from the queue."""
    monkeypatch.setattr(piece_encoding, "MOST_ROUNDS", rounds)
    encoder, library, rng = piece_encoding.PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file), random.Random(7)
    texts = []
    for size in [0, 1, 3, 8, 30, 200] * 300:
        one = rng.choice(ALPHABETS)
        texts.append("".join(rng.choice(one if rng.random() < .8 else rng.choice(ALPHABETS)) for _ in range(size)))
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == library.decode(ids.tolist())


def test_very_long_words_take_little_time_and_are_not_kept(model_file):
    encoder, library, rng = piece_encoding.PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file), random.Random(7)
    for text in (" " * 300_000, "x" * 300_000, "".join(rng.choices(ALPHABETS[0], k=300_000)), "- " * 50_000 + "-" * 100_000):
        assert encoder.encode([text])[0].tolist() == library.encode(text)
    assert max(map(len, encoder.known)) <= piece_encoding.KEPT_CHARS


def test_memory_starts_afresh_when_full(model_file, monkeypatch):
    monkeypatch.setattr(piece_encoding, "KEPT_WORDS", 3)
    encoder, library = piece_encoding.PieceEncoder(model_file), SentencePieceProcessor(model_file=model_file)
    for text in ("one two", "two three four five six", "one"):
        assert encoder.encode([text, text])[1].tolist() == library.encode(text)


def test_odd_rows(spark, model_file):
    schema = "doc_id long, text string, ids int, decoded string"  # the last two clash with columns of the result
    rows = [(1, None, 1, "x"), (2, "", 1, "x"), (3, "a  b\n", 1, "x"), (3, "a  b\n", 1, "x"), (None, "c", None, None), (4, "word " * 40_000, 1, "x")]
    got = piece_encoding.encode_decode(spark.createDataFrame(rows, schema), model_file).collect()
    library = SentencePieceProcessor(model_file=model_file)
    assert sorted((r.doc_id or 0, r.ids, r.decoded) for r in got) == sorted((i or 0, library.encode(t or ""), t or "") for i, t, *_ in rows)
    assert piece_encoding.encode_decode(spark.createDataFrame([], schema), model_file).count() == 0
    assert np.array_equal([*got[0].asDict()], ["doc_id", "ids", "decoded"])
