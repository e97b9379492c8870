"""Words and their pieces as the language model sees them."""

import re
import time

import numpy as np

from cohortspark.llm import language


def test_words_hold_letters_only():
    assert language._words("½ Cup x²y, naïve_CAFÉ 12 Ⅷb") == ["cup", "x", "y", "naïve", "café", "b"]
    assert language._words("² ½ 7") == language._words(None) == []


def test_finding_words_costs_little_more_than_a_plain_pattern():
    text = "déjà vu anblewh sttible, " * 20_000
    plain = re.compile(r"[^\W\d_]+")

    def seconds(fn):
        took = []
        for _ in range(5):
            began = time.perf_counter()
            fn(text)
            took.append(time.perf_counter() - began)
        return min(took)
    assert seconds(language._words) < 4 * seconds(plain.findall)


def test_pieces_are_found_at_every_place():
    pieces = ["▁", "a", "b", "ab", "▁ab", "bab", "é"]
    model = language.LanguageModel(["x"], {p: np.array([0.1]) for p in pieces})
    texts = ["▁abab", "▁bébx"]
    for size, rows in enumerate(model.piece_rows(texts), 1):
        wanted = [[pieces.index(t[i:i + size]) + 1 if i + size <= 5 and t[i:i + size] in pieces else 0 for i in range(5)] for t in texts]
        assert rows.tolist() == wanted
