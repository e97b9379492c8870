"""Phrases against counts of every run of words."""

import random
import re
from collections import Counter

import pytest

from cohortspark.llm import collocations


def brute_force(rows, top, least):
    count, total = {}, Counter()
    for _, text, lang in rows:
        f = count.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        strong = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in strong.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in strong.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = "The red FOX é and a house ran over x y ... the THE ß".split(" ")
    passage = "to be or not to be that is"
    out = [(i, rng.choice(["", passage + " "]) + "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(rng.choice([1, 20, 90]))),
            rng.choice(["en", "en", "en", None, "de"])) for i in range(150)]
    return out + [(1, None, "en"), (2, "", None), (3, None, "fr"), (4, "go on " * 3000, "en"), out[0], out[0], (5, "one", "it")]


@pytest.mark.parametrize("top, least, counters", [(2000, 30, 1 << 25), (15, 3, 1 << 25), (2000, 5, 1 << 4), (2000, 300, 1 << 20)])
def test_phrases_match_a_count_of_all_runs(spark, rows, top, least, counters):
    """Also with so few counters that none can tell what is rare."""
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, word string").repartition(3)
    got = collocations.collocations(docs, top, least, counters=counters).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, top, least)


def test_long_texts_are_split_in_slices(monkeypatch):
    import pyarrow as pa
    batch = pa.record_batch({"lang": ["en"], "text": ["one two. three\tfour  " * 50 + "x" * 100]})
    whole = next(collocations.numbered_words([batch]))
    monkeypatch.setattr(collocations, "SLICE", 7)
    words, ids = next(collocations.numbered_words([batch]))
    assert words == whole[0] and ids["en"].tolist() == whole[1]["en"].tolist()


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


@pytest.mark.parametrize("least", [1, 3, 40])
def test_packed_counters_keep_as_many_as_count(least):
    import numpy as np
    found = np.sort(np.random.default_rng(5).integers(0, 1 << 10, 5000).astype(np.uint32) * 1000)
    got = Counter()
    for block, n, steps in collocations.pack_counters(found, least, 1 << 16):
        got.update((collocations.unpack_counters(n, steps) + (block << 16)).tolist())
    assert got == {k: min(n, least) for k, n in Counter(found.tolist()).items()}


def test_few_rare_phrases_pass_the_counters(spark):
    """However many phrases occur once: 4 million here, enough to fill a small table."""
    import numpy as np
    numbers = np.random.default_rng(6).integers(0, 1 << 40, (100, 10_000))
    docs = spark.createDataFrame([("en", "so it goes " * 3 + " ".join(map(str, row))) for row in numbers.tolist()], "lang string, text string")
    found = collocations.frequent_counters(docs, 4)
    frequent = int(np.unpackbits(collocations.counter_bits(found, collocations.COUNTERS)).sum())
    assert 12 <= frequent < 50
