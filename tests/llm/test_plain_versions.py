"""Packing and toxicity training against plain versions, written out step by step."""

import math
import random

import numpy as np
import pytest

from cohortspark.llm import packing, toxicity


def plain_fill(lengths, capacity):
    """What each sequence holds in the end, with the whole sum of squares worked out for every choice."""
    gaps = []
    for size in sorted(lengths, reverse=True):
        def squares(gap, size=size):
            after = list(gaps)
            after.remove(gap)
            after.append(gap - size)
            return sum(after.count(g) ** 2 for g in set(after) if g > 0)

        room = sorted({g for g in gaps if g >= size})
        if room:
            gap = min(room, key=squares)  # of equal sums the smallest gap
            gaps.remove(gap)
            gaps.append(gap - size)
        else:
            gaps.append(capacity - size)
    return sorted(capacity - g for g in gaps)


@pytest.mark.parametrize("seed", range(6))
def test_pieces_go_where_the_sum_of_squares_is_least(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 1, 2, 7, 20, rng.randint(1, 20)]) for _ in range(150)]
    sequence, offset = packing.place(np.array(lengths), 20)
    held = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths)):
        assert o == held.get(s, 0), "no gaps and no overlaps"
        held[s] = o + n
    assert sorted(held.values()) == plain_fill(lengths, 20)


def test_nothing_to_pack():
    assert [len(a) for a in packing.place(np.zeros(0, np.int64), 20)] == [0, 0]


def test_weights_equal_those_of_one_feature_at_a_time():
    rng = random.Random(8)
    rows = [sorted(rng.sample(range(12), rng.randint(0, 6))) for _ in range(400)]
    labels = [int(3 in r and rng.random() < .9) for r in rows]
    bias = 1 << toxicity.BITS
    z, n = {}, {}

    def weight(f):
        at, seen = z.get(f, 0.0), n.get(f, 0.0)
        if abs(at) <= toxicity.L1:
            return 0.0
        return -(at - math.copysign(toxicity.L1, at)) / ((toxicity.BETA + math.sqrt(seen)) / toxicity.ALPHA + toxicity.L2)

    for _ in range(toxicity.EPOCHS):
        for row, label in zip(rows, labels):
            weights = {f: weight(f) for f in [*row, bias]}
            slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for f, w in weights.items():
                rate = (math.sqrt(n.get(f, 0.0) + slope ** 2) - math.sqrt(n.get(f, 0.0))) / toxicity.ALPHA
                z[f] = z.get(f, 0.0) + slope - rate * w
                n[f] = n.get(f, 0.0) + slope ** 2
    got = toxicity.fit([np.array(r, np.int32) for r in rows], np.array(labels))
    assert got[3] > 1 and not got[12:bias].any()
    assert np.allclose(got[[*range(12), bias]], [weight(f) for f in [*range(12), bias]])
