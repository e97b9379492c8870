"""The trie of conversations against a list of all their prefixes. The conversations are made up for the test."""

import hashlib
import random

import pytest

from cohortspark.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth int, node string"  # the last two clash with names used inside


def brute_force(conversations):
    """conversations: {id: [(role, text), ...]}"""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    out = {}
    for c in rng.sample(range(2000), 150):
        turns = [(rng.choice("ua"), rng.choice(["hi", "é", ""])) for _ in range(rng.choice([0, 1, 2, 5, 9]))]
        if out and rng.random() < .6:
            other = rng.choice(list(out.values()))
            turns = other[:rng.randrange(len(other) + 1)] + turns[:rng.choice([0, 0, 2, 9])]
        out[c] = turns
    long = [("u", str(i % 7)) for i in range(120)]
    return out | {3000: long, 3001: long[:77], 3002: long[:100] + [("u", "other")], 3003: long}


@pytest.mark.parametrize("crowd", [prefix_trie.CROWD, 20, 2, 0])
def test_nodes_match_all_prefixes(spark, conversations, crowd):
    """With few, many and only crowded nodes."""
    rows = [(c, i - 1 if i else None, role or None, text or None, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "u", "no id", 1, "x")], SCHEMA).repartition(4)
    ids = spark.createDataFrame([(c, 1) for c in conversations], "conv_id long, turn int")
    got = [tuple(r) for r in prefix_trie.conversation_trie(turns, ids, crowd).collect()]
    want = brute_force(conversations)
    assert len(got) == len(want) and set(got) == want


def test_repeated_turns_count_and_no_rows_give_no_nodes(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a")] * 2 + [(2, 0, "u", "a")], "conv_id long, turn int, role string, text string")
    assert {tuple(r)[:4] for r in prefix_trie.conversation_trie(turns).collect()} == {(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 1)}
    assert prefix_trie.conversation_trie(turns.limit(0)).count() == 0


def test_exit_is_found_among_handles():
    rng = random.Random(2)

    def path(turns):
        out, last = [], b""
        for t in turns:
            last = hashlib.blake2b(last + t.encode(), digest_size=prefix_trie.DIGEST).digest()
            out.append(last)
        return b"".join(out)

    trie, known = prefix_trie.ZFastTrie(), set()
    for i in range(1500):
        base = rng.choice(sorted(known)) if known and rng.random() < .8 else ""
        turns = base[:rng.randrange(len(base) + 1)] + "".join(rng.choices("ab", k=rng.randrange(1, 40)))
        shared = max((sum(1 for _ in iter_common(turns, other)) for other in known), default=0)
        assert trie.exit_node(path(turns), 0)[1] == shared
        trie.insert(i, path(turns), [1] * len(turns), 0)
        known.add(turns)


def iter_common(a, b):
    for x, y in zip(a, b):
        if x != y:
            return
        yield x
