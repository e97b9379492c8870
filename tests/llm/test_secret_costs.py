"""Secret patterns and guess costs against plain versions. All credentials here are made up for the tests."""

import math
import random
import string
import time

import pytest

from cohortspark.llm import secret_scan

RANKS = {"river": 10, "stone": 200, "ivers": 5000, "token": 30}


def cheapest(value):
    """The fewest guesses over every way to cut ``value``, one cut after the other."""
    single = secret_scan._per_character(value)

    def span(part):
        low, costs = part.lower(), [single] if len(part) == 1 else []
        capitals = 0 if low == part else math.log10(2)
        if low in RANKS:
            costs.append(math.log10(1 + RANKS[low]) + capitals)
        costs += [cost + capitals for end, cost in secret_scan.walks(low, 0) if end == len(low)]
        if secret_scan.DATE.fullmatch(part):
            costs.append(secret_scan.DATE_GUESSES)
        return min(costs, default=math.inf)

    def rest(at):
        return min((span(value[at:end]) + rest(end) for end in range(at + 1, len(value) + 1)), default=0.0)
    return rest(0)


@pytest.mark.parametrize("value", ["rivers7", "Stone1987", "qwertyX9", "1qaz2wsx", "tokenivers", "zse4Rfv", "x9$Kq2!v", "abcdxyz"])
def test_guesses_are_the_cheapest_cut(value):
    assert secret_scan.guesses(value, RANKS) == pytest.approx(cheapest(value))


def test_repeats_and_walks_cost_little():
    assert secret_scan.guesses("ab1ab1ab1ab1", {}) < secret_scan.guesses("ab1cd2ef3gh4", {}) / 2
    assert secret_scan.guesses("1qaz2wsx3edc", {}) < secret_scan.MIN_GUESSES < secret_scan.guesses("1kaw2psx8edn", {})


def plain_spans(text):
    """The fixed patterns, read character by character."""
    out = []
    value = set(string.ascii_letters + string.digits + "+/_.=-")

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    at = 0
    while at < len(text):
        ends = []
        for word in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(word)].lower() != word:
                continue
            i = at + len(word)
            i = run(i + (text[i:i + 1] in ("'", '"')), " ")
            if text[i:i + 1] not in (":", "="):
                continue
            i = run(i + 1, " ")
            i += text[i:i + 1] in ("'", '"')
            if run(i, value) > i:
                ends.append((i, run(i, value)))
        if ends:
            out += [("assign", at, ends[0][1])] if ends[0][1] - ends[0][0] >= 6 else []
            at = ends[0][1]
        else:
            at += 1
    for kind, first, allowed, least in (("access", "AKIA", string.ascii_uppercase + string.digits, 20), ("hex", "", "0123456789abcdef", 24)):
        at = 0
        while at < len(text):
            end = run(at + len(first), allowed) if text.startswith(first, at) else at
            if end > at + len(first):
                out += [(kind, at, end)] if end - at >= least else []
                at = end
            else:
                at += 1
    return sorted(out, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_fixed_patterns_equal_a_plain_reading():
    rng = random.Random(2)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", ":", "=", " ", '"', "'", "AKIA", "AKIA" + "Q7" * 8, "0af3" * 6, "0af3" * 5, "x", "é", "zz9+/", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=12))
        assert [s[:3] for s in secret_scan.find(text, RANKS) if s[0] != "guess"] == plain_spans(text), text


@pytest.mark.parametrize("text", ["token_" * 170_000 + "=", "token" + " " * 1_000_000, 'password="' * 50_000])
def test_long_texts_take_seconds(text):
    start = time.monotonic()
    secret_scan.find(text, RANKS)
    assert time.monotonic() - start < 20
