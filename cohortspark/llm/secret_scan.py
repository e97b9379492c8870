"""Secrets in text: key patterns, and credential values judged by what guessing them would cost.

Three fixed patterns find assigned keys, cloud access keys and long hexadecimal strings. Beside them, a value
that text gives as a password or the like is cut into the words, dates, repeats, keyboard walks and
brute-force characters that take the fewest guesses; a value that takes many is a secret.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows, replace_column

# The fixed patterns, in the order in which spans of equal start are listed.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ["assign", "access", "hex", "guess"]

# Words that make the value after them a credential, in four languages, and the value itself. A word may be part of an
# identifier (DB_PASSWORD, secretKey, pgpassword), but not of a longer word (secretary, author, compass).
CREDENTIAL = re.compile(r"""(?:(?i:pass(?:word|wd|phrase|code)|pwd|secret(?:key)?|token|api[_-]?key|credential|passwort|kennwort|contraseña|mot\x20de\x20passe)"""
                        r"""|(?<!(?i:com))(?<!(?i:sur))(?<!(?i:tres))(?<!(?i:by))(?i:pass|login)"""
                        r"""|(?:(?<![^\W\d_])|(?<=[a-z])(?=[A-Z]))(?i:pin|auth|clave))"""
                        r"""(?i:s?)(?!(?<=[^\W\d_A-Z])[^\W\d_A-Z]|(?<=[A-Z])[^\W\d_])""")
REST = re.compile(r"[\w.-]*")  # of the identifier
VALUE = re.compile(r"""["']?\]?\x20*[:=]+>?\x20*(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["']?([^\s"']+))""")
MIN_VALUE = 6
MIN_GUESSES = 8.0  # decimal logarithm: 10^8 guesses

# Rows of keys one below the other, and the alphabet: a walk goes from neighbour to neighbour.
KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm"]
ALPHABET = ["abcdefghijklmnopqrstuvwxyz"]
STEPS = {(0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1)}
LONGEST_SPAN = 26  # of words and walks; longer walks are several
DATE = re.compile(r"(?:19|20)\d\d|\d{1,2}[-/.]\d{1,2}[-/.](?:\d{4}|\d\d)|\d{4}[-/.]\d{1,2}[-/.]\d{1,2}"
                  r"|(?:0[1-9]|[12]\d|3[01])(?:0[1-9]|1[0-2])(?:19|20)\d\d|(?:19|20)\d\d(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])")
DATE_GUESSES = math.log10(365 * 120)
REPEAT = re.compile(r"(.{1,8}?)\1+")
_places = [{c: (row, i) for row, keys in enumerate(rows) for i, c in enumerate(keys)} for rows in (KEYBOARD, ALPHABET)]


def word_ranks(tokenizer_file: str) -> dict[str, int]:
    """Whole words of a tokenizer's vocabulary by rank; frequent words come first there."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    words = sorted((i, w[:-4]) for w, i in vocabulary.items() if w.endswith("</w>") and len(w) > 6 and w[:-4].isalpha())
    return {w: rank + 1 for rank, (_, w) in enumerate(words)}


def _per_character(value: str) -> float:
    kinds = ((str.islower, 26), (str.isupper, 26), (str.isdigit, 10), (lambda c: not c.isalnum(), 33))
    return math.log10(sum(n for test, n in kinds if any(map(test, value))) or 100)


def walks(low: str, start: int) -> Iterator[tuple[int, float]]:
    """(end, decimal logarithm of the guesses) of walks of three and more keys from ``start`` on. A straight one is
    told by its first key, direction and length; every turn by its place and new direction, too."""
    for places in _places:
        before, turns = None, 0
        for end in range(start + 2, min(start + LONGEST_SPAN, len(low)) + 1):
            a, b = places.get(low[end - 2]), places.get(low[end - 1])
            step = (b[0] - a[0], b[1] - a[1]) if a and b else None
            if step not in STEPS:
                break
            turns += before not in (None, step)
            before = step
            if end - start >= 3:
                yield end, math.log10(80 * (end - start)) + turns * math.log10(len(STEPS) * (end - start))


def guesses(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the fewest guesses that reach ``value``, over all ways to cut it into spans."""
    low, single = value.lower(), _per_character(value)
    spans: dict[int, list[tuple[int, float]]] = {}  # by end: start and cost
    for m in (m for at in range(len(value)) if (m := DATE.match(value, at))):
        spans.setdefault(m.end(), []).append((m.start(), DATE_GUESSES))
    for m in REPEAT.finditer(value):
        times = (m.end() - m.start()) // len(m[1])
        spans.setdefault(m.end(), []).append((m.start(), len(m[1]) * single + math.log10(times)))
    for start in range(len(low)):
        known = [(end, math.log10(1 + ranks[part])) for end in range(start + 3, min(start + LONGEST_SPAN, len(low)) + 1)
                 if (part := low[start:end]) in ranks]
        for end, cost in (*known, *walks(low, start)):
            capitals = 0.0 if value[start:end] == low[start:end] else math.log10(2)
            spans.setdefault(end, []).append((start, cost + capitals))
    best = [0.0]
    for end in range(1, len(value) + 1):
        best.append(min([best[-1] + single, *(best[start] + cost for start, cost in spans.get(end, ()))]))
    return best[-1]


def credentials(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the values that follow a credential's name. Each identifier is read once, however many such
    words it has."""
    at = 0
    while name := CREDENTIAL.search(text, at):
        end = REST.match(text, name.end()).end()
        if value := VALUE.match(text, end):
            yield value.span(value.lastindex)
            at = value.end()
        else:
            at = max(name.end(), end - len("mot"))  # the first word of a name with spaces may end the identifier


def find(text: str | None, ranks: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the value) of every secret, by start and kind; ends are exclusive."""
    text = text or ""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [("guess", start, end, start) for start, end in credentials(text)
                  if end - start >= MIN_VALUE and guesses(text[start:end], ranks) >= MIN_GUESSES]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int, int]], by: str = "[secret]") -> str:
    """``text`` with each value replaced; overlapping values are replaced together."""
    out, done = [], 0
    for start, end in sorted((s[3], s[2]) for s in spans):
        if start >= done:
            out += [text[done:start], by]
        done = max(done, end)
    return "".join(out) + text[done:]


def secret_spans(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row of ``docs``: kind, start and end of each secret in characters. A null or
    empty text has none. A repeated row is repeated in the result, and an empty table gives an empty one. Other columns
    are not read."""
    kind = docs.schema[doc_id].dataType.simpleString()
    ranks: dict[str, int] = {}

    def run(ids, texts):
        ranks.update(ranks or word_ranks(tokenizer_file))
        return {"doc_id": ids, "spans": [[{"kind": k, "start": a, "end": b} for k, a, b, _ in find(t, ranks)] for t in texts]}

    return map_rows(docs.select(F.col(doc_id), F.col(text)), run, f"doc_id {kind}, spans array<struct<kind string, start long, end long>>")


def mask_secrets(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """``docs`` with "[secret]" in place of every secret value. Texts without any, and nulls, stay as they are."""
    ranks: dict[str, int] = {}

    def run(texts):
        ranks.update(ranks or word_ranks(tokenizer_file))
        return [mask(t, found) if (found := find(t, ranks)) else t for t in texts]

    return replace_column(docs, text, run)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
