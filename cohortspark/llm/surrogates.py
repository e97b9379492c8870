"""Personal data replaced by surrogates that look alike and stay consistent.

E-mail addresses, phone, card, bank account and identity numbers, IP addresses and named people are found in whole
texts. Dates, years, amounts and other plain numbers stay: a number is personal only by its shape, its check digits or the word before it. Each value
goes through a keyed permutation that maps a letter to a letter of the same script and case, a vowel to a
vowel and a digit to a digit, so format and type remain, different values stay different, and one value has
one surrogate wherever it stands. The permutation leaves no value as it is. Given names are exchanged for others
of the same gender.
"""

from __future__ import annotations

import hashlib
import os
import re
import secrets
import unicodedata
from collections.abc import Iterator
from functools import cache
from ipaddress import AddressValueError, IPv6Address

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.batches import map_rows

FEMALE = "Maria Anna Sophie Emma Laura Julia Elena Claire Camille Lucie Carmen Isabel Lucia Helen Sarah Alice Jane Mary Susan Ingrid".split()
MALE = "Peter Paul Thomas Martin Daniel David Lucas Hugo Pierre Antoine Carlos Miguel Javier Diego John James Robert George Henry Karl".split()
# Titles that make the capitalised words after them a person's name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Señor Señora Monsieur Madame Mme Mlle".split()
GENDER = dict.fromkeys("Mrs Ms Miss Frau Señora Madame Mme Mlle".split(), "f") | dict.fromkeys("Mr Herr Señor Monsieur".split(), "m")
# Parts of names that are common words by themselves.
PARTICLES = set("al bin da de del della den der des di do dos du el ibn la las le los san ten ter van von y zu zum zur".split())
_given = {name.lower(): (pool, i) for pool in (FEMALE, MALE) for i, name in enumerate(pool)}

EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"(?<![\w.])\+?\(?\d(?:[ ().-]{0,2}\d){6,18}(?![\w]|\.\d)")
# A number is a person's with a country code, after one of these words, or in one of the forms below.
OWNED = re.compile(r"""\b(?:phone|telephone|tel|call|fax|mobile|cell|whatsapp|sms|ssn|social\x20security|passport|card|account|telefon|handy|mobil"""
                   r"""|konto|ausweis|téléphone|portable|compte|carte|teléfono|móvil|cuenta|tarjeta)\.?(?:\x20(?:number|no|nr|nummer|número|numéro)\.?)?"""
                   r"""(?:\x20(?:is|me|at|on|ist|est|es))*\x20?[:#=]?\x20*\Z""", re.I)
FORMS = re.compile(r"""(?<!\d)(?<!\d[.-])(?:(?P<card>\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{1,7}|\d{4}([ -])\d{6}\3\d{5})"""
                   r"""|\(\d{3}\)\x20?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\4\d{4}|\d{3}-\d\d-\d{4}"""  # North American phones, social security
                   r"""|\(?0(?!\.)\d{1,4}\)?[ -](?:\d[ -]?){5,8}\d)(?![.-]?\d)""")  # phones with an area code
DATE = re.compile(r"(?:\d{1,2}[ .-]){2}(?:19|20)\d\d(?!\d)|(?:19|20)\d\d([ .-]?)[01]\d\1[0-3]\d(?!\d)")
YEARS = re.compile(r"(?:(?:19|20)\d\d[ -]?)+")
IBAN = re.compile(r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b", re.A)
IP6 = re.compile(r"(?<![\w:.])(?:[\da-f]{0,4}:){2,7}[\da-f]{1,4}(?![\w:])", re.I | re.A)
IP = re.compile(r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?![\w]|\.\d)")
WORD = re.compile(r"[^\W\d_]+")
NAME = re.compile(r"\b(%s)\.? ((?:[^\W\d_a-z][^\W\d_]+)(?:[ -][^\W\d_a-z][^\W\d_]+){0,2})" % "|".join(TITLES))

ALPHABETS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûüý", "çñ",
             "".join(map(chr, range(0x3B1, 0x3CA))), "".join(map(chr, range(0x430, 0x450))),
             "".join(map(chr, range(0x5D0, 0x5EB))), "".join(map(chr, range(0x3041, 0x3097))),
             "".join(map(chr, range(0x4E00, 0x9FA6)))]
_symbol = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}


def _kind(c: str) -> tuple | None:
    """What letters and digits of one alphabet have in common: script, case and a range of 256 characters."""
    category = unicodedata.category(c)
    if category == "Nd":
        return "digit", ord(c) - unicodedata.decimal(c)
    if category[0] != "L" or c in _symbol:
        return None
    cased = len(c.lower()) == len(c.upper()) == 1 and c.lower() != c.upper() and c.lower().upper().lower() == c.lower()
    if cased and c != c.lower():
        return None
    return unicodedata.name(c, "").split(" ")[0], cased, ord(c) >> 8


@cache
def _others(block: int) -> dict[str, tuple[str, int]]:
    """Alphabets of the letters and digits that ALPHABETS lacks, for 256 characters."""
    sets: dict[tuple, str] = {}
    for c in map(chr, range(block << 8, (block + 1) << 8)):
        if kind := _kind(c):
            sets[kind] = sets.get(kind, "") + c
    return {c: (a, i) for a in sets.values() if len(a) > 1 for i, c in enumerate(a)}


def _place(c: str) -> tuple[str, int] | None:
    """Alphabet of a character, and its place there; None for one that stays."""
    low = c.lower() if c.lower().upper() == c else c
    return _symbol.get(low) or _others(ord(low) >> 8).get(low)


def _draw(key: str, below: int) -> int:
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest(), "big") % below


def permute(value: str, key: str) -> str:
    """Keyed one-to-one exchange of the letters and digits of ``value`` within their alphabets. Case and all
    other characters stay. Feistel rounds over the two halves, a count one up, and the rounds backwards: so no
    value stays as it is, and repeated use goes through all values of the same form."""
    places = [(i, p) for i, c in enumerate(value) if (p := _place(c))]
    if not places:
        return value
    sizes, digits = [len(a) for _, (a, _) in places], [d for _, (_, d) in places]
    half = (len(places) + 1) // 2

    def rounds(steps: range, sign: int) -> None:
        for step in steps:
            ours, theirs = (range(half), range(half, len(places))) if step % 2 else (range(half, len(places)), range(half))
            stream = hashlib.shake_256(repr((key, step, sizes, [digits[i] for i in theirs])).encode()).digest(4 * len(places))
            for i in ours:
                digits[i] = (digits[i] + sign * int.from_bytes(stream[4 * i:4 * i + 4], "big")) % sizes[i]

    rounds(range(8), 1)
    if len(digits) == 1:  # the rounds cancel out here, so the step itself depends on the key
        digits[0] = (digits[0] + 1 + _draw(key, sizes[0] - 1)) % sizes[0]
    else:
        for i, size in enumerate(sizes):
            digits[i] = (digits[i] + 1) % size
            if digits[i]:
                break
    rounds(range(7, -1, -1), -1)
    out = list(value)
    for (i, (alphabet, _)), d in zip(places, digits):
        out[i] = alphabet[d] if value[i] in alphabet else alphabet[d].upper()
    return "".join(out)


def _luhn(digits: str) -> int:
    """Check digit that completes a card number."""
    return -sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10


def _number(value: str, key: str) -> str:
    """Digits are exchanged without regard to the separators, so that spellings of one number agree. The first
    digit and a country code stay, and a valid card number stays valid."""
    digits = re.sub(r"\D", "", value)
    keep = max(1, len(digits) - 10) if value[0] == "+" else 1

    def card(d: str) -> bool:
        return len(d) >= 13 and value[0] != "+" and d.isascii() and _luhn(d[:-1]) == int(d[-1])

    if card(digits):
        new = digits[0] + permute(digits[1:-1], key)
        new += str(_luhn(new))
    else:
        new = digits[:keep] + permute(digits[keep:], key)
        while card(new):  # taken by the surrogate of a card number
            new = new[:keep] + permute(new[keep:], key)
    put = iter(new)
    return re.sub(r"\d", lambda _: next(put), value)


def numbers(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of phone, card and identity numbers."""
    for m in NUMBER.finditer(text):
        if DATE.match(m[0]):
            continue
        if m[0][0] == "+" or OWNED.search(text[max(0, m.start() - 40):m.start()]):
            yield m.span()
            continue
        for form in FORMS.finditer(text, *m.span()):
            digits = re.sub(r"\D", "", form[0])
            if not form["card"] or (digits[0] in "23456" and _luhn(digits[:-1]) == int(digits[-1]) and not YEARS.fullmatch(form[0])):
                yield form.span()


def _check_digits(country: str, account: str) -> str:
    """The two digits that complete an international bank account number."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of bank account numbers whose check digits are right. Capitals after one may look like part of it."""
    for m in IBAN.finditer(text):
        value = m[0]
        while len(value) > 14:
            plain = value.replace(" ", "")
            if _check_digits(plain[:2], plain[4:]) == plain[2:4]:
                yield m.start(), m.start() + len(value)
                break
            value = value.rpartition(" ")[0]


def _iban(value: str, key: str) -> str:
    """Country and spacing stay, and the check digits fit the new account."""
    plain = value.replace(" ", "")
    account = permute(plain[4:], key)
    put = iter(plain[:2] + _check_digits(plain[:2], account) + account)
    return "".join(c if c == " " else next(put) for c in value)


def ip6_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of IPv6 addresses with three groups or more; shorter ones name no machine of their own."""
    for m in IP6.finditer(text):
        try:
            IPv6Address(m[0])
        except AddressValueError:
            continue
        if len([g for g in m[0].split(":") if g]) > 2:
            yield m.span()


def _ip6(value: str, key: str) -> str:
    """The first group, which tells the kind of address, stays; a keyed Feistel network exchanges the rest, so that
    all spellings of an address agree."""
    whole, half = int(IPv6Address(value)), (1 << 56) - 1
    a, b = whole >> 56 & half, whole & half
    for step in range(8):
        a, b = b, a ^ _draw(repr((key, step, b)), half + 1)
    new = str(IPv6Address(whole >> 112 << 112 | a << 56 | b))
    return new.upper() if value.isupper() else new


def _ip(value: str, key: str) -> str:
    """Four-byte address; each half is shifted by a keyed amount that depends on the other, as in permute()."""
    parts = [int(p) for p in value.split(".")]
    for step, sign in [*((n, 1) for n in range(8)), (8, 0), *((n, -1) for n in range(7, -1, -1))]:
        if not sign:
            parts[0] = (parts[0] + 1) % 256
            continue
        a, b = (0, 2) if step % 2 else (2, 0)
        shift = hashlib.blake2b(repr((key, step, parts[b:b + 2])).encode(), digest_size=2).digest()
        parts[a:a + 2] = [(parts[a] + sign * shift[0]) % 256, (parts[a + 1] + sign * shift[1]) % 256]
    return ".".join(map(str, parts))


def _name(value: str, key: str, people: dict[str, str]) -> str:
    """Word by word. A given name that isn't listed gets one of the title's gender before its own surrogate, which
    alone would show no gender and without which two names could become one."""
    def word(w: str) -> str:
        if w.lower() in _given:  # never the name itself
            pool, i = _given[w.lower()]
            new = pool[(i + 1 + _draw(key, len(pool) - 1)) % len(pool)]
            return new.upper() if w.isupper() else new
        new = permute(w, key)
        while new.lower() in _given:  # taken by the surrogate of a listed name
            new = permute(new, key)
        if new == w:
            new = _drawn(w, key).capitalize()
        if pool := {"f": FEMALE, "m": MALE}.get(people.get(w.lower(), "")):
            first = pool[_draw(key + w.lower(), len(pool))]
            new = f"{first.upper() if w.isupper() else first} {new}"
        return new
    return re.sub(r"[^\W\d_]+", lambda m: word(m[0]), value)


def _drawn(value: str, key: str) -> str:
    """Surrogate for a value without a letter or digit to exchange: 20 letters drawn by key and value."""
    return "".join(chr(97 + b % 26) for b in hashlib.shake_256(repr((key, value)).encode()).digest(20))


def _email(value: str, key: str) -> str:
    user, _, host = value.partition("@")
    name, dot, top = host.rpartition(".")
    new = permute(user, key + "user") + "@" + permute(name, key + "host") + dot + top
    return new if new != value else _drawn(value, key) + "@" + host


def people_in(text: str | None) -> dict[str, str]:
    """Words of all names that follow a title, in lower case; "f" or "m" for a given name after a title that tells."""
    people: dict[str, str] = {}
    if text and any(t in text for t in TITLES):
        for m in NAME.finditer(text):
            words = re.findall(r"[^\W\d_]+", m[2].lower())
            for i, w in enumerate(words):
                people[w] = people.get(w) or (GENDER.get(m[1], "") if i == 0 and len(words) > 1 else "")
    return people


def entities(text: str | None, people: dict[str, str] | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all personal data, in order and without overlaps. A person named once after a title is
    found everywhere in the text, by full name or part of it."""
    text = text or ""
    people = people_in(text) if people is None else people
    found = []
    if "@" in text:
        found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(*span, "ip6") for span in ip6_addresses(text)]
    found += [(*span, "iban") for span in ibans(text)]
    found += [(*span, "number") for span in numbers(text)]
    if people:
        found += [(*m.span(2), "name") for m in NAME.finditer(text)]
        run: list[int] = []  # start and end of neighbouring words of names
        alone = False
        for m in WORD.finditer(text):
            if m[0].lower() not in people or m[0][0] != m[0][0].upper():
                continue
            if run and text[run[1]:m.start()] in (" ", "-"):
                run[1] = m.end()
            else:
                found += [(*run, "name")] if alone else []
                run, alone = [*m.span()], False
            alone = alone or m[0].lower() not in PARTICLES
        found += [(*run, "name")] if alone else []
    out, done = [], 0
    for start, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start >= done:
            out.append((start, end, kind))
            done = end
    return out


REPLACE = {"email": _email, "number": _number, "ip": _ip, "ip6": _ip6, "iban": _iban}


def replace_personal_data(docs: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_entities) for every row of ``docs``, with surrogates under ``key`` in place of personal
    data. Texts without any, null and empty ones among them, stay as they are. A repeated row is repeated in the result,
    and an empty table gives an empty one. Other columns are not read."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def rewrite(ids, texts):
        out, counts = [], []
        for t in texts:
            people = people_in(t)
            found = entities(t, people)
            counts.append(len(found))
            parts, done = [], 0
            for start, end, kind in found:
                value = t[start:end]
                parts += [t[done:start], _name(value, key, people) if kind == "name" else REPLACE[kind](value, key)]
                done = end
            out.append("".join(parts) + t[done:] if found else t)
        return {"doc_id": ids, "text": out, "n_entities": counts}

    return map_rows(docs.select(F.col(doc_id), F.col(text)), rewrite, f"doc_id {kind}, text string, n_entities long")


def private_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """All documents with surrogates in place of personal data. Who knows the ``key`` can turn surrogates back, so it
    comes from the environment variable SURROGATE_KEY, or else is drawn anew for each call."""
    key = key or os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)
    return replace_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"), key)
