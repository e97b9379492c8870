"""Which numbers count as personal data. All numbers and addresses here are made up for the tests."""

import time

import pytest

from cohortspark.llm import surrogates


@pytest.mark.parametrize("text", [
    "2024-01-15", "on 15.01.2024 10:30", "20240115", "1990 2000 2010", "2010 2011 2012 2013", "3.14159265", "0.5772156649", "10 000 000 people",
    "ISBN 978-3-16-148410-0", "ISBN 9783161484100", "order 123456789", "1700000000", "at 12:30:45", "std::vector::end", "AB12 WORDS HERE", "7086638319846192"])
def test_plain_numbers_stay(text):
    assert surrogates.entities(text) == []


@pytest.mark.parametrize("before, value, after", [
    ("call ", "5551234", " now"), ("", "+49 30 1234567", ""), ("", "(663) 555-6869", "."), ("or ", "663-555-6869", ""), ("", "030 1234567", " x"),
    ("no ", "123-45-6789", ""), ("paid with ", "4111 1111 1111 1111", ""), ("", "4111111111111111", " 2024"),
    ("to ", "DE89 3704 0044 0532 0130 00", " PLEASE"), ("", "GB82WEST12345698765432", ""), ("from ", "2001:db8:85a3::8a2e:370:7334", ".")])
def test_personal_numbers_are_found_and_keep_their_kind(before, value, after):
    (start, end, kind), = surrogates.entities(before + value + after)
    assert (start, end) == (len(before), len(before) + len(value))
    new = surrogates.REPLACE[kind](value, "k")
    assert new != value and surrogates.entities(before + new + after)[0][2] == kind
    assert new != surrogates.REPLACE[kind](value, "another key")


def test_spellings_of_one_value_agree():
    ip6, iban = surrogates.REPLACE["ip6"], surrogates.REPLACE["iban"]
    assert ip6("2001:DB8:0:0:0:0:1:A", "k") == ip6("2001:db8::1:a", "k").upper()
    assert iban("DE89 3704 0044 0532 0130 00", "k").replace(" ", "") == iban("DE89370400440532013000", "k")


@pytest.mark.parametrize("text", ["a" * 1_000_000 + "@", "a." * 500_000, "1 " * 500_000, "AB12 " * 200_000, "a:" * 500_000])
def test_long_texts_take_seconds(text):
    start = time.monotonic()
    surrogates.entities(text)
    assert time.monotonic() - start < 20
