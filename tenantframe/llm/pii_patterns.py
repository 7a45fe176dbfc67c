"""Regex detection of fixed-format PII. Every search runs in time linear in the text length."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII span in code point offsets, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find e-mail addresses, IPv4 addresses, card numbers and international phone numbers, ordered by kind and start.

    Within a kind, matches are leftmost and do not overlap. A match that fails validation is dropped entirely: IPv4
    octets must be at most 255, cards need 13 to 19 digits and a valid Luhn checksum, and phones need 9 to 15 digits.
    """
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    valid_spans = (
        Span(kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in pattern.finditer(text)
        if is_valid(m[0])
    )
    return [*_find_emails(text), *valid_spans]


def _find_emails(text: str) -> Iterator[Span]:
    # Matching the local part first would retry at every offset in a long word, so scan backwards from each domain.
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield Span("email", start, min_start := domain.end())


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10
        == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
