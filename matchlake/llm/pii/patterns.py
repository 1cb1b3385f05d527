"""Linear-time pattern matching for plain (unobfuscated) PII."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?=([A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+))")
# The lookbehind prevents the match from being retried at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_plain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    IP octets must be at most 255, card numbers need 16 to 19 digits and a valid Luhn checksum, and phone
    numbers need a leading plus and 8 to 15 digits. Substrings of a rejected match are not retried.
    """
    spans = list(_find_emails(text))
    spans += (
        Span("ip", *match.span())
        for match in _IP.finditer(text)
        if all(map(is_octet, match[0].split(".")))
    )
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *match.span()))
    spans += (
        Span("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(extract_digits(match[0])) <= 15
    )
    return spans


def extract_digits(value: str) -> str:
    return _NOT_DIGITS.sub("", value)


def is_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return (len(significant), significant) <= (3, "255")


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each @, since trying every start position is quadratic in word length."""
    cursor = 0
    for match in _DOMAIN.finditer(text):
        at_idx = match.start()
        start = cursor + len(text[cursor:at_idx].rstrip(_LOCAL_PART))
        cursor = match.end(1) if start < at_idx else at_idx
        if start < at_idx:
            yield Span("email", start, cursor)
