"""Detection of direct identifiers (PII) in text: email and IP addresses, card and phone numbers.

The patterns are designed to run in linear time on any input.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, ordered by kind and start."""
    spans = list(_find_emails(text)) if "@" in text else []
    if any(digit in text for digit in string.digits):
        spans += _find_valid_spans("ip", _IP_PATTERN, _is_ip, text)
        spans += _find_valid_spans("card", _CARD_PATTERN, _is_card, text)
        spans += _find_valid_spans("phone", _PHONE_PATTERN, _is_phone, text)
    return spans


def canonical_value(text: str, span: Span) -> str:
    """Return the span's identifier as ``kind:value``, with case and formatting normalised."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching each domain, then scanning backwards for the local part."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_valid_spans(
    kind: str, pattern: re.Pattern, is_valid: Callable[[str], bool], text: str
) -> list[Span]:
    return [
        Span(kind, *match.span())
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
