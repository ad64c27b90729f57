"""Regex-based PII detection for email and IP addresses, card numbers and international phone numbers.

Matches of each type are leftmost and non-overlapping. A match that fails validation is dropped without
trying a shorter one. Every search runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, sorted by start offset and then in :data:`PII_TYPES` order."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        detectors = (
            ("ip", _IP_RE, _is_ip),
            ("card", _CARD_RE, _is_card),
            ("phone", _PHONE_RE, _is_phone),
        )
        for kind, pattern, is_valid in detectors:
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and scanning left; matching the local part first is quadratic."""
    search_start = 0
    for domain in _DOMAIN_RE.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            search_start = domain.end()
        else:
            search_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NON_DIGITS_RE.sub("", match)
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_NON_DIGITS_RE.sub("", match)) <= 15
