"""Detect email addresses, IP addresses, card numbers and phone numbers in a text, in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")
# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning backward from each domain, since a forward search is quadratic on long words."""
    previous_end = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(previous_end, text.rfind("@", previous_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            previous_end = domain.end()
            yield "email", start, previous_end


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def find_entities(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP_PATTERN, _is_ip),
            ("card", _CARD_PATTERN, _is_card),
            ("phone", _PHONE_PATTERN, _is_phone),
        ):
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def normalize_entity(kind: str, raw_value: str) -> str:
    """Return a canonical key for an entity, independent of its case or formatting."""
    return f"{kind}:{raw_value.lower() if kind in ('email', 'ip') else ''.join(filter(str.isdigit, raw_value))}"
