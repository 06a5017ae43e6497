"""Find e-mail addresses, IP addresses, card numbers and phone numbers in a text, in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only start a match at the first digit of a run, since starting at a later digit would fail the same way.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_NON_TRIGGER_BYTES = bytes(byte for byte in range(256) if byte not in b"@0123456789")


class Span(NamedTuple):
    """An identifier's kind and its half-open range ``[start, end)`` of code point offsets."""

    kind: str
    start: int
    end: int


def may_have_identifiers(text: bytes) -> bool:
    """Return whether the text contains a digit or ``@``. This cheap prefilter rules out most prose."""
    return bool(text.translate(None, _NON_TRIGGER_BYTES))


def find_identifiers(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, in ``IDENTIFIER_KINDS`` order.

    Spans of different kinds may overlap.
    """
    detectors = (
        ("ip", _IP, _has_valid_octets),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def normalize_identifier(text: str, span: Span) -> str:
    """Return the span's canonical ``kind:value`` form, ignoring case and digit grouping."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_NOT_DIGIT.sub('', raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans by matching each domain and scanning backwards over the local part.

    This is much faster than attempting a match at every character.
    """
    last_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        at_index = domain.start()
        lower_bound = max(last_end, text.rfind("@", last_end, at_index))
        start = lower_bound + len(
            text[lower_bound:at_index].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < at_index:
            last_end = domain.end()
            yield Span("email", start, last_end)


def _has_valid_octets(address: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in address.split("."))


def _is_phone(number: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", number)) <= 15


def _is_card(number: str) -> bool:
    """Return whether the number has 16 to 19 digits and a valid Luhn checksum."""
    digits = _NOT_DIGIT.sub("", number)
    if not 16 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
