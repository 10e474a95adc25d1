"""Finds email addresses, IP addresses, card numbers and phone numbers in one text."""

import re
import string
from collections.abc import Iterator

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match of this pattern, so texts without one can be skipped.
PII_PREFILTER_PATTERN = r"@|[0-9][ ().\-]*[0-9]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_RE = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Scanning back from each domain takes linear time, even in long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_RE.finditer(text):
        at_index = domain.start()
        start = min_start + len(
            text[min_start:at_index].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < at_index:
            yield start, domain.end()
        min_start = domain.end() if start < at_index else at_index


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield `(kind, start, end)` for each identifier, with offsets in code points.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is
    dropped, and its substrings are not retried.
    """
    yield from (("email", *span) for span in _find_email_spans(text))
    checks = (
        ("ip", _IP_RE, _is_ip),
        ("card", _CARD_RE, _is_card),
        ("phone", _PHONE_RE, _is_phone),
    )
    for kind, pattern, is_valid in checks:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def normalize_identifier(kind: str, value: str) -> str:
    """Return only the digits of a card or phone number, or lowercase any other identifier."""
    return (
        "".join(filter(str.isdigit, value))
        if kind in ("card", "phone")
        else value.lower()
    )
