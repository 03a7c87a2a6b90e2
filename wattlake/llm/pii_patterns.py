"""Detect PII with regex patterns and checksum validation. Every search runs in linear time in the text length."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits

Span = tuple[str, int, int]
"""A PII mention as (kind, start, exclusive end), with offsets in code points."""

PATTERN_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Prefilter: every valid IP, card or phone match lies inside one of these runs, which are much faster to find.
_NUMERIC_RUN_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, sorted by kind, then start.

    An IP address needs four octets of at most 255, a card 16 to 19 digits that pass the Luhn check, and a phone
    number a plus sign and 8 to 15 digits. Invalid matches are discarded entirely. Different kinds may overlap.
    """
    spans = list(_find_emails(text))
    numeric_runs = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for run in numeric_runs
            for match in pattern.finditer(text, *run)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part to avoid quadratic time on long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield "email", start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _is_ip(address: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in address.split(".")
    )


def _is_card(number: str) -> bool:
    number = _extract_digits(number)
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return (
        16 <= len(number) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


def _is_phone(number: str) -> bool:
    return 8 <= len(_extract_digits(number)) <= 15
