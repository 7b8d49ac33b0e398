"""Detect well-formed personally identifiable information (PII) and PII candidates in a text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A leading plus must precede a digit, or table borders like +---+ would be rescanned at every plus.
_NUMERIC_SPAN = re.compile(r"\+?[0-9][ ()+.0-9-]{5,}[0-9]")

_CANDIDATE = re.compile(
    r"""
    (?<![\w.%+@-])(?:
        # a handle, or an address that is incomplete or disguised
        [\w.%+-]* (?:@|\ ?[\[(]at[\])]\ ?) \w[\w-]* (?:(?:\.|\ ?[\[(]dot[\])]\ ?)[\w-]+)*
        # a network or hardware address in hexadecimal groups
      | [0-9a-f]{1,4} (?::[0-9a-f]{0,4}){2,6} :[0-9a-f]{1,4} (?!\w)
        # seven digits or more, however they are grouped
      | [+(]{0,2} [0-9] (?:[\ ()./-]{0,2}[0-9]){6,} (?!\w)
        # a code of letters and digits
      | (?=[a-z-]*[0-9]) [a-z0-9] [a-z0-9-]{6,} [a-z0-9] (?!\w)
    )""",
    re.VERBOSE | re.IGNORECASE,
)
_CANDIDATE_PREFILTER = re.compile(r"[0-9@\[(:]")


class Mention(NamedTuple):
    """A half-open span of code points. ``kind`` is None for an unclassified candidate."""

    start: int
    end: int
    kind: str | None


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in string.digits]


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in text.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_NUMERIC_RULES = (
    ("ip", _IP, _is_ip),
    ("card", _CARD, _is_card),
    ("phone", _PHONE, _is_phone),
)


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by scanning outwards from each @, in linear time even for very long tokens."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield Mention(start, domain.end(), "email")
            lower_bound = domain.end()


def find_seed_mentions(text: str) -> list[Mention]:
    """Return well-formed identifiers sorted by start offset. Different kinds may overlap."""
    mentions = list(_find_emails(text))
    for numeric_match in _NUMERIC_SPAN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_RULES:
            matches = pattern.finditer(text, *numeric_match.span())
            mentions += [
                Mention(*match.span(), kind) for match in matches if is_valid(match[0])
            ]
    return sorted(mentions, key=lambda mention: mention.start)


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield the `find_seed_mentions` results and the candidates between them, by start offset."""
    if not _CANDIDATE_PREFILTER.search(text):
        return
    offset = 0
    for seed in [*find_seed_mentions(text), None]:
        candidates = _CANDIDATE.finditer(
            text, offset, seed.start if seed else len(text)
        )
        yield from (Mention(*candidate.span(), None) for candidate in candidates)
        if seed:
            yield seed
            offset = max(offset, seed.end)
