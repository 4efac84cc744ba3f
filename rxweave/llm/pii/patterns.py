"""The fixed patterns for personal data, and the checks that any span of a kind must pass."""

from __future__ import annotations

from typing import NamedTuple

import regex

# (*SKIP) resumes a failed search after the run of characters just consumed. No match can start
# inside that run, and without the skip, matching would be quadratic in the run's length.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

# Every pattern requires at least one of these characters to match.
REQUIRED_CHARACTER = "[0-9@]"

_NOT_DIGITS = regex.compile("[^0-9]+")
_ADDRESS_PARTS = regex.compile(
    r"\w\W*(?:@|[\[(]at[\])])\W*\w.*(?:\.|dot)\W*\w", regex.IGNORECASE
)
_OCTET = regex.compile("0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")


class Span(NamedTuple):
    """A range of code points, end exclusive, that holds one kind of personal data."""

    kind: str
    start: int
    end: int

    def listing_order(self) -> tuple[int, int]:
        """Return a sort key that orders spans by kind, then by start offset."""
        return KINDS.index(self.kind), self.start


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_plausible(kind, match[0])
    ]


def is_plausible(kind: str, candidate: str) -> bool:
    """Check whether a string has the structure, digit count or checksum required for its kind."""
    if kind == "email":
        return (
            "@" in candidate[1:]
            and "." in candidate
            or bool(_ADDRESS_PARTS.search(candidate))
        )
    if kind == "ip":
        octets = _NOT_DIGITS.split(candidate)
        return len(octets) == 4 and all(map(_OCTET.fullmatch, octets))
    digits = _NOT_DIGITS.sub("", candidate)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return 9 <= len(digits) <= 15


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum: double every second digit from the right, then sum all digits."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted)
