"""Linear-time detection of PII in standard formats, using regular expressions and checksums."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in `value`."""
    return _NOT_DIGITS.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    return (
        sum(map(int, digits[::-2]))
        + sum(map(int, digits[-2::-2].translate(_LUHN_DOUBLING_TABLE)))
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an ASCII alphanumeric IBAN. A valid IBAN has remainder 1."""
    return (
        int("".join(str(int(character, 36)) for character in value[4:] + value[:4]))
        % 97
    )


def is_ipv4(value: str) -> bool:
    """Return whether `value` is a dotted quad with every octet at most 255."""
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return bool(_DOTTED_QUAD.fullmatch(value)) and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII type, dropping those that fail validation.

    Spans of different types may overlap.
    """
    has_digit = _DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[0])
    ]


_DIGIT = re.compile("[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")

# A match is only accepted if its capture group matched. Making the group optional consumes a non-matching run in one
# pass; otherwise the regex engine would retry from every character in the run.
_PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        bool,
    ),
    "ip": (re.compile(r"[0-9]++((?:\.[0-9]++){3})?"), is_ipv4),
    "card": (
        re.compile(r"[0-9]((?:[ -]?[0-9]++)+)"),
        lambda value: 16 <= len(digits := extract_digits(value)) <= 19
        and passes_luhn(digits),
    ),
    "phone": (
        re.compile(r"\+[0-9]([ ().0-9-]+)[0-9]"),
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
