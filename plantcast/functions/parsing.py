"""Strict string parsers. Spark's casts accept padding and partial dates; these return null instead."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantcast.functions.numbers import finite_or_null

# Regex patterns for the accepted formats. Year 0 is not a valid calendar year.
DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
SIGNED_NUMBER = f"[+-]?{UNSIGNED_NUMBER}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string to `data_type`, returning null if it does not match `pattern` or the cast fails."""
    return F.when(matches_pattern(text, pattern), text.try_cast(data_type))


def parse_number(text: Column, pattern: str = SIGNED_NUMBER) -> Column:
    """Parse a finite double, returning null for invalid input."""
    return F.when(
        matches_pattern(text, pattern), finite_or_null(text.try_cast("double"))
    )


def parse_digits(text: Column, max_digits: int) -> Column:
    """Parse an unsigned integer of at most `max_digits` ASCII digits, returning null for invalid input."""
    return parse_as(text, f"[0-9]{{1,{max_digits}}}", "bigint")
