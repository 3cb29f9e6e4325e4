"""String predicates and normalization using full-string regex matching and ASCII-only case conversion."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_fully(text: Column | str, *patterns: str) -> Column:
    """Return true if the entire string matches one of the regular expressions."""
    return F.regexp_like(text, F.lit(rf"\A(?:{'|'.join(patterns)})\z"))


def is_blank(text: Column | str) -> Column:
    """Return true if the string is empty or contains only spaces, tabs and carriage returns."""
    return matches_fully(text, r"[ \t\r]*")


def trimmed_upper(text: Column | str) -> Column:
    """Trim leading and trailing spaces and uppercase ASCII letters only."""
    return F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)


def trimmed_lower(text: Column | str) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters only."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)
