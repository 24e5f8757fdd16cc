"""Field rules for submitted and stored records, as Column expressions.

Each rule returns the name of the first failing check ('required',
'length', 'characters', 'format', 'range') or null when the value passes,
so a whole table is checked in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS_CHARS, strip_ws

# The Ukrainian alphabet, upper and lower case (no Ъ, Ы, Э, Ё).
UKRAINIAN_LETTERS = "А-ЩЬЮЯҐЄІЇа-щьюяґєії"

# Names: Unicode word characters, white space and - . , : ; ' " ( ) №.
NAME_PATTERN = rf"^[\p{{L}}\p{{N}}_{WS_CHARS}\-.,:;'\"()№]+$"
# Full names: Ukrainian letters, white space, hyphen and ASCII apostrophe.
FULL_NAME_PATTERN = rf"^[{UKRAINIAN_LETTERS}{WS_CHARS}\-']+$"
# E-mail: local part, @, domain with a dot and a 2+ letter top level.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

ROLES = ("admin", "lecturer", "viewer")


def _text_rule(value: Column, lo: int, hi: int, pattern: str) -> Column:
    s = strip_ws(value)
    return (F.when(value.isNull() | (s == ""), F.lit("required"))
            .when((F.length(s) < lo) | (F.length(s) > hi), F.lit("length"))
            .when(~s.rlike(pattern), F.lit("characters")))


def name_rule(value: Column) -> Column:
    """Names of disciplines, sections, themes: 2..200 characters after stripping."""
    return _text_rule(value, 2, 200, NAME_PATTERN)


def full_name_rule(value: Column) -> Column:
    """People's full names: 2..100 Ukrainian letters, spaces, hyphens, apostrophes."""
    return _text_rule(value, 2, 100, FULL_NAME_PATTERN)


def email_rule(value: Column) -> Column:
    """E-mail addresses, checked as given (not stripped)."""
    return (F.when(value.isNull() | (strip_ws(value) == ""), F.lit("required"))
            .when(~value.rlike(EMAIL_PATTERN), F.lit("format")))


def range_rule(value: Column, lo=None, hi=None) -> Column:
    """'required' for null, 'range' outside the inclusive bounds."""
    out_of_range = F.lit(False)
    if lo is not None:
        out_of_range = out_of_range | (value < F.lit(lo))
    if hi is not None:
        out_of_range = out_of_range | (value > F.lit(hi))
    return F.when(value.isNull(), F.lit("required")).when(out_of_range, F.lit("range"))


def optional_range_rule(value: Column, lo=None, hi=None) -> Column:
    """As ``range_rule`` but null passes."""
    return F.when(value.isNotNull(), range_rule(value, lo, hi))


def failed_fields(checks: list[tuple[str, Column]]) -> Column:
    """Names of the fields whose rule failed, in the given order."""
    return F.array_compact(F.array(*[F.when(rule.isNotNull(), F.lit(name)) for name, rule in checks]))
