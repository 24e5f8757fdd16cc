"""Text cleaning and parsing as native Column expressions.

Spark's ``trim`` only removes ASCII spaces, while sheet cells carry tabs and
no-break spaces; the patterns below list every character that Python's
``str.strip`` removes, so labels clean up the same way everywhere. The
patterns use ``\\x{..}`` escapes that both Java regular expressions and RE2
understand.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character removed by str.strip(): ASCII controls 9-13 and
# 28-31, space, NEL, no-break space, Ogham space, the U+2000..U+200A spaces,
# line and paragraph separators, narrow no-break, medium math and ideographic space.
WS_CHARS = (r"\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WS_CLASS = f"[{WS_CHARS}]"

STRIP_PATTERN = f"^{WS_CLASS}+|{WS_CLASS}+$"

# The same characters as a plain set, for the regex-free ``btrim``.
WS_SET = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
          + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space from both ends; null stays null."""
    return F.btrim(_c(col), F.lit(WS_SET))


def clean_label(col: Column | str) -> Column:
    """Stripped label, ``''`` for null."""
    return F.coalesce(strip_ws(col), F.lit(""))


def is_number_text(col: Column | str) -> Column:
    """True when the stripped cell is a plain decimal number."""
    return strip_ws(col).rlike(NUMBER_PATTERN)


def parse_number(col: Column | str) -> Column:
    """Parse a stripped cell as a double; null if it is not a plain number."""
    s = strip_ws(col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def hours_value(col: Column | str) -> Column:
    """Hour cell as used by extraction: null or blank gives 0, junk gives null."""
    s = strip_ws(col)
    return (F.when(F.coalesce(s, F.lit("")) == "", F.lit(0.0))
            .when(s.rlike(NUMBER_PATTERN), s.try_cast("double")))


def first_digits(col: Column | str) -> Column:
    """First run of ASCII digits as an int, null when there is none."""
    return F.regexp_extract(_c(col), "[0-9]+", 0).try_cast("int")


def has_digit(col: Column | str) -> Column:
    return _c(col).rlike("[0-9]")


def base_name(col: Column | str) -> Column:
    """The part of a path after the last ``/`` or backslash."""
    return F.regexp_extract(_c(col), r"([^/\\]*)$", 1)


def word_count_at_least_two(col: Column | str) -> Column:
    """True when the stripped text has two or more white-space separated words."""
    return strip_ws(col).rlike(WS_CLASS)


def second_word(col: Column | str) -> Column:
    """Second white-space separated word of the stripped text, null if absent."""
    parts = F.split(strip_ws(col), f"{WS_CLASS}+")
    return F.try_element_at(parts, F.lit(2))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
