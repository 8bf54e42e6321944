"""Strict, null-safe parsers for untrusted text, as Spark Column expressions.

Everything here compiles to built-in Catalyst expressions (``btrim``,
``rlike``, ``try_cast``), so the cleaning rules stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# U+2000 to U+200A (en quad to hair space), line separator, paragraph
# separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Year-month-day text with a four-digit year and one- or two-digit month and day.
STRICT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Plain number text: optional sign, ASCII digits with an optional fraction or a
# fraction alone, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same texts, and the flags in any case, with white space around them.
_SPACE = f"[{WHITE_SPACE}]*+"
PADDED_DATE_PATTERN = f"^{_SPACE}(?!0000)[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}{_SPACE}\\z"
PADDED_NUMBER_PATTERN = f"^{_SPACE}[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?{_SPACE}\\z"
PADDED_FLAG_PATTERN = f"^{_SPACE}(?i:true|false){_SPACE}\\z"

# Text that starts and ends with visible ASCII characters, as most values do.
UNPADDED_PATTERN = r"^[!-~](?:.*[!-~])?\z"

# The item categories the quality checks accept, as the cleaning rules name them.
ACCEPTED_CATEGORIES = ("Electronics", "Beauty", "Sports", "Home", "Apparel", "Automotive")

# Exact decimal type of cleaned amounts: 29 integer and 9 fraction digits.
AMOUNT_DECIMAL = "decimal(38,9)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = _col(c)
    # Trimming compares every character with the set, so it is left to the values that may need it.
    return F.when(c.rlike(UNPADDED_PATTERN), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def null_token(c: str | Column, tokens: tuple[str, ...] = ("NULL",)) -> Column:
    """Turn exact (case-sensitive) token text into null."""
    c = _col(c)
    return F.when(~c.isin(*tokens) | c.isNull(), c)


def strict_date(c: str | Column) -> Column:
    """Parse already-trimmed text as a real Gregorian date, else null.

    Accepts only ``YYYY-M-D`` with year 0001-9999; anything else, including
    impossible dates such as 2024-02-30, gives null.
    """
    c = _col(c)
    ok = c.rlike(STRICT_DATE_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(ok, c.try_cast("date"))


def is_number_text(c: str | Column) -> Column:
    """True when trimmed text is plain number text (see ``NUMBER_PATTERN``)."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_decimal(c: str | Column, dtype: str = AMOUNT_DECIMAL) -> Column:
    """Trimmed number text as an exact decimal, rounded half away from zero.

    Null when the text is not plain number text or does not fit the type
    (more than 29 integer digits for decimal(38,9)).
    """
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast(dtype))


def parse_double(c: str | Column) -> Column:
    """Trimmed number text as the nearest double; NaN, hex and suffixed text give null."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_bool(c: str | Column) -> Column:
    """``true``/``false`` in any case to a boolean; any other text gives null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def _padded_cast(c: str | Column, pattern: str, dtype: str) -> Column:
    """Text of a pattern as ``dtype``; the cast itself skips ASCII white space, so only other padding is trimmed."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.coalesce(c.try_cast(dtype), F.btrim(c, F.lit(WHITE_SPACE)).try_cast(dtype)))


def padded_date(c: str | Column) -> Column:
    """``strict_date`` of the trimmed text, in one pass over it."""
    return _padded_cast(c, PADDED_DATE_PATTERN, "date")


def padded_decimal(c: str | Column, dtype: str = AMOUNT_DECIMAL) -> Column:
    """``parse_decimal`` of the trimmed text, in one pass over it."""
    return _padded_cast(c, PADDED_NUMBER_PATTERN, dtype)


def padded_bool(c: str | Column) -> Column:
    """``parse_bool`` of the trimmed text."""
    c = _col(c)
    return F.when(c.rlike(PADDED_FLAG_PATTERN), c.rlike("[tT]"))
