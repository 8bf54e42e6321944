"""Column-level building blocks: trimming, null tokens and strict parsers."""

from strata.functions.parsing import (
    ACCEPTED_CATEGORIES,
    NUMBER_PATTERN,
    STRICT_DATE_PATTERN,
    WHITE_SPACE,
    is_number_text,
    null_token,
    padded_bool,
    padded_date,
    padded_decimal,
    parse_bool,
    parse_decimal,
    parse_double,
    strict_date,
    strip,
)

__all__ = [
    "ACCEPTED_CATEGORIES",
    "NUMBER_PATTERN",
    "STRICT_DATE_PATTERN",
    "WHITE_SPACE",
    "is_number_text",
    "null_token",
    "padded_bool",
    "padded_date",
    "padded_decimal",
    "parse_bool",
    "parse_decimal",
    "parse_double",
    "strict_date",
    "strip",
]
