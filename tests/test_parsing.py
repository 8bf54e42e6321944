import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import parsing as P
from strata.operators.cleaning import typed_columns
from strata.sources.tables import RAW_COLUMNS


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" a ", "a"),
        ("\t a b 　", "a b"),
        (" x\u0085", "x"),
        ("", ""),
        (None, None),
        ("﻿a", "﻿a"),
    ],
)
def test_strip_removes_unicode_white_space_only_at_the_ends(spark, text, expected):
    assert one(spark, P.strip, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-03-05", dt.date(2024, 3, 5)),
        ("2024-3-5", dt.date(2024, 3, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("2024-02-30", None),
        ("2024-13-01", None),
        ("0000-01-01", None),
        ("0001-01-01", dt.date(1, 1, 1)),
        ("03/05/2024", None),
        ("2024/03/05", None),
        ("20240305", None),
        ("2024-03", None),
        ("2024-03-05T10:00", None),
        ("2024-03-05 ", None),
        ("NULL", None),
        ("", None),
        ("٢٠٢٤-03-05", None),
    ],
)
def test_strict_date(spark, text, expected):
    assert one(spark, P.strict_date, text) == expected


@pytest.mark.parametrize(
    "text, dec, dbl",
    [
        ("75.27", Decimal("75.270000000"), 75.27),
        ("75", Decimal("75.000000000"), 75.0),
        ("-0.00", Decimal("0E-9"), -0.0),
        ("+1e3", Decimal("1000.000000000"), 1000.0),
        (".5", Decimal("0.500000000"), 0.5),
        ("0.0000000005", Decimal("1E-9"), 5e-10),
        ("0.0000000004", Decimal("0E-9"), 4e-10),
        ("-0.0000000005", Decimal("-1E-9"), -5e-10),
        ("1,204.10", None, None),
        ("NaN", None, None),
        ("Infinity", None, None),
        ("0x1p3", None, None),
        ("12d", None, None),
        ("12 50", None, None),
        ("$5", None, None),
        ("--5", None, None),
        ("١٢٣", None, None),
        ("123456789012345678901234567890", None, 1.2345678901234568e29),
        ("12345678901234567890123456789", Decimal("12345678901234567890123456789.000000000"), 1.2345678901234568e28),
    ],
)
def test_number_parsers(spark, text, dec, dbl):
    assert one(spark, P.parse_decimal, text) == dec
    assert one(spark, P.parse_double, text) == dbl


@pytest.mark.parametrize("text, expected", [("true", True), ("FALSE", False), ("True", True), ("yes", None), ("1", None), ("t", None), ("", None), (None, None)])
def test_parse_bool(spark, text, expected):
    assert one(spark, P.parse_bool, text) == expected


def test_number_text_ignores_trailing_line_break_untrimmed(spark):
    assert one(spark, P.is_number_text, "5\n") is False


def test_padded_text_is_parsed_as_its_trimmed_text(spark):
    texts = ["2024-3-5", "2024-02-30", "0000-01-01", "5", "-1.50", "1e3", ".5", "5.", "9" * 30, "NaN", "0x1", "True", "fALSE", "yes", "NULL", "", "a\nb"]
    pads = ["", " ", "\n", "\u3000", "\u0085", " \u00a0\t", "\x00", "\ufeff"]
    df = spark.createDataFrame([(a + t + b,) for t in texts for a in pads for b in pads] + [(None,)], "v string")
    trimmed = F.btrim("v", F.lit(P.WHITE_SPACE))
    pairs = [
        (P.strip("v"), trimmed),
        (P.padded_date("v"), P.strict_date(trimmed)),
        (P.padded_decimal("v"), P.parse_decimal(trimmed)),
        (P.padded_bool("v"), P.parse_bool(trimmed)),
    ]
    for found, expected in pairs:
        assert df.where(~found.eqNullSafe(expected)).collect() == []


def test_cleaning_trims_each_text_at_most_once(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    for value in typed_columns(raw).values():
        plan = raw.select(value.alias("value"))._jdf.queryExecution().analyzed().toString()
        assert plan.count("trim(") <= 1
