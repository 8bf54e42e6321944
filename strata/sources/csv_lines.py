"""Parsing CSV text lines into all-string rows, quarantining malformed lines.

Lines are parsed with Spark's regular-expression functions, so parsing is a
projection over the line table (no Python per row, no shuffle):

* a field is either quoted (``"..."`` with ``""`` standing for one quote),
  unquoted text not starting with a quote, or empty;
* a line is well formed when it is a comma-separated sequence of such fields;
* an unquoted empty field is null, a quoted empty field is the empty string,
  and all other text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Possessive runs never go back, so fields and lines may be of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^",][^,]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})?"
# One field together with the comma before it (a comma is prepended to the line).
FIELD_PATTERN = f",({_QUOTED}|{_PLAIN}|)"


def _unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.char_length(field) - 2)
    return (
        F.when(field == "", F.lit(None).cast("string"))
        .when(F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def line_pattern(fields: int) -> str:
    """Matches a whole well-formed line of so many fields separated by commas."""
    return f"^{_FIELD}(?:,{_FIELD}){{{fields - 1}}}\\z"


def parse_lines(lines: DataFrame, columns: list[str], header_lines: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split a table of (source_file, line_number, line) into parsed rows and quarantined lines.

    The first ``header_lines`` of each file are skipped, as are blank lines.
    One trailing carriage return is dropped.  A well-formed line with exactly
    ``len(columns)`` fields becomes a row with ``source_file`` and
    ``line_number``; any other line is quarantined unchanged.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    body = lines.where(F.col("line_number") > header_lines).withColumn("__text", text).where(F.col("__text") != "")
    # The pattern alone tells the two apart, so only good lines are split, and only once.
    good = F.col("__text").rlike(line_pattern(len(columns)))
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("__text")), F.lit(FIELD_PATTERN), 1)
    number = F.col("line_number").cast("long").alias("line_number")
    rows = body.where(good).select("source_file", number, fields.alias("__fields")).select(
        *[_unquote(F.get("__fields", F.lit(i))).alias(c) for i, c in enumerate(columns)], "source_file", "line_number"
    )
    quarantine = body.where(~good).select("source_file", number, "line")
    return rows, quarantine


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` as (source_file, line_number, line)."""
    return number_lines(located_lines(spark.read.text(path, lineSep="\n"))).drop("file")


def located_lines(found: DataFrame) -> DataFrame:
    """The lines of a text source, batch or stream, with the file and the split each comes from.

    A file is called by its own name, or by that of its folder where the folder is
    named ``source_file=...``.
    """
    name = F.col("source_file").cast("string") if "source_file" in found.columns else F.col("_metadata.file_name")
    return found.select(
        name.alias("source_file"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Number the lines of every file: (source_file, file, line_number, line).

    Large files are read in several splits; a line's number is its place in its
    split plus the lines of the splits before.
    """
    lines = located.withColumn("place", F.monotonically_increasing_id())
    splits = lines.groupBy("file", "start").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file", "start", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    number = F.col("place") - F.col("first") + F.col("earlier") + 1
    return lines.join(offsets, ["file", "start"]).select("source_file", "file", number.alias("line_number"), "line")
