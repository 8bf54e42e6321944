"""What each of several filters removes, for every order in which they could run.

The filters run once over every text and leave a mask with one bit per failed
filter.  Counts per part of the corpus and mask (the mask cells) then answer for all
orders: a recursive query extends prefixes of filters by unused letters, joins them
with the cells, and carries the bits of the filters already applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.staging import stage, whole_text

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

CELLS = ("n", "good", "toxic")

# Each step takes one more filter.  A cell is removed if it fails that filter and none applied earlier.
ORDERS_SQL = """
WITH RECURSIVE steps (part, filter_order, applied, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, '', 0, 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {cells}
  UNION ALL
  SELECT part, concat(filter_order, next.letter), applied | next.bit, step + 1, next.letter,
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & (applied | next.bit) = 0, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & next.bit > 0 AND c.mask & applied = 0, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & next.bit > 0 AND c.mask & applied > 0, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask = next.bit, c.n, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & next.bit > 0 AND c.mask & applied = 0, c.good, 0L)),
    aggregate(cells, 0L, (s, c) -> s + if(c.mask & next.bit > 0 AND c.mask & applied = 0, c.toxic, 0L))
  FROM (
    SELECT steps.part, filter_order, applied, step, cells, explode(filter(
      array(struct('A' AS letter, 1 AS bit), struct('B' AS letter, 2 AS bit), struct('C' AS letter, 4 AS bit),
        struct('D' AS letter, 8 AS bit), struct('E' AS letter, 16 AS bit)), f -> f.bit & applied = 0)) AS next
    FROM steps JOIN {cells} AS counted ON steps.part = counted.part
  )
)
SELECT * FROM steps WHERE step > 0
"""


def document_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that reads it alone: short, repetitive, shouting, holding symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    n_words = F.size(words)
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": n_words < 200,
        "B": F.size(F.array_distinct(words)) * 100 < n_words * 50,
        "C": capitals * 100 > F.length(text) * 2,
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """Count documents per part and set of failed filters: ``part, mask, n, good, toxic``."""
    text = whole_text(text_col)
    fails = document_filters(text)
    mask = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails.values())), F.lit(0))
    rows = stage(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
            F.sha2(text, 256).alias("digest"),
            mask.alias("mask"),
        ),
        "filter-masks",
    )
    # Both joins are on ids, so a text with very many copies is still dealt over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic")
    )
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        rows.join(first, ["doc_id", "digest"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", F.col("mask").bitwiseOR(F.when(copy, 1 << len(fails)).otherwise(0)).alias("mask"))
        .agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("good", "toxic")))
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block under a session setting and restore what was there before."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Report every step of every order of the filters A to E for each value of ``part_col``.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2% of the
    characters are capitals A-Z.  D: holds any of ``#$%&*|``.  E: equals the text of a
    smaller id anywhere in the table.

    Returns ``part, filter_order, step`` and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter, but were removed earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed, with
    that label), and ``shapley``, what its filter removes in all orders together.

    Null texts are empty, null parts the empty string.  Rows without id are nobody's copy,
    and rows that share both id and text are not copies of each other.  Of repeated labels
    the highest counts.  An empty table gives an empty result; other columns are not read.
    """
    spark = docs.sparkSession
    cells = stage(mask_cells(docs, labels, id_col, text_col, part_col), "mask-cells")
    # At most 32 masks a part.
    by_part = stage(cells.groupBy("part").agg(F.collect_list(F.struct("mask", *CELLS)).alias("cells")), "part-cells")
    # 325 prefixes a part: the number of rows is known, and large for many parts.
    with setting(spark, "spark.sql.cteRecursionRowLimit", "-1"):
        steps = stage(spark.sql(ORDERS_SQL, cells=by_part), "filter-steps")
    orders = steps.where("step = 5").select("part", F.col("filter_order").alias("whole"))
    prefixes = orders.selectExpr("part", "whole", "explode(transform(sequence(1, 5), n -> left(whole, n))) AS filter_order")
    report = prefixes.join(steps, ["part", "filter_order"])
    shapley = report.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return report.join(shapley, ["part", "letter"]).select("part", F.col("whole").alias("filter_order"), "step", *counts)
