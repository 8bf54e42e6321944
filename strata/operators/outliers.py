"""Exact medians of groups of any size, and the rows far from the usual value of their group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Makes the median distance from the median comparable to a standard deviation of normal values.
NORMAL_SCALE = 1.4826


def exact_medians(df: DataFrame, group: str, value: str, name: str = "median") -> DataFrame:
    """The median of each group's non-null values; the mean of the middle two for an even number.

    Equal values are counted first.  The counted values are then dealt into sorted
    ranges, and each range learns how many rows lie before it, so a group that holds
    most of the table is ranked by many tasks.  Groups may be null.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("n"))
    # The number of the range must not change when a lost task runs again, so the ranges are stored.
    ranges = counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranges.groupBy("g", "part").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    # Only ranges that hold a middle row are ranked value by value.
    middle = totals.select(
        F.col("g").alias("held_g"),
        F.col("part").alias("held_part"),
        "held",
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"),
        F.sum("held").over(Window.partitionBy("g")).alias("total"),
    ).where((F.col("before") < high) & (F.col("before") + F.col("held") >= low))
    same = F.col("g").eqNullSafe(F.col("held_g")) & (F.col("part") == F.col("held_part"))
    ranked = ranges.join(F.broadcast(middle), same)
    last = F.col("before") + F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    ranked = ranked.select("g", "v", "n", "total", last.alias("last"))
    first = F.col("last") - F.col("n") + 1
    return (
        ranked.where((first <= high) & (F.col("last") >= low))
        .groupBy("g")
        .agg(((F.min("v") + F.max("v")) / 2).alias(name))
        .withColumnRenamed("g", group)
    )


def far_from_usual(df: DataFrame, group: Column, value: Column, limit: float) -> DataFrame:
    """Rows whose positive ``value`` is far from their group's, with ``usual_value`` and ``score``.

    Values are compared by their logarithms.  The score is the distance from the
    group's median in units of the median distance; 0 if that is 0.  Rows with a
    score above ``limit``, either way, are returned.  There should be few groups: their
    medians are sent to every task.
    """
    rows = df.withColumn("__group", group).withColumn("__x", F.ln(value.cast("double")))
    centres = exact_medians(rows, "__group", "__x", "__centre")
    near = rows.join(F.broadcast(centres), "__group")
    spreads = exact_medians(near.select("__group", F.abs(F.col("__x") - F.col("__centre")).alias("__d")), "__group", "__d", "__spread")
    spread = F.col("__spread")
    score = F.when(spread == 0, 0.0).otherwise((F.col("__x") - F.col("__centre")) / (NORMAL_SCALE * spread))
    scored = near.join(F.broadcast(spreads), "__group").withColumn("score", score).withColumn("usual_value", F.exp("__centre"))
    return scored.where(F.abs("score") > limit).select(*df.columns, "usual_value", "score")
