"""Approximate aggregates and sampling for dashboards at scale.

The sketches are mergeable (HyperLogLog, Greenwald-Khanna), so each group is
summarised map-side and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog register count exponent: 2^16 registers, about 0.4% relative
# standard error; small groups stay in exact coupon lists.
HLL_LG_K = 16

# Rank accuracy of approximate percentiles: relative rank error 1 / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, by: str, col: str, alias: str, count_alias: str = "transactions") -> DataFrame:
    """Approximate distinct non-null ``col`` per ``by`` with an HLL sketch, plus exact row counts."""
    return df.groupBy(by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("long").alias(alias),
        F.count("*").alias(count_alias),
    )


def approx_quantiles_by(
    df: DataFrame, by: str, col: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), names=("p50", "p90", "p99")
) -> DataFrame:
    """Approximate quantiles of ``col`` per non-null ``by`` group, with exact group sizes."""
    x = F.col(col).cast("double")
    q = F.percentile_approx(x, list(quantiles), PERCENTILE_ACCURACY)
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count("*").alias("rows"), q.alias("__q"))
        .select(by, "rows", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])
    )


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, count_alias: str = "approx_transactions") -> DataFrame:
    """Values of ``col`` holding at least ``share`` of all rows, with their counts.

    Counts come from a map-side combined group-by, which is exact; the
    threshold uses the total from the same pass.  Only qualifying values
    (at most 1 / share of them) leave the aggregate.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(count_alias))
    total = df.count()
    return counts.where(F.col(count_alias) >= F.lit(share * total))


def stratified_sample(df: DataFrame, by: str, fraction: float, seed: int, fractions: dict | None = None) -> DataFrame:
    """Keep each row independently with its group's probability (Bernoulli per stratum).

    ``fractions`` maps group values to their own probability; other groups,
    null included, use ``fraction``.  The draw is a hash of the seed, the row's
    content and its number among equal rows, so the same rows give the same
    sample however they are partitioned.  Columns whose name starts with an
    underscore describe the run and do not count as content.
    """
    p = F.lit(float(fraction))
    if fractions:
        keys = list(fractions)
        mapping = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(float(fractions[k])))])
        p = F.coalesce(mapping[F.col(by)], p)
    content = F.xxhash64(F.lit(seed), *(c for c in df.columns if not c.startswith("_")))
    rows = df.withColumn("__content", content)
    copy = F.row_number().over(Window.partitionBy("__content").orderBy("__content"))
    draw = F.pmod(F.xxhash64("__content", "__copy"), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("__copy", copy).where(draw < p).drop("__content", "__copy")
