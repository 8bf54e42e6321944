"""Change capture: apply a change log, build version history, reconcile a replica.

The latest change per key is found with an aggregate (``max`` over a struct
ordered by sequence), not a window: a key with a very long history is
reduced map-side inside each partition, so no task ever holds a whole hot
key.  Applying the log is therefore order-independent and idempotent:
replays and repeats of a change cannot alter the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_change(changes: DataFrame, key: str, seq: str, cols: list[str]) -> DataFrame:
    """Per key, the columns of the change with the highest sequence number.

    Ties on the sequence (repeats and replays of one change) are broken by
    the remaining columns, so the result is deterministic.
    """
    others = [c for c in cols if c not in (key, seq)]
    best = F.max(F.struct(F.col(seq).alias(seq), *[F.col(c) for c in others])).alias("__best")
    return changes.groupBy(key).agg(best).select(key, *[F.col("__best")[c].alias(c) for c in [seq, *others]])


def apply_changes(
    changes: DataFrame,
    key: str,
    seq: str,
    op: str,
    image_cols: list[str],
    time_col: str,
    delete_op: str = "D",
    time_alias: str = "updated_at",
) -> DataFrame:
    """Current rows after applying inserts, updates and deletes; the highest sequence wins.

    Returns ``key``, the after-image columns and ``time_alias`` (the winning
    change's ``time_col``).  Keys whose winning change is a delete are absent.
    """
    latest = latest_change(changes, key, seq, [key, seq, op, *image_cols, time_col])
    return latest.where(F.col(op) != delete_op).select(key, *image_cols, F.col(time_col).alias(time_alias))


def version_history(
    changes: DataFrame, key: str, seq: str, op: str, image_cols: list[str], time_col: str, delete_op: str = "D"
) -> DataFrame:
    """One row per insert or update with its validity interval and a current flag.

    valid_to is the next change's time (of any kind), null for the latest.
    A change seen several times (repeats, replays) counts once.
    """
    fields = [op, *image_cols, time_col]
    once = (
        changes.groupBy(key, seq)
        .agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("__c"))
        .select(key, seq, *[F.col("__c")[c].alias(c) for c in fields])
    )
    w = Window.partitionBy(key).orderBy(seq)
    nxt = F.lead(time_col).over(w)
    return (
        once.select("*", nxt.alias("valid_to"))
        .where(F.col(op) != delete_op)
        .select(
            key,
            seq,
            *image_cols,
            F.col(time_col).alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def compare_replica(source: DataFrame, replica: DataFrame, key: str, cols: list[str], time_col: str = "updated_at") -> DataFrame:
    """Keys that differ between source and replica: missing, extra or stale (null equals null)."""
    s = source.select(key, *cols, time_col, F.lit(True).alias("__in_s"))
    r = replica.select(
        F.col(key).alias("__rk"), *[F.col(c).alias(f"__r_{c}") for c in [*cols, time_col]], F.lit(True).alias("__in_r")
    )
    joined = s.join(r, s[key] == r["__rk"], "full_outer")
    same = F.lit(True)
    for c in [*cols, time_col]:
        same = same & F.col(c).eqNullSafe(F.col(f"__r_{c}"))
    status = (
        F.when(F.col("__in_r").isNull(), F.lit("missing"))
        .when(F.col("__in_s").isNull(), F.lit("extra"))
        .when(~same, F.lit("stale"))
    )
    return joined.select(
        F.coalesce(F.col(key), F.col("__rk")).alias(key),
        status.alias("status"),
        F.col(time_col).alias("source_updated_at"),
        F.col(f"__r_{time_col}").alias("replica_updated_at"),
    ).where(F.col("status").isNotNull())


def point_in_time_lookup(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    attrs: list[str],
    seq: str = "change_seq",
) -> DataFrame:
    """Attach to each fact the version of ``key`` valid at ``fact_time`` (highest ``seq`` wins).

    The range join runs on distinct (key, time) pairs rather than on fact
    rows, and its single best match is joined back on (key, time); so fact
    rows are never multiplied and a hot key's repeated rows cost nothing extra.
    """
    pairs = facts.select(key, fact_time).where(F.col(key).isNotNull()).distinct()
    v = versions.select(
        F.col(key).alias("__vk"), "valid_from", "valid_to", F.col(seq).alias("__seq"), *[F.col(a).alias(f"__v_{a}") for a in attrs]
    )
    cond = (
        (pairs[key] == v["__vk"])
        & (v["valid_from"] <= pairs[fact_time])
        & (v["valid_to"].isNull() | (v["valid_to"] > pairs[fact_time]))
    )
    matched = pairs.join(v, cond, "inner")
    best = matched.groupBy(key, fact_time).agg(
        F.max_by(F.struct(*[F.col(f"__v_{a}").alias(a) for a in attrs]), F.col("__seq")).alias("__b")
    )
    best = best.select(key, fact_time, *[F.col("__b")[a].alias(a) for a in attrs])
    return facts.join(best, [key, fact_time], "left")
