"""Data-quality checks in one format: ``check_name, passed, violations``.

A check is a named violation count over one table.  ``run_checks`` fuses all
checks of a table into a single aggregate, so each table is scanned once no
matter how many checks read it, and the per-table results (one row each)
are stacked in the declared order.  A failing check is reported, not raised,
unless ``on_failure="raise"``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_COLUMNS = ("check_name", "passed", "violations")


@dataclass(frozen=True)
class Check:
    """A named aggregate counting violations in one table."""

    name: str
    violations: Column


def not_null(name: str, col: str) -> Check:
    return Check(name, F.count_if(F.col(col).isNull()))


def satisfies(name: str, predicate: Column) -> Check:
    """Counts rows where the predicate is false; unknown (null) passes."""
    return Check(name, F.count_if(~predicate))


def unique(name: str, col: str) -> Check:
    """Rows minus distinct non-null values, so null keys count as duplicates."""
    return Check(name, F.count("*") - F.count_distinct(col))


def accepted_values(name: str, col: str, values: tuple[str, ...]) -> Check:
    """Non-null values outside ``values``; null passes."""
    return Check(name, F.count_if(~F.col(col).isin(*values)))


def row_count_difference(name: str, other_rows: int) -> Check:
    return Check(name, F.abs(F.count("*") - F.lit(int(other_rows))))


class CheckFailed(AssertionError):
    """Raised by ``run_checks(..., on_failure="raise")`` when a check has violations."""


def run_checks(suites: list[tuple[DataFrame, list[Check]]], on_failure: str = "report") -> DataFrame:
    """Evaluate each table's checks in one aggregate and stack the results in order."""
    parts = []
    ordinal = 0
    for df, checks in suites:
        if not checks:
            continue
        agg = df.agg(*[c.violations.cast("long").alias(f"v{i}") for i, c in enumerate(checks)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(ordinal + i).alias("ordinal"),
                    F.lit(c.name).alias("check_name"),
                    F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("violations"),
                )
                for i, c in enumerate(checks)
            ]
        )
        parts.append(agg.select(F.inline(rows)))
        ordinal += len(checks)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result = result.select("ordinal", "check_name", (F.col("violations") == 0).alias("passed"), "violations")
    if on_failure == "raise":
        failed = [r["check_name"] for r in result.where(~F.col("passed")).collect()]
        if failed:
            raise CheckFailed("failed checks: " + ", ".join(failed))
    return result.orderBy("ordinal").drop("ordinal")


def orphan_check(name: str, child: DataFrame, fk: Column, parent: DataFrame, pk: str) -> DataFrame:
    """Rows of ``child`` whose non-null key matches no ``pk`` of ``parent``, as one check row.

    Child rows are counted per key before the anti-join, so a key with very
    many rows enters it as one.
    """
    keys = child.select(fk.alias("__fk")).where(F.col("__fk").isNotNull()).groupBy("__fk").agg(F.count("*").alias("__rows"))
    parents = parent.select(F.col(pk).alias("__pk")).distinct()
    orphans = keys.join(parents, keys["__fk"] == parents["__pk"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0).cast("long")).alias("violations")).select(
        F.lit(name).alias("check_name"), (F.col("violations") == 0).alias("passed"), "violations"
    )


def stack_checks(parts: list[DataFrame]) -> DataFrame:
    """Concatenate one-row check results in order."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def side_by_side(parts: list[DataFrame]) -> DataFrame:
    """Combine one-row aggregates into one row without a cross join.

    Each part is widened with nulls for the others' columns, stacked, and
    collapsed by one global aggregate taking each column's only value.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    cols = []
    for p in parts:
        cols += p.columns
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
