"""Euclidean k-means over standardized numeric features and a one-hot category.

The model follows the segmentation the layered job trains: numeric features
are z-scored with their mean and sample deviation (0 when the deviation is 0
or undefined), and a category becomes one unscaled 0/1 dimension per distinct
non-null value, with null or unseen values all zeros.

Scale design
------------
* Training rows are first reduced to distinct feature points with a weight,
  so every later pass reads a table bounded by the number of distinct
  (numbers, category) combinations, not by the row count.
* A centroid's category part is a vector of shares ``p``.  A row's squared
  distance is ``sum((z - c)^2) + sum(p^2) + [category known] * (1 - 2 p[category])``,
  so no vector column is ever built.  The per-category term comes from a
  vocabulary table (one row per category, ``k`` numbers).  Training points name
  their category by its place in the vocabulary, so that passes move no texts.  Spark broadcasts it
  where its size in bytes allows; otherwise it is joined by shuffle, where
  adaptive execution splits hot categories.
* k-means++ seeding picks each centre with one aggregate: every point draws
  ``-ln(u) / (weight * d2)`` from a hash of (seed, round, point) and the least
  draw wins, which is exact weighted sampling (Efraimidis and Spirakis) and
  independent of partitioning.
* Each Lloyd pass is one aggregate returning ``k x (vocabulary + 1)`` sums to
  the driver, which holds only centroids, as MLlib does.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir

# Centres are rounded to this many places after each pass, so that the order
# of floating-point summation cannot flip an assignment between runs.
CENTRE_DECIMALS = 9

_CAT = "__seg_category"
_INDEX = "__seg_index"
_ADJ = "__seg_adjust"
_W = "__seg_weight"


def _z_name(i: int) -> str:
    return f"__seg_z{i}"


@dataclass
class SegmentModel:
    """A fitted k-means model with its scaling statistics and category vocabulary."""

    numeric_cols: list[str]
    category_col: str | None
    means: list[float]
    sds: list[float | None]
    vocabulary: list[str]
    centers: list[list[float]]
    shares: list[list[float]]
    training: dict = field(default_factory=dict)

    # ----- geometry -------------------------------------------------------
    @property
    def k(self) -> int:
        return len(self.centers)

    def z_columns(self, prefix_cols: list[str] | None = None) -> list[Column]:
        """Standardized numeric features; 0 when the deviation is 0 or undefined."""
        cols = prefix_cols or self.numeric_cols
        out = []
        for i, name in enumerate(cols):
            sd = self.sds[i]
            x = F.col(name).cast("double")
            if sd is None or sd == 0 or math.isnan(sd):
                out.append(F.lit(0.0).alias(_z_name(i)))
            else:
                out.append(((x - F.lit(self.means[i])) / F.lit(sd)).alias(_z_name(i)))
        return out

    def _vocabulary_frame(self, spark: SparkSession, shares: np.ndarray, by_index: bool) -> DataFrame:
        adjust = (1.0 - 2.0 * shares).T if len(self.vocabulary) else np.zeros((0, len(shares)))
        names = pa.array(range(len(self.vocabulary)), pa.int32()) if by_index else pa.array(self.vocabulary, pa.string())
        table = pa.table({_CAT: names, _ADJ: pa.array(adjust.tolist(), pa.list_(pa.float64()))})
        # Of an Arrow table Spark knows the size, so it can choose the join.
        return spark.createDataFrame(table)

    def _with_distances(self, df: DataFrame, centers: np.ndarray, shares: np.ndarray, z_ready: bool) -> DataFrame:
        """Add ``__seg_d2`` (array of k squared distances) to ``df``.

        ``df`` must hold the z columns and the category's index when ``z_ready``;
        otherwise the model's own columns are used.
        """
        spark = df.sparkSession
        d = len(self.numeric_cols)
        base = df if z_ready else df.select("*", *self.z_columns())
        sumsq = (shares**2).sum(axis=1) if shares.size else np.zeros(len(centers))
        known = self.category_col is not None and bool(self.vocabulary)
        # Seeds have one category each at most, which needs no table of the whole vocabulary.
        single = known and z_ready and bool(((shares != 0).sum(axis=1) <= 1).all())
        if single:
            base = base.withColumn(_ADJ, F.lit(None))
        elif known:
            vocab = self._vocabulary_frame(spark, shares, by_index=z_ready)
            base = base.join(vocab, base[_INDEX if z_ready else self.category_col] == vocab[_CAT], "left").drop(_CAT)
        else:
            base = base.withColumn(_ADJ, F.lit(None).cast("array<double>"))

        def adj(j: int) -> Column:
            if single:
                own = [F.col(_INDEX) == F.lit(int(i)) for i in np.flatnonzero(shares[j])]
                other = F.when(F.col(_INDEX).isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0))
                return F.when(own[0], F.lit(float(1.0 - 2.0 * shares[j].max()))).otherwise(other) if own else other
            return F.coalesce(F.col(_ADJ)[j], F.lit(0.0)) if known else F.lit(0.0)

        dists = []
        for j in range(len(centers)):
            expr = F.lit(float(sumsq[j]))
            for i in range(d):
                expr = expr + F.pow(F.col(_z_name(i)) - F.lit(float(centers[j][i])), 2)
            dists.append(F.greatest(expr + adj(j), F.lit(0.0)))
        return base.withColumn("__seg_d2", F.array(*dists).cast("array<double>")).drop(_ADJ)

    @staticmethod
    def _argmin() -> Column:
        return F.array_position(F.col("__seg_d2"), F.array_min("__seg_d2"))

    def transform(self, df: DataFrame, output_col: str = "customer_segment") -> DataFrame:
        """Append the id (1..k) of the nearest centroid; ties go to the lowest id.

        A projection plus a broadcast lookup: no shuffle, no row dropped, and
        null or unseen categories still get a segment.  A model without centroids
        gives every row a null segment.
        """
        centers, shares = np.array(self.centers, dtype=float), self._share_matrix()
        cols = df.columns
        scored = self._with_distances(df, centers, shares, z_ready=False)
        return scored.select(*cols, self._argmin().cast("long").alias(output_col))

    def distances(self, df: DataFrame, output_col: str = "customer_segment") -> DataFrame:
        """``transform`` plus ``squared_distance`` to the assigned centroid."""
        centers, shares = np.array(self.centers, dtype=float), self._share_matrix()
        cols = df.columns
        scored = self._with_distances(df, centers, shares, z_ready=False)
        return scored.select(
            *cols,
            self._argmin().cast("long").alias(output_col),
            F.array_min("__seg_d2").alias("squared_distance"),
        )

    def _share_matrix(self) -> np.ndarray:
        if not self.vocabulary:
            return np.zeros((self.k, 0))
        return np.array(self.shares, dtype=float).reshape(self.k, len(self.vocabulary))

    def centroid_distance(self, i: int, j: int) -> float:
        a = np.concatenate([np.array(self.centers[i]), self._share_matrix()[i]])
        b = np.concatenate([np.array(self.centers[j]), self._share_matrix()[j]])
        return float(np.sqrt(((a - b) ** 2).sum()))

    def original_units(self) -> list[list[float]]:
        """Centroid numeric coordinates converted back from z-scores."""
        out = []
        for c in self.centers:
            row = []
            for i, v in enumerate(c):
                sd = self.sds[i]
                scale = 0.0 if sd is None or sd == 0 or math.isnan(sd) else sd
                row.append(v * scale + self.means[i])
            out.append(row)
        return out

    # ----- metrics -------------------------------------------------------
    def evaluate(self, df: DataFrame) -> dict:
        """Rows per centroid, mean squared distance and Davies-Bouldin index over ``df``.

        One aggregate of ``k`` rows; the k-by-k centroid distances are computed
        from the centroids the driver already holds.
        """
        scored = self.distances(df, "__seg_id")
        stats = (
            scored.groupBy("__seg_id")
            .agg(
                F.count("*").alias("n"),
                F.sum("squared_distance").alias("sq"),
                F.sum(F.sqrt("squared_distance")).alias("root"),
            )
            .collect()
        )
        return self._metrics_from(stats)

    def _metrics_from(self, stats) -> dict:
        counts = {int(r["__seg_id"]): int(r["n"]) for r in stats}
        total = sum(counts.values())
        sq = sum(float(r["sq"]) for r in stats)
        mean_dist = {int(r["__seg_id"]): float(r["root"]) / int(r["n"]) for r in stats if int(r["n"]) > 0}
        return {
            "rows": [counts.get(j + 1, 0) for j in range(self.k)],
            "mean_squared_distance": sq / total if total else None,
            "davies_bouldin_index": self._davies_bouldin(mean_dist),
        }

    def _davies_bouldin(self, mean_dist: dict[int, float]) -> float | None:
        ids = sorted(mean_dist)
        if len(ids) < 2:
            return None
        total = 0.0
        for i in ids:
            worst = 0.0
            for j in ids:
                if i == j:
                    continue
                dist = self.centroid_distance(i - 1, j - 1)
                ratio = math.inf if dist == 0 else (mean_dist[i] + mean_dist[j]) / dist
                worst = max(worst, ratio)
            total += worst
        return total / len(ids)

    # ----- storage -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "numeric_cols": self.numeric_cols,
                "category_col": self.category_col,
                "means": self.means,
                "sds": self.sds,
                "vocabulary": self.vocabulary,
                "centers": self.centers,
                "shares": self.shares,
                "training": self.training,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "SegmentModel":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the model at ``path`` on any Hadoop file system, replacing an earlier one."""
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        lines = spark.read.text(path).collect()
        return cls.from_json(lines[0]["value"])


# ----- fitting ---------------------------------------------------------------


def _hash_uniform(seed: int, rnd: int, cols: list[Column]) -> Column:
    """A uniform number in (0, 1) from a hash of seed, round and point."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(rnd)), *cols)
    bits = F.shiftrightunsigned(h, 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2**53))


def _key_names(model: SegmentModel) -> list[str]:
    names = list(model.numeric_cols)
    if model.category_col is not None:
        names.append(model.category_col)
    return names


def _onehot(model: SegmentModel, category) -> np.ndarray:
    vec = np.zeros(len(model.vocabulary))
    if category is not None and model.vocabulary:
        idx = _index_of(model.vocabulary, category)
        if idx is not None:
            vec[idx] = 1.0
    return vec


def _index_of(vocabulary: list[str], value: str) -> int | None:
    lo, hi = 0, len(vocabulary)
    while lo < hi:
        mid = (lo + hi) // 2
        if vocabulary[mid] < value:
            lo = mid + 1
        else:
            hi = mid
    return lo if lo < len(vocabulary) and vocabulary[lo] == value else None


def kmeanspp_seeds(model: SegmentModel, points: DataFrame, k: int, seed: int) -> list[tuple[list[float], object]]:
    """Pick up to ``k`` initial centres by k-means++ over weighted points.

    Returns ``(z values, category)`` per round.  Round 1 draws a point with
    probability proportional to its weight (its row count); each later round
    draws with probability proportional to weight times squared distance to
    the nearest earlier pick, so picks are distinct.  Stops early when no
    point lies away from the picks.
    """
    d = len(model.numeric_cols)
    zcols = [F.col(_z_name(i)) for i in range(d)]
    cat = [F.col(model.category_col)] if model.category_col else []
    hash_cols = [F.col(c) for c in _key_names(model)]
    picks: list[tuple[list[float], object]] = []
    for rnd in range(1, k + 1):
        u = _hash_uniform(seed, rnd, hash_cols)
        if not picks:
            scored = points.withColumn("__seg_key", -F.log(u) / F.col(_W))
        else:
            centers = np.array([p[0] for p in picks], dtype=float)
            shares = np.array([_onehot(model, p[1]) for p in picks], dtype=float).reshape(len(picks), -1)
            with_d = model._with_distances(points, centers, shares, z_ready=True)
            dmin = F.array_min("__seg_d2")
            scored = with_d.where(dmin > 0).withColumn("__seg_key", -F.log(u) / (F.col(_W) * dmin))
        best = scored.agg(F.min(F.struct("__seg_key", *zcols, *cat)).alias("b")).collect()[0]["b"]
        if best is None:
            break
        picks.append(([float(best[1 + i]) for i in range(d)], best[1 + d] if cat else None))
    return picks


def _lloyd_pass(model: SegmentModel, points: DataFrame, centers: np.ndarray, shares: np.ndarray):
    d = len(model.numeric_cols)
    scored = model._with_distances(points, centers, shares, z_ready=True)
    group = [F.col("__seg_j")] + ([F.col(_INDEX)] if model.category_col else [])
    rows = (
        scored.withColumn("__seg_j", SegmentModel._argmin())
        .groupBy(*group)
        .agg(F.sum(_W).alias("n"), *[F.sum(F.col(_W) * F.col(_z_name(i))).alias(f"s{i}") for i in range(d)])
        .collect()
    )
    k, v = centers.shape[0], len(model.vocabulary)
    n = np.zeros(k)
    sums = np.zeros((k, d))
    cat_n = np.zeros((k, v))
    for r in rows:
        j = int(r["__seg_j"]) - 1
        n[j] += r["n"]
        for i in range(d):
            sums[j, i] += r[f"s{i}"]
        if model.category_col is not None and r[_INDEX] is not None:
            cat_n[j, r[_INDEX]] += r["n"]
    new_c, new_s = centers.copy(), shares.copy()
    for j in range(k):
        if n[j] > 0:
            new_c[j] = np.round(sums[j] / n[j], CENTRE_DECIMALS)
            if v:
                new_s[j] = np.round(cat_n[j] / n[j], CENTRE_DECIMALS)
    return new_c, new_s


def prepare_training(df: DataFrame, numeric_cols: list[str], category_col: str | None = None):
    """Scaling statistics, vocabulary and the weighted distinct points of ``df``.

    The input is scanned once: it is reduced to distinct (numbers, category)
    points with their row counts, checkpointed to the shared checkpoint
    folder, and the mean, sample deviation and vocabulary are computed from
    that compact table.  Every later pass reads it instead of the input, and
    a lost executor does not replay the input scan.  Returns
    ``(template, points)``; call ``points.unpersist()`` when done.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    shell = SegmentModel(list(numeric_cols), category_col, [], [], [], [], [])
    keys = [F.col(c).cast("double").alias(c) for c in numeric_cols]
    if category_col is not None:
        keys.append(F.col(category_col))
    grouped = df.select(*keys).groupBy(*_key_names(shell)).agg(F.count("*").alias(_W))
    raw_points = grouped.checkpoint(eager=True)
    w = F.col(_W)
    totals = raw_points.agg(
        F.sum(w).alias("__rows"), *[(F.sum(w * F.col(c)) / F.sum(F.when(F.col(c).isNotNull(), w))).alias(f"m_{c}") for c in numeric_cols]
    ).collect()[0]
    if not totals["__rows"]:
        raise ValueError("cannot fit a segmentation model on empty input")
    means = [float(totals[f"m_{c}"]) if totals[f"m_{c}"] is not None else 0.0 for c in numeric_cols]
    spread_aggs = []
    for c, m in zip(numeric_cols, means):
        present = F.when(F.col(c).isNotNull(), w)
        spread_aggs += [F.sum(present * F.pow(F.col(c) - F.lit(m), 2)).alias(f"ss_{c}"), F.sum(present).alias(f"n_{c}")]
    second = raw_points.agg(*spread_aggs).collect()[0]
    sds: list[float | None] = []
    for c in numeric_cols:
        n = second[f"n_{c}"] or 0
        sds.append(math.sqrt(second[f"ss_{c}"] / (n - 1)) if n > 1 else None)
    vocabulary: list[str] = []
    if category_col is not None:
        found = raw_points.select(category_col).where(F.col(category_col).isNotNull()).distinct().collect()
        vocabulary = sorted(r[0] for r in found)
    template = SegmentModel(list(numeric_cols), category_col, means, sds, vocabulary, [], [])
    points = raw_points.select("*", *template.z_columns())
    if category_col is not None:
        index = pa.table({_CAT: pa.array(vocabulary, pa.string()), _INDEX: pa.array(range(len(vocabulary)), pa.int32())})
        index = spark.createDataFrame(index)
        points = points.join(index, points[category_col] == index[_CAT], "left").drop(_CAT)
    return template, points.persist()


def fit_prepared(
    template: SegmentModel,
    points: DataFrame,
    k: int = 5,
    max_iter: int = 50,
    seed: int = 42,
    tol: float = 1e-9,
) -> SegmentModel:
    """Seed with k-means++ and run Lloyd passes over prepared points."""
    model = SegmentModel(
        template.numeric_cols, template.category_col, template.means, template.sds, template.vocabulary, [], []
    )
    vocabulary = model.vocabulary
    picks = kmeanspp_seeds(model, points, k, seed)
    centers = np.array([p[0] for p in picks], dtype=float)
    shares = np.array([_onehot(model, p[1]) for p in picks], dtype=float).reshape(len(picks), len(vocabulary))
    iterations, converged = 0, False
    for _ in range(max_iter):
        iterations += 1
        new_c, new_s = _lloyd_pass(model, points, centers, shares)
        move = np.sqrt(((new_c - centers) ** 2).sum(axis=1) + ((new_s - shares) ** 2).sum(axis=1)).max()
        centers, shares = new_c, new_s
        if move <= tol:
            converged = True
            break
    order = sorted(range(len(centers)), key=lambda j: (tuple(centers[j]), tuple(shares[j])))
    model.centers = [[float(x) for x in centers[j]] for j in order]
    model.shares = [[float(x) for x in shares[j]] for j in order]
    model.training = {"iterations": iterations, "converged": converged, "seed": seed, "k_requested": k}
    final = (
        model._with_distances(points, np.array(model.centers), model._share_matrix(), z_ready=True)
        .withColumn("__seg_id", SegmentModel._argmin())
        .withColumn("__seg_min", F.array_min("__seg_d2"))
        .groupBy("__seg_id")
        .agg(
            F.sum(_W).alias("n"),
            F.sum(F.col(_W) * F.col("__seg_min")).alias("sq"),
            F.sum(F.col(_W) * F.sqrt("__seg_min")).alias("root"),
        )
        .collect()
    )
    model.training.update(model._metrics_from(final))
    return model


def fit_segments(
    df: DataFrame,
    numeric_cols: list[str],
    category_col: str | None = None,
    k: int = 5,
    max_iter: int = 50,
    seed: int = 42,
    tol: float = 1e-9,
) -> SegmentModel:
    """Train k-means with k-means++ seeding; centroid ids 1..k sorted by coordinates.

    Stops when no centre moves more than ``tol`` or after ``max_iter`` passes.
    Empty clusters keep their centre; fewer distinct points than ``k`` give
    fewer clusters; empty input raises ``ValueError``.
    """
    template, points = prepare_training(df, numeric_cols, category_col)
    try:
        return fit_prepared(template, points, k, max_iter, seed, tol)
    finally:
        points.unpersist()
