"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors are kept column-wise in blocks: one row of the matrix per dimension.
A search adds up scores one block of dimensions at a time.  What the remaining
dimensions can still add is at most the product of the two remainders' lengths,
so candidates whose sum plus that bound stays below the k-th best score found so
far are dropped, and only the survivors' columns are read further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import stage

# Vectors in one block, and dimensions that are added up between two cuts.
BLOCK_ROWS = 2048
STEP = 16

BLOCK = "dim int, ids binary, columns binary"


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Gather vectors (``id``, ``v``) of one length each into column-wise blocks of up to ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths = batch.column(1).value_lengths().to_numpy()
            starts = np.cumsum(lengths) - lengths
            values = batch.column(1).flatten().to_numpy()
            blocks = []
            for dim in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == dim)
                for at in range(0, len(own), rows):
                    part = own[at : at + rows]
                    columns = values[starts[part][None, :] + np.arange(dim)[:, None]]
                    blocks.append((dim, ids[part].tobytes(), columns.tobytes()))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("dim", "ids", "columns"), b, strict=True)) for b in blocks],
                schema=pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("columns", pa.binary())]),
            )

    return vectors.mapInArrow(run, BLOCK)


def remaining(columns: np.ndarray) -> list[np.ndarray]:
    """Length of what is left of every vector after each step of dimensions."""
    squares = np.square(columns.astype(np.float64))
    return [np.sqrt(squares[at:].sum(axis=0)) for at in range(STEP, len(columns) + STEP, STEP)]


class Best:
    """The k best candidates of each query of a block so far."""

    def __init__(self, ids: np.ndarray, columns: np.ndarray, k: int):
        self.ids, self.columns, self.k = ids, columns, k
        self.left = remaining(columns)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        self.least = np.full(len(ids), -np.inf)

    def search(self, ids: np.ndarray, columns: np.ndarray) -> None:
        """Take in a block of candidates."""
        exact = float(np.abs(self.columns).max()) * float(np.abs(columns).max()) * len(columns) < 2**53
        kind = np.float64 if exact else np.int64
        queries, columns, left = self.columns.astype(kind), columns.astype(kind), remaining(columns)
        scores = np.zeros((len(self.ids), len(ids)), kind)
        for i, at in enumerate(range(0, len(columns), STEP)):
            scores += queries[at : at + STEP].T @ columns[at : at + STEP]
            # A little slack keeps rounding from dropping a candidate that ties.
            bound = self.left[i][:, None] * left[i][None, :] * (1 + 1e-9) + 1e-6
            alive = scores + bound >= self.least[:, None]
            stay = alive.any(axis=0)
            if not stay.all():
                ids, columns, scores, alive = ids[stay], columns[:, stay], scores[:, stay], alive[:, stay]
                left = [x[stay] for x in left]
        alive &= ids[None, :] != self.ids[:, None]
        for q in np.flatnonzero(alive.any(axis=1)).tolist():
            new = np.flatnonzero(alive[q])
            value = np.concatenate([self.found[q][0], scores[q, new].astype(np.int64)])
            name = np.concatenate([self.found[q][1], ids[new]])
            order = np.lexsort((name, -value))[: self.k]
            self.found[q] = value[order], name[order]
            if len(order) == self.k:
                self.least[q] = value[order[-1]]


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    query_lanes: int = 4,
    lanes: int = 12,
) -> DataFrame:
    """For each vector that satisfies ``is_query``, the ``k`` others with the highest inner product.

    Components count as ``floor(scale * x)``, so scores are whole numbers; they
    have to fit a long.  Returns ``query_id, rank, vec_id, score``; equal scores
    rank by id, and a query has fewer rows if there are fewer candidates.
    Vectors that are null or empty or hold a null, infinite or undefined
    component take no part, nor do rows without id; vectors compare with those
    of their own length.  Repeated ids are candidates each and never meet themselves.

    Query blocks and candidate blocks are dealt over a grid of ``query_lanes`` x
    ``lanes`` tasks; more lanes serve larger clusters and leave results as they are.
    """
    x = F.col(vector_col)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    used = vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & whole).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    candidates = stage(pack(used.select("id", "v"), BLOCK_ROWS), "candidate-blocks")
    queries = stage(pack(used.where("asks").select("id", "v"), BLOCK_ROWS // 8), "query-blocks")

    def lane(n: int) -> Column:
        return F.pmod(F.xxhash64("ids"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    cells = ["query_lane", "lane", "dim"]
    tasks = query_lanes * lanes
    left = queries.select("dim", F.col("ids").alias("q_ids"), F.col("columns").alias("q"), lane(query_lanes).alias("query_lane"), every(lanes).alias("lane"))
    right = candidates.select("dim", "ids", "columns", lane(lanes).alias("lane"), every(query_lanes).alias("query_lane"))
    pairs = left.repartition(tasks, *cells).join(right.repartition(tasks, *cells).hint("merge"), cells)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(best: Best) -> pa.RecordBatch:
            lists = [[{"score": s, "vec_id": v} for s, v in zip(*map(np.ndarray.tolist, f), strict=True)] for f in best.found]
            found = pa.list_(pa.struct([("score", pa.int64()), ("vec_id", pa.int64())]))
            return pa.RecordBatch.from_arrays([pa.array(best.ids), pa.array(lists, found)], names=["query_id", "found"])

        best, asked = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                dim, q_ids, q, ids, columns = (c[row].as_py() for c in batch.columns)
                # All candidate blocks of a lane follow each other for one query block.
                if q_ids != asked:
                    if best:
                        yield rows(best)
                    best, asked = Best(np.frombuffer(q_ids, np.int64), np.frombuffer(q, np.int64).reshape(dim, -1), k), q_ids
                best.search(np.frombuffer(ids, np.int64), np.frombuffer(columns, np.int64).reshape(dim, -1))
        if best:
            yield rows(best)

    found = pairs.select("dim", "q_ids", "q", "ids", "columns").mapInArrow(run, "query_id bigint, found array<struct<score:bigint,vec_id:bigint>>")
    # A query has at most k finds from each lane, so its lists stay small.
    best_first = F.array_sort(
        F.flatten(F.collect_list("found")),
        lambda a, b: F.when(a["score"] != b["score"], F.when(a["score"] > b["score"], -1).otherwise(1)).when(a["vec_id"] < b["vec_id"], -1).when(a["vec_id"] > b["vec_id"], 1).otherwise(0),
    )
    ranked = found.groupBy("query_id").agg(F.slice(best_first, 1, k).alias("found")).select("query_id", F.posexplode("found").alias("place", "hit"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
