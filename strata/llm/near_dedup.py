"""Near-duplicate documents by SuperMinHash signatures, confirmed on full shingle sets.

Every shingle ranks all places of a signature by a permutation of its own, and
each place keeps the smallest rank it gets.  Ranks of one shingle exclude each
other, so signatures vary less than with independent hashes, and once every
place of a text is filled with ranks of the rounds so far, later rounds cannot
change it and are left out: long texts need one or two rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shingles import mix, shingle_sets
from strata.llm.staging import stage, whole_text

# Places of a signature, two bytes each, and bands of four places.  Of pairs that
# share 75% of their shingles, 5 in a million agree in none of the 32 bands.
PLACES = 128
BAND_BYTES = 8
BANDS = PLACES * 2 // BAND_BYTES
# Texts are hashed in portions of about so many bytes, which bounds a task's memory.
PORTION = 4_000_000
# Texts whose signatures are compared with each other at once.
BLOCK_NODES = 1024
# Bytes of packed shingle sets that are compared with each other at once, and distinct shingles counted in one step.
BLOCK_BYTES = 2_000_000
COLUMNS = 4096


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures of many sets: one row of PLACES 16-bit values each."""
    best = np.full((len(bounds) - 1, PLACES), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # place = offset + step * round runs through all places, as the step is odd.
    offset, step = shingles & np.uint64(PLACES - 1), (shingles >> np.uint64(7)) | np.uint64(1)
    for turn in range(PLACES):
        place = ((offset + step * np.uint64(turn)) & np.uint64(PLACES - 1)).astype(np.int64)
        rank = (np.uint64(turn) << np.uint64(56)) | (mix(shingles + np.uint64(turn + 1)) >> np.uint64(8))
        np.minimum.at(best.reshape(-1), owner * PLACES + place, rank)
        unfilled = best.max(axis=1) >= np.uint64(turn + 1) << np.uint64(56)
        going = unfilled[owner]
        if not going.any():
            break
        if not going.all():
            shingles, owner, offset, step = shingles[going], owner[going], offset[going], step[going]
    return (mix(best) >> np.uint64(48)).astype(np.uint16)


def portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slice a batch so that the texts of ``column`` stay near PORTION bytes, one text at least."""
    sizes = np.cumsum([0, *(len(x.as_buffer()) for x in batch.column(column))])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + PORTION, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def sign(docs: DataFrame) -> DataFrame:
    """Set size, set fingerprint and signature of each text (``doc_id``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 1):
                shingles, bounds = shingle_sets(part.column(1))
                sizes = np.diff(bounds)
                filled = sizes > 0
                prints = np.zeros((2, len(sizes)), np.uint64)
                if len(shingles):
                    for i in range(2):
                        prints[i, filled] = np.add.reduceat(mix(shingles + np.uint64(i)), bounds[:-1][filled])
                signed = signatures(shingles, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(prints[0].view(np.int64)),
                        pa.array(prints[1].view(np.int64)),
                        pa.array([x.tobytes() for x in signed], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "print_1", "print_2", "signature"],
                )

    schema = "doc_id bigint, n_shingles bigint, print_1 bigint, print_2 bigint, signature binary"
    return docs.mapInArrow(run, schema)


def block_pairs(rows: DataFrame, key: list[str], blocks: Column, columns: list[str]) -> DataFrame:
    """Rows of each ``key`` cut into ``blocks`` blocks by their node, and every two blocks side by side.

    Returns ``nodes, others``; a block also meets itself.  Each pair of blocks is
    a row with a join key of its own, so those of one large group spread over all tasks.
    """
    cut = rows.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    # Without this, rows that are already dealt by key would stay so, a large group in one task.
    made = cut.repartition(*key, "block").groupBy(*key, "blocks", "block").agg(F.collect_list(F.struct(*columns)).alias("nodes"))
    x = made.select(*key, "nodes", F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    y = made.select(*key, F.col("nodes").alias("others"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"), F.col("block").alias("high"))
    return x.join(y.hint("merge"), [*key, "low", "high"]).select("nodes", "others")


def spanning(near: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns of those true cells of ``near`` that are enough to connect all it connects."""
    rows, columns = np.ones(near.shape[0], bool), np.ones(near.shape[1], bool)
    a, b = [], []
    for start in np.flatnonzero(near.any(axis=1)).tolist():
        todo = [start] if rows[start] else []
        rows[start] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(near[i] & columns).tolist():
                columns[j] = False
                reached = np.flatnonzero(near[:, j] & rows).tolist()
                rows[reached] = False
                todo += reached
                a += [i, *reached]
                b += [j] * (1 + len(reached))
    return a, b


def fields(blocks: pa.ListArray, row: int, packed: str, dtype: type) -> dict[str, np.ndarray]:
    """The columns of one block; ``packed`` holds binary values, which are joined."""
    block = blocks[row].values
    numbers = {f.name: block.field(f.name).to_numpy(zero_copy_only=False) for f in block.type if f.name != packed}
    return numbers | {packed: np.frombuffer(b"".join(block.field(packed).to_pylist()), dtype)}


def least_places(percent: int) -> float:
    """Equal places from which two signatures may belong to texts that share ``percent`` of their shingles."""
    return PLACES * (percent - 16) / 100


def similar(pairs: DataFrame, percent: int) -> DataFrame:
    """Connect nodes of different components in two blocks whose signatures come near ``percent``.

    An estimate lies more than 16 points below a truth of 75% for about one pair
    in thirty thousand, if places are independent as they nearly are in long texts.
    """
    least = least_places(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = (fields(batch.column(c), row, "signature", np.uint16) for c in range(2))
                first, second = x["signature"].reshape(-1, PLACES), y["signature"].reshape(-1, PLACES)
                near = np.zeros((len(first), len(second)), bool)
                for i in range(len(first)):
                    small, large = np.minimum(x["n_shingles"][i], y["n_shingles"]), np.maximum(x["n_shingles"][i], y["n_shingles"])
                    other = np.flatnonzero((x["root"][i] != y["root"]) & (small * 100 >= large * percent))
                    near[i, other] = (second[other] == first[i]).sum(axis=1) >= least
                a, b = spanning(near)
                yield pa.RecordBatch.from_arrays([pa.array(x["node"][a]), pa.array(y["node"][b])], names=["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace the texts (``node, root, cluster, text``) by their packed shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 3):
                found, bounds = shingle_sets(part.column(3))
                packed = [found[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(packed, pa.binary())], names=["node", "root", "cluster", "shingles"])

    return texts.select("node", "root", "cluster", "text").mapInArrow(run, "node bigint, root bigint, cluster bigint, shingles binary")


def shared_sizes(x: np.ndarray, x_sizes: np.ndarray, y: np.ndarray, y_sizes: np.ndarray) -> np.ndarray:
    """How many shingles each set of one block shares with each set of another."""
    common = np.intersect1d(x, y)
    shared = np.zeros((len(x_sizes), len(y_sizes)), np.float32)
    sides = []
    for values, sizes in ((x, x_sizes), (y, y_sizes)):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        hit = np.isin(values, common)
        place, owner = np.searchsorted(common, values[hit]), owner[hit]
        order = np.argsort(place, kind="stable")
        sides.append((place[order], owner[order], len(sizes)))
    for start in range(0, len(common), COLUMNS):
        tables = []
        for place, owner, n in sides:
            low, high = np.searchsorted(place, [start, start + COLUMNS])
            table = np.zeros((n, COLUMNS), np.float32)
            table[owner[low:high], place[low:high] - start] = 1
            tables.append(table)
        shared += tables[0] @ tables[1].T
    return shared.astype(np.int64)


def linked(pairs: DataFrame, percent: int) -> DataFrame:
    """Links between components in two blocks, from full shingle sets that share ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, y = (fields(batch.column(c), row, "shingles", np.uint64) for c in range(2))
                shared = shared_sizes(x["shingles"], x["size"], y["shingles"], y["size"])
                union = x["size"][:, None] + y["size"] - shared
                a, b = spanning((100 * shared >= percent * union) & (x["root"][:, None] != y["root"]))
                yield pa.RecordBatch.from_arrays([pa.array(x["node"][a]), pa.array(y["node"][b])], names=["a", "b"])

    return pairs.mapInArrow(run, "a bigint, b bigint")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets share ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, 2):
                first, at = shingle_sets(part.column(2))
                second, bt = shingle_sets(part.column(3))
                linked = []
                for i in range(part.num_rows):
                    x, y = first[at[i] : at[i + 1]], second[bt[i] : bt[i + 1]]
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    both = (
        pairs.select("a", "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles share ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row:
    the smallest id reachable over such links, and whether that is the row's own.
    Words are parted by ASCII white space and compared without the case of A-Z.

    Null texts and texts without words link with nothing.  Rows without id are
    components of their own without number.  Repeated rows of an id keep one verdict.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).alias("text"))
    signed = stage(sign(docs), "signatures")

    # Texts with equal sets are one node, named by its smallest id, however many there are.
    same = ["n_shingles", "print_1", "print_2"]
    nodes = stage(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")), "nodes")
    members = stage(signed.select("doc_id", *same).join(nodes, same, "left").drop("print_1", "print_2"), "members")
    distinct = signed.join(nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same], "left_semi")
    bands = distinct.select(
        F.col("doc_id").alias("node"),
        "n_shingles",
        F.posexplode(F.array(*(F.substring("signature", i * BAND_BYTES + 1, BAND_BYTES) for i in range(BANDS)))).alias("band", "key"),
    )
    shared = bands.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stage(bands.join(shared, ["band", "key"]), "buckets")
    # The node that shares most buckets is the likeliest origin of the copies around it.
    weights = buckets.groupBy("node").agg(F.sum("size").alias("weight"))
    buckets = stage(buckets.drop("size").join(weights, "node"), "weighted-buckets")
    # Both sides of this join grow with the corpus, so it is a merge join at every size.
    wanted = weights.select(F.col("node").alias("doc_id")).hint("merge")
    texts = stage(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    # First every node against the central one of its bucket: this settles large groups with few comparisons.
    centre = F.max(F.struct("weight", F.bitwise_not("node").alias("reversed")))
    centres = buckets.groupBy("band", "key").agg(F.bitwise_not(centre["reversed"]).alias("centre"))
    pair = (F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    tried = stage(buckets.join(centres, ["band", "key"]).where("node <> centre").select(*pair).distinct(), "first-pairs")
    links = stage(confirm(tried, texts, percent), "first-links")
    roots = connected_components(links)

    # Then, in buckets that still hold several components, signatures show which nodes of different
    # components may be linked.  These form clusters, in which full shingle sets decide.
    placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("band", "key").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = placed.join(several.select("band", "key", "size"), ["band", "key"])
    placed = stage(placed.join(distinct.select(F.col("doc_id").alias("node"), "signature"), "node"), "open-buckets")
    pairs = block_pairs(placed, ["band", "key"], F.ceil(F.col("size") / BLOCK_NODES), ["node", "root", "n_shingles", "signature"])
    clusters = connected_components(similar(pairs, percent)).select("node", F.col("root").alias("cluster"))
    clustered = texts.withColumnRenamed("doc_id", "node").join(clusters, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sets = stage(with_shingles(clustered).withColumn("size", F.expr("cast(length(shingles) / 8 as bigint)")), "cluster-sets")
    needed = sets.groupBy("cluster").agg(F.ceil(F.greatest(F.sum("size") * 8 / BLOCK_BYTES, F.count("*") / BLOCK_NODES)).alias("needed"))
    pairs = block_pairs(sets.join(needed, "cluster"), ["cluster"], F.col("needed"), ["node", "root", "size", "shingles"])
    more = stage(linked(pairs, percent), "other-links")
    # The components so far are stars already, so only the new links have to be worked in.
    known = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    roots = stage(connected_components(known.unionByName(more)), "roots")
    component = F.coalesce("root", "node", "doc_id")
    return members.join(roots, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
