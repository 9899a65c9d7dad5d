"""Short codes for vectors: each part of a vector is replaced by its nearest entry in a codebook learned by k-means.

The k-means rounds walk two trees at once. Each block of vectors has one tree for every part
position, whose nodes know the bounding box, the sum and the number of the points below them. The
codebook of that position is a tree as well. For a pair of nodes, the least and the greatest distance between
their boxes bound all distances between their points, so entries that can't be nearest are dropped for a whole
node at once. A node with one entry left is assigned as a whole from its cached sum. What is
still open at the leaves is decided point by point.

All components are integers, so sums don't depend on how Spark splits the vectors, and ties
are real ties. The trees are built once, written to the shared folder and read in every round. A round sends
one row for each part position and codebook entry from each task; no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.session import scratch_dir

#: Vectors in a block, and points in a leaf of its trees.
BLOCK, LEAF = 2048, 16
#: Components must stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26


class Tree(NamedTuple):
    """A balanced tree over points. Level ``k`` has ``2**k`` nodes, and each level's arrays have a row for each node."""

    order: np.ndarray
    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    total: list[np.ndarray]

    def bounds(self, level: int) -> np.ndarray:
        """Where each node's points begin, and the end of the last."""
        return _bounds(len(self.points), level)


def _bounds(n: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n >> level


def plant(points: np.ndarray, leaf: int) -> Tree:
    """A tree over one or more ``points`` whose leaves hold ``leaf`` of them or nearly twice as many; nodes are halved along their widest side."""
    n, depth = len(points), max(0, (len(points) // leaf).bit_length() - 1)
    order = np.arange(n)
    for level in range(depth):
        bounds, held = _bounds(n, level), points[order]
        widest = (np.maximum.reduceat(held, bounds[:-1]) - np.minimum.reduceat(held, bounds[:-1])).argmax(axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(bounds))
        order = order[np.lexsort((held[np.arange(n), widest[node]], node))]
    points = points[order]
    starts = _bounds(n, depth)[:-1]
    return grow(order, points, *(f.reduceat(points, starts) for f in (np.minimum, np.maximum, np.add)))


def grow(order: np.ndarray, points: np.ndarray, low: np.ndarray, high: np.ndarray, total: np.ndarray) -> Tree:
    """The tree above the given leaves."""
    levels = [[low], [high], [total]]
    while len(levels[0][0]) > 1:
        for known, join in zip(levels, (np.minimum, np.maximum, np.add), strict=True):
            known.insert(0, join(known[0][::2], known[0][1::2]))
    return Tree(order, points, *levels)


class Assigned(NamedTuple):
    """The entry of each point, in tree order, and the number and sum of every entry's points."""

    codes: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def assign(parts: Tree, entries: Tree) -> Assigned:
    """The nearest entry of every point, ties to the one that comes first in the codebook."""
    n, k = len(parts.points), len(entries.points)
    place = np.argsort(entries.order)  # where the tree keeps each entry
    done = Assigned(np.zeros(n, np.int64), np.zeros(k, np.int64), np.zeros((k, parts.points.shape[1]), np.int64))
    nodes, open_ = np.zeros(1, np.int64), np.ones((1, 1), bool)
    for level in range(len(parts.low)):
        at = min(level, len(entries.low) - 1)
        if open_.shape[1] < 1 << at:
            open_ = np.repeat(open_, 2, axis=1)
        low, high = parts.low[level][nodes][:, None], parts.high[level][nodes][:, None]
        least = (np.maximum(0, np.maximum(entries.low[at] - high, low - entries.high[at])) ** 2).sum(axis=2)
        most = (np.maximum(entries.high[at] - low, high - entries.low[at]) ** 2).sum(axis=2)
        limit = np.where(open_, most, np.iinfo(np.int64).max).min(axis=1)
        open_ = open_ & (least <= limit[:, None])

        bounds, inside = parts.bounds(level), entries.bounds(at)
        only = open_.argmax(axis=1)
        whole = (open_.sum(axis=1) == 1) & (np.diff(inside)[only] == 1)
        for node, entry in zip(nodes[whole].tolist(), entries.order[inside[only[whole]]].tolist(), strict=True):
            done.codes[bounds[node] : bounds[node + 1]] = entry
            done.counts[entry] += bounds[node + 1] - bounds[node]
            done.totals[entry] += parts.total[level][node]
        nodes, open_ = nodes[~whole], open_[~whole]
        if level + 1 < len(parts.low):
            nodes, open_ = np.repeat(2 * nodes, 2) + np.tile([0, 1], len(nodes)), np.repeat(open_, 2, axis=0)

    size = np.diff(bounds)[nodes]
    owner = np.repeat(np.arange(len(nodes)), size)
    points = np.repeat(bounds[nodes] - np.cumsum(size) + size, size) + np.arange(len(owner))
    values, best = parts.points[points], np.full(len(points), np.iinfo(np.int64).max)
    node_of = np.searchsorted(inside, place, "right") - 1
    for entry in range(k):
        some = np.flatnonzero(open_[owner, node_of[entry]])
        distance = ((values[some] - entries.points[place[entry]]) ** 2).sum(axis=1)
        nearer = distance < best[some]
        best[some[nearer]] = distance[nearer]
        done.codes[points[some[nearer]]] = entry
    for entry in range(k):
        own = values[done.codes[points] == entry]
        done.counts[entry] += len(own)
        done.totals[entry] += own.sum(axis=0)
    return done


_TREES = "array<struct<order: binary, points: binary, low: binary, high: binary, total: binary>>"
_TREE = pa.list_(pa.struct([(c, pa.binary()) for c in ("order", "points", "low", "high", "total")]))


def _store(tree: Tree) -> dict[str, bytes]:
    small = {"order": tree.order.astype("<i2"), "points": tree.points.astype("<i4"), "low": tree.low[-1].astype("<i4"), "high": tree.high[-1].astype("<i4")}
    return {name: x.tobytes() for name, x in small.items()} | {"total": tree.total[-1].astype("<i8").tobytes()}


def _load(stored: dict[str, bytes]) -> Tree:
    order = np.frombuffer(stored["order"], "<i2").astype(np.int64)
    width = len(stored["points"]) // 4 // len(order)
    points, low, high = (np.frombuffer(stored[c], "<i4").astype(np.int64).reshape(-1, width) for c in ("points", "low", "high"))
    return grow(order, points, low, high, np.frombuffer(stored["total"], "<i8").reshape(-1, width))


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch as an array of vectors, parts and components."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = np.unique(np.diff(column.offsets.to_numpy()))
    if len(sizes) > 1 or not sizes[0] or sizes[0] % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {sizes.tolist()}")
    if np.abs(flat).max() >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST}")
    return flat.reshape(len(column), parts, -1)


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, keep: Sequence[str] = (), id_col: str = "vec_id", vector_col: str = "vector"
) -> tuple[DataFrame, list[list[list[int]]]]:
    """``id_col``, the columns to ``keep``, ``code`` and ``error`` of every vector, and the codebooks.

    Vectors are arrays of integers of one length, which is cut into ``parts`` equal parts. The codebook of a part position
    begins as that part of the ``entries`` vectors of the smallest ids, null ids last. Each round assigns every part to the nearest entry by
    squared distance, ties to the first, and moves each entry to the mean of its parts, rounded down; an entry without parts stays.
    ``code`` holds the entries' indices in the order of the parts, and ``error`` the sum of the squared distances to them.

    Null vectors and those that hold a null are left out. Repeated rows count each. With fewer vectors
    than ``entries``, codebooks are smaller; an empty table gives no rows and empty codebooks. Columns to
    keep that are named ``code`` or ``error`` are replaced.
    """
    spark = vectors.sparkSession
    keep = [c for c in keep if c not in ("code", "error")]
    known = vectors.where(F.forall(vector_col, lambda x: x.isNotNull()))
    source = known.select(F.struct(id_col, *keep).alias("row"), F.col(vector_col).cast("array<bigint>").alias("vector"))
    row = source.schema["row"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.slice(at, BLOCK)
                cut = _cut(some["vector"], parts)
                rows = pa.ListArray.from_arrays(pa.array([0, len(some)], pa.int32()), pa.concat_arrays([some["row"]]))
                trees = [_store(plant(cut[:, p], LEAF)) for p in range(parts)]
                yield pa.RecordBatch.from_arrays([rows, pa.array([trees], _TREE)], ["rows", "trees"])

    path = scratch_dir(spark, "vectors") + "/trees"
    stored = f"rows array<{row}>, trees {_TREES}"
    source.mapInArrow(build, stored).write.parquet(path)
    blocks = spark.read.schema(stored).parquet(path)

    first = source.orderBy(F.col("row")[id_col].asc_nulls_last(), "vector").limit(entries).collect()
    books = [[r["vector"][p * len(r["vector"]) // parts : (p + 1) * len(r["vector"]) // parts] for r in first] for p in range(parts)]
    for _ in range(rounds if first else 0):
        books = _moved(blocks, books)
    return _coded(blocks, books, row).select("row.*", "code", "error"), books


def _moved(blocks: DataFrame, books: list[list[list[int]]]) -> list[list[list[int]]]:
    """The codebooks after one round. Their new entries are all that reaches the driver."""
    width = len(books[0][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [plant(np.array(b, np.int64), 1) for b in books]
        counts, totals = np.zeros((len(books), len(books[0])), np.int64), np.zeros((len(books), len(books[0]), width), np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for p, tree in enumerate(trees):
                    found = assign(_load(tree.as_py()), known[p])
                    counts[p] += found.counts
                    totals[p] += found.totals
        part, entry = np.nonzero(counts)
        sums = pa.array(list(totals[part, entry]), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), sums], ["part", "entry", "n", "total"])

    found = blocks.select("trees").mapInArrow(run, "part long, entry long, n long, total array<long>")
    sums = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
    moved = {(r["part"], r["entry"]): [x // r["n"] for x in r["total"]] for r in sums.collect()}
    return [[moved.get((p, e), old) for e, old in enumerate(book)] for p, book in enumerate(books)]


def _coded(blocks: DataFrame, books: list[list[list[int]]], row: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [plant(np.array(b, np.int64), 1) for b in books if b]
        for batch in batches:
            for rows, trees in zip(batch["rows"], batch["trees"], strict=True):
                codes, error = np.empty((len(rows), len(books)), np.int64), np.zeros(len(rows), np.int64)
                for p, stored in enumerate(trees):
                    tree = _load(stored.as_py())
                    found = assign(tree, known[p]).codes
                    codes[tree.order, p] = found
                    error[tree.order] += ((tree.points - np.array(books[p])[found]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.values, pa.array(list(codes), pa.list_(pa.int64())), pa.array(error)], ["row", "code", "error"])

    return blocks.mapInArrow(run, f"row {row}, code array<long>, error long")
