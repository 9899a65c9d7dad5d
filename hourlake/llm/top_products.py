"""Exact search for the largest inner products, with vectors in buckets of like length.

Vectors are sorted by length and cut into buckets. A first look at the longest vectors gives
every query a score that its results must reach. In a bucket, that score turns into a local
threshold on the cosine between query and vector, and the threshold picks the pruning:

- above 1, no vector of the bucket can reach the score and the bucket is skipped;
- if high, vectors whose strongest coordinate of the query lies outside the range that the
  cosine allows are left out (coordinate pruning);
- otherwise, the bucket is read only as far as its vectors are long enough (length pruning).

What remains is verified by its full product. Queries travel in blocks, so each bucket meets
each block once and every vector takes part; buckets and blocks have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 2048
BLOCK_ROWS = 512
#: The longest vectors, looked at first; they are sent to every executor.
LONGEST_ROWS = 1024
#: From this local cosine threshold on, single coordinates exclude enough vectors to be worth a look.
HIGH_COSINE = 0.6


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the columns of its k highest scores of at least ``least``, ties to smaller ids."""
    if scores.shape[1] > k:
        least = np.maximum(least, -np.partition(-scores, k - 1, axis=1)[:, k - 1])
    row, col = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
    order = np.lexsort((ids[col], -scores[row, col], row))
    row, col = row[order], col[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], col[rank < k], scores[row[rank < k], col[rank < k]]


def candidates(query: np.ndarray, least: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray | None:
    """The rows of a bucket, longest first, whose product with ``query`` may reach ``least``; None for all."""
    length = np.linalg.norm(query)
    if least <= 0:
        return None
    if length * lengths[0] < least:
        return np.empty(0, np.int64)
    long_enough = np.arange(np.searchsorted(-lengths, -least / length, "right"))
    cosine = least / (length * lengths[0])
    if cosine < HIGH_COSINE:
        return long_enough
    # The angle between the two is at most the threshold's, and so is the difference of their angles to an axis.
    focus = int(np.argmax(np.abs(query)))
    angle, room = np.arccos(np.clip(query[focus] / length, -1, 1)), np.arccos(min(1.0, cosine)) + 1e-6
    own = vectors[long_enough, focus] / lengths[long_enough]
    return long_enough[(own >= np.cos(min(np.pi, angle + room)) - 1e-9) & (own <= np.cos(max(0.0, angle - room)) + 1e-9)]


_PACKED = "block int, salt int, ids binary, vectors binary, numbers binary"


def _packed(block: int, salt: int, ids: np.ndarray, matrix: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([block], pa.int32()), pa.array([salt], pa.int32()), *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (ids, matrix, numbers))]
    return pa.RecordBatch.from_arrays(columns, ["block", "salt", "ids", "vectors", "numbers"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: for each query row, the ``k`` other rows of highest inner product.

    Equal scores go to the smaller id. Rows with a null id, a null vector or a component that is null or not
    finite take no part; missing components of a shorter vector count as zero. Ids are integers, each on one row.
    """
    spark = vectors.sparkSession
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.where(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), values.alias("vector"), length.alias("length"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    n_queries, width = rows.agg(F.count_if("is_query"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    blocks = max(1, -(-n_queries // BLOCK_ROWS))
    salts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)  # so that few blocks still use the whole cluster

    top = rows.orderBy(F.desc("length"), "id").limit(LONGEST_ROWS).select("id", "vector").toPandas()
    first_rows = np.zeros((len(top), width))
    for i, x in enumerate(top["vector"]):
        first_rows[i, : len(x)] = x
    longest = spark.sparkContext.broadcast((top["id"].to_numpy(np.int64), first_rows))

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_ids, first = longest.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                ids, matrix = some["id"].to_numpy(), _matrix(some["vector"], width)
                scores = matrix @ first.T
                scores[ids[:, None] == first_ids] = -np.inf
                least = -np.partition(-scores, k - 1, axis=1)[:, k - 1] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
                yield _packed(some["block"][0].as_py(), 0, ids, matrix, least)

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), BUCKET_ROWS):
                some = batch.slice(at, BUCKET_ROWS)
                yield _packed(0, salt % salts, some["id"].to_numpy(), _matrix(some["vector"], width), some["length"].to_numpy())
                salt += 1

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns, strict=True):
                query_ids, queries, least, ids, matrix, lengths = (np.frombuffer(x.as_py(), t) for x, t in zip(pair, "qddqdd", strict=True))
                queries, matrix = queries.reshape(-1, width), matrix.reshape(-1, width)
                scores = np.full((len(query_ids), len(ids)), -np.inf)
                whole = []
                for i, query in enumerate(queries):
                    few = candidates(query, least[i] * (1 - 1e-9), matrix, lengths)  # lengths are rounded
                    if few is None or 4 * len(few) > len(ids):
                        whole.append(i)  # faster as part of one product of matrices
                    else:
                        scores[i, few] = matrix[few] @ query
                scores[whole] = queries[whole] @ matrix.T
                scores[query_ids[:, None] == ids] = -np.inf
                q, v, s = _best(scores, ids, k, least)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[v]), pa.array(s)], ["query_id", "id", "score"])

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    asked = rows.where("is_query").select("id", "vector", block.alias("block")).repartitionById(blocks, "block").mapInArrow(pack_queries, _PACKED)
    by_length = (F.desc("length"), F.asc("id"))
    sorted_rows = rows.select("id", "vector", "length").repartitionByRange(*by_length).sortWithinPartitions(*by_length)
    buckets = sorted_rows.mapInArrow(pack_buckets, _PACKED)
    asked = asked.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    buckets = buckets.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = asked.alias("a").join(buckets.alias("b"), ["block", "salt"])
    pairs = met.select(*(F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("ids", "vectors", "numbers")))
    found = pairs.mapInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
