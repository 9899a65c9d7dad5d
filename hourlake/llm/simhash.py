"""Near-duplicate groups by SimHash, found with multi-index hashing.

A document's 64-bit fingerprint holds, per bit, whether more than half of its
word shingles' hashes have that bit set. Two documents are linked when their
fingerprints differ in few bits.

Links are found through one table for each segment of the fingerprints. Two
fingerprints at most d bits apart differ by at most ``d // segments`` bits in one of the
segments, so every fingerprint looks up all values of that small Hamming ball around its own
segment, and the complete distance of each match is verified. Documents with equal
fingerprints enter once.

Where very many fingerprints share a segment's value, as versions of one text do, comparing all of them would take
the square of their number. Such crowded values are left out of the tables. The fingerprints that hold or look up
one enumerate balls around their whole code instead and meet at equal codes, where each is linked to the
smallest: that finds the same groups, and takes the ball's size for each fingerprint however many are alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.texts import slices
from hourlake.operators.components import connected_components
from hourlake.session import scratch_dir

SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, repeats included; 0 without a word."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    size = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    last = min(shingle, len(found)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]
    votes = np.zeros(BITS, np.int64)
    packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, len(packed), 1 << 16):
        votes += np.unpackbits(packed[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, fingerprint``: each document's SimHash as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = np.array([fingerprint(x.as_py(), shingle) for x in part["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(values)], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def ball(radius: int, width: int = BITS) -> list[int]:
    """Masks that flip at most ``radius`` of the ``width`` lowest bits, as signed 64-bit integers."""
    masks = (sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r))
    return sorted(m - (1 << BITS) if m >> (BITS - 1) else m for m in masks)


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(codes: DataFrame, max_distance: int = 2, segments: int = 2, crowded: int = 200) -> DataFrame:
    """``src, dst``: links that join all fingerprints at most ``max_distance`` bits apart, directly or over others.

    ``codes`` holds distinct values in ``fingerprint``. The number of segments and of fingerprints from which a segment's value
    counts as ``crowded`` change the work, never the groups. The distance must be even, so that both ends of a
    link can enumerate the same radius.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be an even number of bits")
    spark, width = codes.sparkSession, -(-BITS // segments)
    root = scratch_dir(spark, "segments")
    cut = [F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned("fingerprint", s * width).bitwiseAND((1 << width) - 1 if width < BITS else -1).alias("value")) for s in range(segments)]
    tables = codes.select("fingerprint", F.inline(F.array(*cut)))
    tables.groupBy("segment", "value").count().where(F.col("count") > crowded).select("segment", "value").write.parquet(f"{root}/crowded")
    full = spark.read.parquet(f"{root}/crowded").withColumn("full", F.lit(True))

    masks = F.array(*map(F.lit, ball(max_distance // segments, width)))
    wanted = tables.select("fingerprint", "segment", F.explode(masks).alias("flip"), "value").withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    asked = wanted.join(full, ["segment", "value"], "left")
    held = tables.join(full, ["segment", "value"], "left_anti").withColumnRenamed("fingerprint", "dst")
    # Spark takes an exploded table for as small as its source, so without the hint it would gather this one on the driver to broadcast it.
    met = asked.where("full is null").withColumnRenamed("fingerprint", "src").join(held.hint("merge"), ["segment", "value"])
    near = met.where((F.col("src") < F.col("dst")) & (_distance("src", "dst") <= max_distance)).select("src", "dst")
    return near.union(_whole_code_links(asked.where("full").select("fingerprint").distinct(), max_distance))


def _whole_code_links(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links over equal codes. As fingerprints are distinct, no code is met by more of them than a ball has members."""
    at = codes.select(F.col("fingerprint").alias("src"), F.explode(F.array(*map(F.lit, ball(max_distance // 2)))).alias("flip"))
    met = at.select("src", F.col("src").bitwiseXOR(F.col("flip")).alias("code"))
    first = met.withColumn("dst", F.min("src").over(Window.partitionBy("code")))
    return first.where((F.col("src") != F.col("dst")) & (_distance("src", "dst") <= max_distance)).select("src", "dst")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, fingerprint, component_id``: every document with the smallest id of its near-duplicate group.

    A null or wordless text has fingerprint 0 and is linked like any other. Repeated
    rows are kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "fingerprints") + "/documents"
    fingerprints(docs, shingle, id_col, text_col).write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(links(first.select("fingerprint"), max_distance))
    # These tables grow with the documents; merge joins keep them off the driver.
    linked = groups.join(first.hint("merge"), groups["node"] == first["fingerprint"])
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = linked.join(smallest.hint("merge"), "component").select("fingerprint", "group_id")
    owner = first.join(named.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(owner.hint("merge"), "fingerprint").select(id_col, "fingerprint", "component_id")
