"""Packing of a corpus into training sequences by concatenation and cutting.

All documents' tokens form one stream, which is cut every ``length`` tokens. Two passes place
each document in the stream without ordering or gathering anything: the first tokenises
the texts and keeps a running total within each part of the input; then the
parts' totals, one row each, are summed up to give every part's start. A document's place is
its part's start plus its start in the part, so the second pass cuts each document on its own.
A document that crosses a boundary gives one record for each sequence it touches. Only the last
sequence can be short.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.llm.bpe import SPLIT
from hourlake.llm.texts import ship, slices, strings
from hourlake.session import scratch_dir


def _letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or the next one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=2)
def read_tokenizer(data: bytes) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json`` whose ids rise in the order of its merges.

    Added special tokens are found in texts, as the file's own library does by default.
    """
    spec = json.loads(data)
    model, letters = spec["model"], _letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [model["vocab"]["".join(p)] for p in pairs]
    if spec["pre_tokenizer"] is None or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
        raise ValueError("not a plain byte-level BPE tokenizer")
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("tokenizer", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def pack(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    ``id_col``; ``start``, the piece's first token within its document; ``length``; ``ids``, its token ids as
    little-endian 32-bit integers; ``doc_tokens``, the document's tokens with the ``end_id`` that closes
    it; ``sequence_id`` and ``offset``, its place. A null or empty text is a lone ``end_id``.
    """
    spark = docs.sparkSession
    tokenizer = ship(spark, tokenizer_path)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = read_tokenizer(tokenizer.value).encode_to_numpy
        part, total = TaskContext.get().partitionId(), 0
        for rows in slices(batches, "text"):
            ids = [np.append(encode(x, allowed_special="all"), end_id).astype("<u4") for x in strings(rows["text"])]
            ends = total + np.cumsum([len(x) for x in ids], dtype=np.int64)
            starts = np.concatenate([[total], ends[:-1]])
            total = int(ends[-1])
            columns = [rows["id"], pa.array(np.full(len(ids), part, np.int64)), pa.array(starts), pa.array(ends - starts), pa.array([x.tobytes() for x in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "doc_tokens", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    path = scratch_dir(spark, "tokens") + "/documents"
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    stored = f"id {kind}, part long, start long, doc_tokens long, ids binary"
    source.mapInArrow(tokenise, stored).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.schema(stored).parquet(path)

    # One row for each part of the input: small enough to sum in one task and to send to all.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("at", F.col("base") + F.col("start"))

    # A document's cuts: where it begins, and every boundary inside it.
    first = F.expr(f"at div {length}")
    last = F.expr(f"(at + doc_tokens - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("at"), F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    start = begin - F.col("at")
    cut = F.substring(F.col("ids"), (4 * start + 1).cast("int"), (4 * (end - begin)).cast("int"))
    return pieces.select(
        F.col("id").alias(id_col), start.alias("start"), (end - begin).alias("length"), cut.alias("ids"),
        "doc_tokens", "sequence_id", (begin % length).alias("offset"),
    )
