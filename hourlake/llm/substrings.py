"""Removal of passages that an earlier document already holds, found with fixed-block anchors.

A passage counts as repeated when a window of ``window`` words also occurs in a
document with a smaller id. The work has two steps:

1. *Anchors.* Every document is cut into non-overlapping reference blocks of
   ``(window + 1) // 2`` words, and every rolling window of that length is a
   probe. Whatever the alignment, a repeated window covers one whole block of
   the earlier copy, so a probe must meet it. An index entry or a probe is a
   32-bit key and its place; false meetings only cost work.
2. *Extension.* Around each meeting, in both documents, all full windows are
   compared by 64-bit keys within hash parts of their own. Neighbouring hits
   join up to the maximal exact repeat.

Entries travel packed: one row holds what a slice of documents sends to one part
of the hash space, so a probe takes about five bytes. There are as many parts as
``spark.sql.shuffle.partitions``; a part must fit a task's memory (16 bytes for
each of its windows). The texts are shuffled once and read by both steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.texts import U64, Words, expand, mix, slices, squeeze, window_hashes, word_hashes, words

_PACKET = "part int, keys binary, ids binary, counts binary, places binary"


def _packets(parts: int, part: np.ndarray, keys: np.ndarray | None, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row for each part that entries go to, with its entries in the given order; those of a document follow each other."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    rows: list[list] = [[], [], [], [], []]
    for p in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[p] : bounds[p + 1]]
        heads = np.flatnonzero(np.diff(ids[own], prepend=ids[own[0]] - 1))
        counts = np.diff(heads, append=len(own))
        for out, x in zip(rows, (int(p), b"" if keys is None else keys[own].tobytes(), squeeze(ids[own][heads]), squeeze(counts), squeeze(places[own])), strict=True):
            out.append(x)
    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds, strict=True)], ["part", "keys", "ids", "counts", "places"])


def _entries(batches: Iterator[pa.RecordBatch], kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, document ids and places of all packets of one part."""
    keys, ids, places = [np.empty(0, kind)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for batch in batches:
        for k, i, c, p in zip(*(batch[name] for name in ("keys", "ids", "counts", "places")), strict=True):
            keys.append(np.frombuffer(k.as_py(), kind))
            ids.append(np.repeat(expand(i.as_py()), expand(c.as_py())))
            places.append(expand(p.as_py()).astype(np.int32))
    return np.concatenate(keys), np.concatenate(ids), np.concatenate(places)


def _answers(parts: int, ids: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Hits on their way back, in one row for each part of the documents."""
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order]
    part = ((mix(ids.astype(U64)) >> U64(32)) * U64(parts) >> U64(32)).astype(np.int32)
    return _packets(parts, part, None, ids, places)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row with all hits of each document of a part."""
    _, ids, places = _entries(batches, np.uint8)
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order].astype("<i4")
    heads = np.flatnonzero(np.concatenate([np.ones(min(1, len(ids)), bool), ids[1:] != ids[:-1]]))
    for at in range(0, len(heads), 10_000):
        own = np.append(heads[at : at + 10_000], heads[at + 10_000] if at + 10_000 < len(heads) else len(ids))
        offsets = pa.py_buffer((4 * (own - own[0])).astype(np.int32))
        packed = pa.Array.from_buffers(pa.binary(), len(own) - 1, [None, offsets, pa.py_buffer(places[own[0] : own[-1]])])
        yield pa.RecordBatch.from_arrays([pa.array(ids[own[:-1]]), packed], ["id", "places"])


def _least(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, values)
    return least


def _spots(column: pa.Array, w: Words) -> np.ndarray:
    """A flag for each word of the slice that a document's gathered places name."""
    marked = np.zeros(len(w.row), bool)
    last = np.append(w.first[1:], len(w.row))
    for first, end, packed in zip(w.first, last, column, strict=True):
        at = first + np.frombuffer(packed.as_py() or b"", "<i4")
        marked[at[at < end]] = True
    return marked


def _repeated_windows(texts: DataFrame, window: int, parts: int) -> DataFrame:
    """``id, places``: where a document's windows begin that also occur in a document with a smaller id."""
    block = (window + 1) // 2

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            w = words(rows["text"])
            keys, whole = window_hashes(w, word_hashes(w), block)
            at = np.flatnonzero(whole)
            if len(at):
                part = ((keys[at] >> U64(32)) * U64(parts) >> U64(32)).astype(np.int32)
                ids = rows["id"].to_numpy()[w.row[at]]
                yield _packets(parts, part, keys[at].astype(np.uint32), ids, w.place()[at])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, places = _entries(batches, np.uint32)
        index = places % block == 0
        blocks, slot = np.unique(keys[index], return_inverse=True)
        if len(blocks):
            earliest = _least(slot, ids[index], len(blocks))
            found = np.minimum(np.searchsorted(blocks, keys), len(blocks) - 1)
            met = blocks[found] == keys
            latest = -_least(found[met], -ids[met], len(blocks))
            hit = met & ((earliest[found] < ids) | index & (latest[found] > ids))
            yield _answers(parts, ids[hit], places[hit])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            w = words(rows["text"])
            keys, whole = window_hashes(w, word_hashes(w), window)
            met = _spots(rows["places"], w)
            near = met.copy()
            for before in range(1, window - block + 1):  # a window may begin this many words before its block
                near[:-before] |= met[before:]
            at = np.flatnonzero(whole & near[: len(keys)])
            if len(at):
                other, _ = window_hashes(w, word_hashes(w, 1), window)
                part = ((other[at] >> U64(32)) * U64(parts) >> U64(32)).astype(np.int32)
                ids = rows["id"].to_numpy(zero_copy_only=False)[w.row[at]].astype(np.int64)
                yield _packets(parts, part, keys[at], ids, w.place()[at])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, places = _entries(batches, np.uint64)
        kinds, slot = np.unique(keys, return_inverse=True)
        hit = _least(slot, ids, len(kinds))[slot] < ids
        yield _answers(parts, ids[hit], places[hit])

    def gathered(answers: DataFrame) -> DataFrame:
        return answers.repartitionById(parts, "part").mapInArrow(_by_document, "id long, places binary")

    probes = texts.where("id is not null").select("id", "text").mapInArrow(probe, _PACKET)
    met = gathered(probes.repartitionById(parts, "part").mapInArrow(meet, _PACKET))
    near = texts.join(met, "id", "left").withColumn("text", F.when(F.col("places").isNotNull(), F.col("text")))
    full = near.mapInArrow(extend, _PACKET)
    return gathered(full.repartitionById(parts, "part").mapInArrow(later, _PACKET))


def without_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every word removed that lies in a passage of ``window`` words or more of an earlier document.

    ``n_words`` and ``n_removed`` count each text's words and the removed ones; input columns of
    these names are replaced. Windows are judged on the input, not on what is left. A removed
    word takes the white space after it along; a text without repeats stays as it is, a null text
    null. Ids are integers. A row with a null id is neither earlier nor later than any other
    and stays whole; rows that share an id count as one document.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = ("n_words", "n_removed")
    kept = [c for c in docs.columns if c not in (*added, text_col)]
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(*kept).alias("row"))
    found = _repeated_windows(texts, window, parts)
    row = texts.schema["row"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            w = words(rows["text"])
            begins = np.flatnonzero(_spots(rows["places"], w))
            depth = np.zeros(len(w.row) + 1, np.int32)
            depth[begins] += 1
            np.subtract.at(depth, np.minimum(begins + window, len(w.row)), 1)
            gone = np.cumsum(depth)[:-1] > 0
            n_words = np.diff(w.first, append=len(w.row))
            n_removed = np.bincount(w.row[gone], minlength=len(rows))
            after = np.minimum(np.append(w.start[1:], len(w.data)), w.offsets[1:][w.row])
            edge = np.zeros(len(w.data) + 1, np.int32)
            np.add.at(edge, w.start[gone], 1)
            np.subtract.at(edge, after[gone], 1)
            keep = np.cumsum(edge)[:-1] == 0
            size = np.concatenate([[0], np.cumsum(keep)])[w.offsets]
            text = pa.Array.from_buffers(pa.large_string(), len(rows), [None, pa.py_buffer(size), pa.py_buffer(w.data[keep])])
            text = pc.if_else(pc.is_valid(rows["text"]), text.cast(rows["text"].type), pa.scalar(None, rows["text"].type))
            yield pa.RecordBatch.from_arrays([rows["row"], text, pa.array(n_words), pa.array(n_removed)], ["row", "text", *added])

    out = texts.join(found, "id", "left").mapInArrow(cut, f"row {row}, text string, n_words long, n_removed long")
    whole = [F.col("text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return out.select(*whole, *added)
