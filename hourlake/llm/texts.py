"""Shared pieces of the text operators: bounded slices of Arrow batches, words, and packed number columns.

A word is a run of bytes other than the six ASCII white space characters. Word
boundaries and hashes are computed for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: The white space between words, for SQL patterns.
SPACES = r"[\x20\x09-\x0D]+"
#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

U64 = np.uint64
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def ship(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file (a few MB at most, whatever the corpus) sent to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of at most ``most`` bytes of ``column`` or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end


def strings(column: pa.Array) -> list[str]:
    """The texts of a column; a null counts as empty."""
    return [x or "" for x in column.to_pylist()]


class Words(NamedTuple):
    """The words of a slice in text order. ``row`` is each word's text, ``first`` the index of each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray

    def place(self) -> np.ndarray:
        """Each word's index within its text."""
        return np.arange(len(self.row)) - self.first[self.row]


def words(texts: pa.Array) -> Words:
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])  # its own buffers, from offset 0
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    n = int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2], np.uint8, n) if n else np.empty(0, np.uint8)
    space = _IS_SPACE[data]
    opens = np.ones(n, bool)
    opens[1:] = space[:-1]
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes = np.ones(n, bool)
    closes[:-1] = space[1:]
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(opens & ~space)
    end = np.flatnonzero(closes & ~space) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(data, offsets, start, end, row, np.searchsorted(row, np.arange(len(texts))))


#: Odd multipliers of two independent polynomial hashes, and of the rolling hash over words.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_STEP = U64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


#: Longer runs can be made to collide in a polynomial modulo a power of two, so they get a stronger hash.
_LONG = 256


def run_hashes(data: np.ndarray, size: np.ndarray, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each of the byte runs, none empty, that follow each other in ``data``."""
    if not len(size):
        return np.empty(0, U64)
    begin = np.cumsum(size) - size
    letters = mix(np.arange(1, 257, dtype=U64) * U64(_BASES[1 - which]))[data]
    powers = np.cumprod(np.full(size.max(), U64(_BASES[which])))
    letters *= powers[np.arange(len(letters)) - np.repeat(begin, size)]
    hashes = mix(np.add.reduceat(letters, begin))
    for i in np.flatnonzero(size > _LONG).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[begin[i] : begin[i] + size[i]].tobytes(), which)
    return hashes


def word_hashes(w: Words, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    return run_hashes(w.data[~_IS_SPACE[w.data]], w.end - w.start, which)


def window_hashes(w: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and whether each lies within one text; entry i starts at word i."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, U64), np.empty(0, bool)
    rolled = np.zeros(n, U64)
    for j in range(size):
        rolled = rolled * _STEP + hashes[j : j + n]
    return mix(rolled), w.row[:n] == w.row[size - 1 :]


def squeeze(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes; ascending arrays get small as differences are stored."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    kind = next(k for k in (np.int8, np.int16, np.int32, np.int64) if not len(steps) or np.iinfo(k).min <= steps.min() and steps.max() <= np.iinfo(k).max)
    return np.dtype(kind).char.encode() + zstandard.compress(steps.astype(kind).tobytes(), 1)


def expand(packed: bytes) -> np.ndarray:
    """The array that :func:`squeeze` packed, as 64-bit integers."""
    return np.cumsum(np.frombuffer(zstandard.decompress(packed[1:]), packed[:1].decode()), dtype=np.int64)
