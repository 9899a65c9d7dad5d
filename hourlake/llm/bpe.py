"""Byte-level BPE encoding by a global shuffle of distinct words, and decoding.

The split pattern cuts every text into pre-tokens. A block of documents keeps their
order as numbers into its own list of distinct pre-tokens. The lists are
shuffled by word, so that each part of the cluster sees all uses of a word and encodes it
once; the ids then go back to the blocks that asked for them, which put their texts
together again by position. A word that every text holds is sent once for each block, not for
each use, so frequent words make no part larger than others.

Decoding looks every id up in the table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.texts import U64, expand, run_hashes, ship, slices, squeeze, strings

#: How the vocabularies were trained to split text: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in a block.
BLOCK_BYTES = 12 << 20


@lru_cache(maxsize=2)
def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> tiktoken.Encoding:
    """An encoder that takes each string as one pre-token."""
    return tiktoken.Encoding("pre-token", pat_str=r"(?s:.+)", mergeable_ranks=read_ranks(data), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(data: bytes) -> pa.Array:
    """Token bytes at the index of their id."""
    by_id = {rank: token for token, rank in read_ranks(data).items()}
    return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())


@lru_cache(maxsize=1)
def newer_characters() -> dict[str, str]:
    """The letters and numbers that this process's patterns know but the vocabularies' own library doesn't, by class.

    That library follows an older Unicode version. It drops what its pattern doesn't match, so it tells its classes itself.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}

    def own(kind: str) -> set[str]:
        return set(bytes(tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)).decode())

    return {kind: "".join(sorted(set(regex.findall(kind, every)) - own(kind))) for kind in (r"\p{L}", r"\p{N}")}


def splitter(split: str, newer: dict[str, str]) -> Callable[[str], list[str]]:
    """A function that cuts a text into pre-tokens as the vocabularies' library does."""
    exact = split
    for kind, characters in newer.items():
        exact = exact.replace(kind, f"[{kind}--[{characters}]]" if characters else kind)
    usual, careful, odd = regex.compile(split).findall, regex.compile(exact, regex.V1).findall, frozenset("".join(newer.values()))
    return lambda text: usual(text) if text.isascii() or odd.isdisjoint(text) else careful(text)


def _pack_codes(codes: np.ndarray) -> bytes:
    """Numbers as compressed byte planes; the high planes of small numbers are all zero."""
    return zstandard.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpack_codes(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, so that only one's data is unpacked at a time."""
    for batch in batches:
        for i in range(len(batch)):
            yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns, strict=True)}


_ROW = "part int, block long, slots binary, sizes binary, data binary, ids array<long>"
_NAMES = ["part", "block", "slots", "sizes", "data", "ids"]


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], _NAMES)


def _ragged(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of all elements of runs that start at ``begin``, one run after the other."""
    ends = np.cumsum(size)
    return np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)


def encode(docs: DataFrame, ranks_path: str, split: str = SPLIT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids``: the token ids of each whole text as little-endian 32-bit integers.

    Special tokens' strings are ordinary text. ``id_col`` must be an integer column. A null text is empty and has no ids. Repeated rows are kept.
    """
    spark = docs.sparkSession
    ranks, newer = ship(spark, ranks_path), newer_characters()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def block_rows(block: int, ids: list, sizes: list[int], found: list[pa.Array]) -> pa.RecordBatch:
        """The order of a block's pre-tokens, and its distinct ones by part of the hash space."""
        coded = pa.concat_arrays(found).dictionary_encode()
        uses = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
        order = np.argsort(-uses, kind="stable")
        code = np.empty(len(order), np.uint32)
        code[order] = np.arange(len(order), dtype=np.uint32)
        rows = [(block % parts, block, None, squeeze(np.cumsum(sizes)), _pack_codes(code[coded.indices.to_numpy()]), ids)]
        distinct = pa.concat_arrays([coded.dictionary.take(pa.array(order))])
        offsets = np.frombuffer(distinct.buffers()[1], np.int64, len(distinct) + 1)
        data = np.frombuffer(distinct.buffers()[2] or b"", np.uint8, offsets[-1])
        part = ((run_hashes(data, np.diff(offsets)) >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)
        own = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[own], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(bounds)):
            slots = own[bounds[p] : bounds[p + 1]]
            size = np.diff(offsets)[slots]
            rows.append((int(p), block, squeeze(slots), squeeze(np.cumsum(size)), zstandard.compress(data[_ragged(offsets[slots], size)].tobytes(), 3), None))
        return _rows(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = splitter(split, newer)
        block, held = TaskContext.get().partitionId(), 0
        ids, sizes, found = [], [], []
        for rows in slices(batches, "text"):
            texts = [find(x) for x in strings(rows["text"])]
            ids += rows["id"].to_pylist()
            sizes += map(len, texts)
            found.append(pa.array([t for x in texts for t in x], pa.large_string()))
            held += rows["text"].nbytes
            if held >= BLOCK_BYTES:
                yield block_rows(block, ids, sizes, found)
                block, held, ids, sizes, found = block + (1 << 32), 0, [], [], []
        if ids:
            yield block_rows(block, ids, sizes, found)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one, known = _encoder(ranks.value).encode_ordinary, {}
        for row in _each(batches):
            if row["slots"] is None:
                yield _rows([tuple(row.values())])
                continue
            data, each, at = zstandard.decompress(row["data"]), [], 0
            for end in expand(row["sizes"]).tolist():
                word, at = data[at:end], end
                if (got := known.get(word)) is None:
                    got = known[word] = encode_one(word.decode())
                each.append(got)
            flat = np.fromiter((i for x in each for i in x), np.int64)
            yield _rows([(row["block"] % parts, row["block"], row["slots"], squeeze(np.cumsum([len(x) for x in each])), _pack_codes(flat), None)])

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sizes, tokens = [], [], []
        for row in _each(batches):  # the rows of a block follow each other, its texts last
            if row["slots"] is not None:
                slots.append(expand(row["slots"]))
                sizes.append(np.diff(expand(row["sizes"]), prepend=0))
                tokens.append(_unpack_codes(row["data"]))
                continue
            codes, starts = _unpack_codes(row["data"]), np.concatenate([[0], expand(row["sizes"])])
            order, size = (np.concatenate([np.empty(0, np.int64), *x]) for x in (slots, sizes))
            begin, length = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
            begin[order], length[order] = np.cumsum(size) - size, size
            flat = np.concatenate([np.empty(0, "<u4"), *tokens])
            slots, sizes, tokens = [], [], []
            for at in range(0, len(row["ids"]), 500):
                own = starts[at : at + 501]
                some = codes[own[0] : own[-1]]
                values = flat[_ragged(begin[some], length[some])]
                ends = np.concatenate([[0], np.cumsum(length[some])])[own - own[0]]
                packed = pa.Array.from_buffers(pa.large_binary(), len(own) - 1, [None, pa.py_buffer(4 * ends), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"][at : at + 500], pa.int64()), packed.cast(pa.binary())], ["id", "ids"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = source.mapInArrow(cut, _ROW).repartitionById(parts, "part")
    answered = asked.mapInArrow(encode_words, _ROW).repartitionById(parts, "part")
    together = answered.sortWithinPartitions("block", F.col("slots").isNull())
    return together.mapInArrow(reassemble, "id long, ids binary").withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the bytes of its packed token ids in ``decoded``; null ids stay null."""
    ranks = ship(encoded.sparkSession, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks.value)
        begin = np.frombuffer(table.buffers()[1], np.int64, len(table) + 1)
        data = np.frombuffer(table.buffers()[2], np.uint8)
        for rows in slices(batches, ids_col):
            out = []
            for packed in rows[ids_col]:
                ids = np.frombuffer(packed.as_py() or b"", "<u4")
                out.append(data[_ragged(begin[ids], begin[ids + 1] - begin[ids])].tobytes() if packed.is_valid else None)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(out, pa.binary())], [*rows.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, decoded binary")
