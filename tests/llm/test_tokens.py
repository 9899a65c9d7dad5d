"""Token counts, byte-level BPE and packing against the tokenizers' own libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hourlake.llm import bpe, packing, token_counts

TEXTS = [
    None, "", " ", "  ", "a", "The cat  sat on the mat. ", "tabs\tand\n\nlines\r\n  end  ", "▁odd ▁ space", "</s> <|endoftext|> [INST]", "héllo wörld 漢字 🙂 don't we'll",
    "x" * 5000, "word " * 3000, "The cat  sat on the mat. ",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, "clash") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_are_those_of_the_library(spark, docs):
    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    assert dict(token_counts.token_counts(docs, path).collect()) == {i: len(model.encode(x or "")) for i, x in enumerate(TEXTS)}
    assert token_counts.token_counts(docs.limit(0), path).collect() == []


def test_bpe_round_trip(spark, docs):
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in rows} == {i: library.encode_ordinary(x or "") for i, x in enumerate(TEXTS)}
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in rows} == {i: x or "" for i, x in enumerate(TEXTS)}
    assert bpe.encode(docs.limit(0), path).collect() == []


def test_every_character_splits_as_in_the_library():
    newer = bpe.newer_characters()
    split = bpe.splitter(bpe.SPLIT, newer)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={bytes([i]): i for i in range(256)} | {b"a" + bytes([i]): 256 + i for i in range(256)}, special_tokens={})
    alone = tiktoken.Encoding("own", pat_str="(?s:.+)", mergeable_ranks=library._mergeable_ranks, special_tokens={})
    every = [chr(i) for i in (*range(0xD800), *range(0xE000, 0x110000))]
    for at in range(0, len(every), 4096):  # a token joins "a" and what follows, unless a split parts them
        text = "".join(f"{c}a{c} 1{c}" for c in every[at : at + 4096])
        assert "".join(split(text)) == text
        assert [i for t in split(text) for i in alone.encode_ordinary(t)] == library.encode_ordinary(text)


def test_packing_places_every_token_once(spark, docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, length=64, end_id=1).collect()
    found: dict = {}
    places = []
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] > 0 and r["start"] == len(found.setdefault(r["doc_id"], []))
        found[r["doc_id"]] += ids
        places += [64 * r["sequence_id"] + r["offset"] + i for i in range(len(ids))]
    assert found == {i: [*library.encode(x or "", add_special_tokens=False).ids, 1] for i, x in enumerate(TEXTS)}
    assert sorted(places) == list(range(len(places)))
    assert packing.pack(docs.limit(0), path).collect() == []
