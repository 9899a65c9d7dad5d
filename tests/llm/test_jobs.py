"""The jobs' digests against plain Python over tables with nulls and repeated rows, and each stage of the pipeline on such documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from hourlake.llm import bpe, jobs, secrets
from hourlake.sources.tables import read_table

from test_duplicates import plain_fingerprint

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd_dir) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in jobs.documents(spark, odd_dir).collect()}


def without_repeats(texts: dict[int, str]) -> dict[int, tuple[int, list[str]]]:
    """The number of words of each text, and those that no earlier text has in a window of 13."""
    first, found = {}, {}
    for i, text in sorted(texts.items()):
        words, gone = WORD.findall(text), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        found[i] = len(words), [w for k, w in enumerate(words) if k not in gone]
    return found


def groups(texts: dict[int, str]) -> dict[int, tuple[str, int]]:
    """Each text's fingerprint and the smallest id that it reaches over steps of two bits."""
    ids = np.array(sorted(texts))
    prints = np.array([plain_fingerprint(texts[i]) for i in ids], np.uint64)
    near = [np.flatnonzero(np.bitwise_count(prints ^ p) <= 2) for p in prints]
    least = np.arange(len(ids))
    while True:
        reached = np.array([least[n].min() for n in near])
        if (reached == least).all():
            return {int(i): (f"{p:016x}", int(ids[at])) for i, p, at in zip(ids, prints, least, strict=True)}
        least = reached


def test_token_counts(spark, odd_dir, texts):
    model = SentencePieceProcessor(model_file=jobs.tokenizer_file("piece_bpe_32k.model"))
    counts = {i: len(model.encode(x)) for i, x in texts.items()}
    expected = {(i, len(x.encode()), counts[i], counts[i] > 4096) for i, x in texts.items()}
    assert {tuple(r) for r in jobs.document_token_counts(spark, odd_dir).collect()} == expected


def test_bpe_digests(spark, odd_dir, texts):
    with open(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as f:
        library = tiktoken.Encoding("plain", pat_str=bpe.SPLIT, mergeable_ranks=bpe.read_ranks(f.read()), special_tokens={})
    ids = {i: np.array(library.encode_ordinary(x), "<u4") for i, x in texts.items()}
    expected = {(i, len(x), sha(x.tobytes()), sha(texts[i])) for i, x in ids.items()}
    assert {tuple(r) for r in jobs.bpe_round_trip(spark, odd_dir).collect()} == expected


def check_pieces(rows: list, texts: dict[int, str], checksum: str) -> None:
    """That the pieces hold every token of every text once, and fill their sequences without gaps."""
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert documents.keys() == texts.keys()
    for i, pieces in documents.items():
        ids, at = [*library.encode(texts[i], add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            own = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r[checksum] == (own if checksum == "ids" else zlib.crc32(own))
            at += r["length"]
        assert at == len(ids)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end and length > 0
            end += length
        assert end <= 2048


def test_packed_pieces(spark, odd_dir, texts):
    check_pieces(jobs.packed_sequences(spark, odd_dir).collect(), texts, "ids_crc32")


def test_repeated_passages(spark, odd_dir, texts):
    expected = {(i, n, n - len(kept), sha(" ".join(kept))) for i, (n, kept) in without_repeats(texts).items()}
    assert {tuple(r) for r in jobs.repeated_passages(spark, odd_dir).collect()} == expected


def test_simhash_groups(spark, odd_dir, texts):
    rows = jobs.simhash_groups(spark, odd_dir).select("doc_id", "fingerprint", "component_id").collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == groups(texts)


def test_secret_spans(spark, odd_dir, texts):
    assigned = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = set()
    for i, text in texts.items():
        found = [
            [m.span() for m in assigned.finditer(text) if len(m[2]) >= 6],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        spans = sorted((a, kind, b) for kind, own in enumerate(found) for a, b in own)
        names = ("assign", "access", "hex")
        expected.add((i, *map(len, found), sha(",".join(f"{names[kind]}:{a}:{b}" for a, kind, b in spans))))
    rows = jobs.secret_spans(spark, odd_dir).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert {tuple(r) for r in rows} == expected


def test_nearest_vectors(spark, odd_dir):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, odd_dir, "embeddings").collect()]
    rows = sorted((i, np.floor(256 * np.array(v, float))) for i, v in rows if v and None not in v and np.isfinite(v).all())
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    expected = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:5]
        expected |= {(int(ids[at]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, odd_dir).select("query_id", "rank", "vec_id", "score").collect()} == expected


def test_chat_digests(spark, odd_dir):
    turns = read_table(spark, odd_dir, "conversations")
    said = defaultdict(list)
    for r in turns.collect():
        said[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    expected = set()
    for i, rows in said.items():
        learned = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        expected.add((i, len(rows), sha("".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))), len(learned), sha(learned)))
    rows = jobs.chat_digests(turns).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect()
    assert {tuple(r) for r in rows} == expected


def test_pipeline_stages(spark, odd_dir, texts):
    docs = jobs.documents(spark, odd_dir)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good(spark, docs, odd_dir).collect()}
    assert kept == {r["doc_id"] for r in jobs.quality_scores(spark, odd_dir).collect() if r["predicted"]} and 0 < len(kept) < len(texts)

    single = corpus_pipeline.keep_one_of_each(spark, docs, odd_dir)
    assert sorted(r["doc_id"] for r in single.collect()) == sorted({least for _, least in groups(texts).values()})

    cut = corpus_pipeline.cut_repeats(spark, docs, odd_dir)
    assert {r["doc_id"]: WORD.findall(r["text"] or "") for r in cut.collect()} == {i: words for i, (_, words) in without_repeats(texts).items()}

    hidden = corpus_pipeline.hide_secrets(spark, docs, odd_dir)
    found = {r["doc_id"] for r in secrets.scan(docs).where(F.size("secrets") > 0).collect()}
    after = {r["doc_id"]: r["text"] or "" for r in hidden.collect()}
    assert found and {i for i in texts if after[i] != texts[i]} == found
    assert all("[secret]" in after[i] for i in found)
    assert single.columns == cut.columns == hidden.columns == docs.columns

    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), odd_dir).collect() == [], name


def test_pipeline_packs_what_its_stages_keep(spark, odd_dir):
    docs = jobs.documents(spark, odd_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd_dir).collect(), docs.schema)
    check_pieces(corpus_pipeline.run(spark, odd_dir).collect(), {r["doc_id"]: r["text"] or "" for r in docs.collect()}, "ids")
