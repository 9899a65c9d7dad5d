"""Repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from hourlake.llm import simhash, substrings


def passages(seed: int = 3) -> list[tuple]:
    """Made-up texts that share passages of different lengths, with odd rows among them."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = [rng.choices(words, k=k) for k in (12, 13, 14, 30, 80)]
    texts = []
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randrange(20)) if rng.random() < 0.6 else rng.choice(shared) for _ in range(rng.randrange(6))]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p))
    return [(i, x, "a") for i, x in enumerate([*texts, None, "", " \n ", texts[0], texts[0], "same " * 200, "same " * 300])]


def test_repeated_passages_are_cut(spark):
    rows = passages()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(4)
    got = {r["doc_id"]: r for r in substrings.without_repeats(docs, window=13).collect()}
    first: dict = {}
    for i, text, _ in sorted(rows):
        found, gone = (text or "").split(), set()
        for k in range(len(found) - 12):
            if first.setdefault(tuple(found[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(found), len(gone))
        assert (got[i]["text"] or "").split() == [w for k, w in enumerate(found) if k not in gone]
        if not gone:
            assert got[i]["text"] == text
    assert substrings.without_repeats(docs.limit(0)).collect() == []


def test_rows_without_an_id_stay_whole(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, text), (1, text), (None, text), (2, text), (2, text)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in substrings.without_repeats(docs).collect()) == [(0, 0), (0, 0), (1, 0), (2, 20), (2, 20)]


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [f"t{i}" for i in range(300)]
    texts = [None, "", "One two", "one TWO"]
    for _ in range(80):  # made-up near copies with a few words changed
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(300)] = "new"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = [simhash.fingerprint(x) for x in texts]
    assert [got[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    assert [got[i]["component_id"] for i in range(len(texts))] == group
    assert len(set(group)) > 3
    assert simhash.near_duplicates(docs.where(F.lit(False))).collect() == []


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bit by bit, from the shingles' hashes."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    for text in (None, "", " \n", "One", "one TWO", "a b c a b c a b c", "É é\u00a0x Y\tz", " ".join(map(str, range(3000)))):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_segments_and_crowded_values_never_change_the_groups(spark):
    rng = random.Random(7)
    codes = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(400):  # grow clusters of codes a few bits apart, some across all segments
        code = rng.choice(sorted(codes))
        for _ in range(rng.randrange(1, 5)):
            code ^= 1 << rng.randrange(64)
        codes.add(code)
    signed = sorted(c - 2**64 if c >> 63 else c for c in codes)
    df = spark.createDataFrame([(c,) for c in signed], "fingerprint long").repartition(3)

    def groups(pairs) -> dict:
        root = {c: c for c in signed}

        def top(c: int) -> int:
            while root[c] != c:
                c = root[c]
            return c

        for a, b in pairs:
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
        return {c: top(c) for c in signed}

    for distance in (2, 4):
        expected = groups((a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= distance)
        for segments, crowded in ((2, 200), (4, 200), (3, 5), (2, 1)):
            found = simhash.links(df, distance, segments, crowded).collect()
            assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in found)
            assert groups(found) == expected, (distance, segments, crowded)


def test_long_words_that_collide_in_polynomials_are_told_apart(spark):
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    one, other = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    rest = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{one} {rest}"), (2, f"{other} {rest}"), (3, f"{one} {rest}")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in substrings.without_repeats(docs).collect()} == {1: 0, 2: 0, 3: 13}


def test_looked_up_values_are_not_gathered_on_the_driver(spark):
    codes = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    assert "SortMergeJoin [segment" in simhash.links(codes)._jdf.queryExecution().executedPlan().toString()
