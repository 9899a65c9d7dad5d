"""Vector codes against plain k-means over whole numbers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourlake.llm import jobs, vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks of vectors in the order of their ids, all distances computed."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        distance = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[codes[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    return *nearest(), books


def test_trees_find_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(3)
    for n, k, spread in [(1, 1, 9), (5, 16, 3), (40, 7, 2), (900, 16, 4), (900, 16, 1000), (2048, 13, 100)]:
        points, book = rng.integers(-spread, spread, (n, 3)), rng.integers(-spread, spread, (k, 3))
        points[: n // 2] //= 8  # a dense half, whose nodes are assigned as a whole
        tree = vector_codes.plant(points, 4)
        found = vector_codes.assign(tree, vector_codes.plant(book, 1))
        expected = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        assert (found.codes == expected[tree.order]).all()
        assert (found.counts == np.bincount(expected, minlength=k)).all()
        assert all((found.totals[e] == points[expected == e].sum(axis=0)).all() for e in range(k))


def test_codes_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-50, 50, (3000, 8)) + 300 * rng.integers(0, 4, (3000, 1))
    vectors[500:900] = vectors[0]  # repeated vectors, two of them among the first entries
    vectors[3] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(-5, None, "x"), (-4, [1, None] * 4, None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, error string").repartition(5)
    coded, books = vector_codes.compress(df, parts=2, entries=6, rounds=4, keep=["error"])
    codes, errors, expected = plain_codes(vectors, 2, 6, 4)
    assert books == expected.tolist()
    assert sorted(map(tuple, coded.collect())) == [(i, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist(), strict=True))]


def test_small_and_uneven_tables(spark):
    df = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [5, 9])], "vec_id long, vector array<long>")
    coded, books = vector_codes.compress(df, parts=2, entries=2)
    # The second part's first entry moves to 5 at first, loses both 4s to the other one and ends at 9.
    assert books == [[[3], [3]], [[9], [4]]]
    assert sorted(coded.collect(), key=str) == [(1, [0, 1], 0), (1, [0, 1], 0), (None, [0, 0], 4)]
    coded, books = vector_codes.compress(df.limit(0), parts=2)
    assert (coded.collect(), books) == ([], [[], []])
    with pytest.raises(Exception, match="one length"):
        vector_codes.compress(df.union(spark.createDataFrame([(2, [1])], df.schema)), parts=2)


def test_stored_vectors_get_the_codes_of_plain_k_means(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("embedding is not null").orderBy("vec_id", "embedding").collect()
    rows = [r for r in rows if all(x is not None and np.isfinite(x) for x in r["embedding"])]
    vectors = np.floor(4096 * np.array([r["embedding"] for r in rows], np.float64)).astype(np.int64)
    codes, errors, books = plain_codes(vectors, 8, 16, 6)
    by_label: dict = {}
    for r, e in zip(rows, errors.tolist(), strict=True):
        by_label[r["label"]] = by_label.get(r["label"], 0) + e
    expected = [(r["vec_id"], "".join(f"{x:02x}" for x in c), e, by_label[r["label"]]) for r, c, e in zip(rows, codes.tolist(), errors.tolist(), strict=True)]
    found = jobs.compressed_vectors(spark, odd_dir)
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(expected)
    text = ",".join(map(str, books.ravel()))
    assert [r[0] for r in found.select("codebooks_sha256").distinct().collect()] == [spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]]
