"""Quality rules over lines: a linear-chain conditional random field marks content and boilerplate.

Each line of a text is described by a few yes-or-no features. The field weighs them, and how
often content follows content, and Viterbi decoding finds the likeliest marks of all lines
of a text together. A text is kept if most of its words lie in lines marked as content and it
passes two base rules on length and repetition.

No line is labelled by hand. The field learns from documents of known quality: lines of good
documents count as content, lines of bad ones as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.llm.texts import U64, Words, mix, run_hashes, slices, window_hashes, word_hashes, words

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = np.isin(np.arange(256), range(65, 91))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))

#: What a line is described by, in the order of the field's weights.
FEATURES = ("always", "blank", "short", "long", "symbols", "capitals", "exclaims", "repeats_line", "repeats_words", "ends_sentence")


class Lines(NamedTuple):
    """The lines of a slice. ``first`` is each text's first line, ``row`` each line's text."""

    first: np.ndarray
    row: np.ndarray
    n_words: np.ndarray
    repeated: np.ndarray
    features: np.ndarray


def _seen_before(group: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands earlier in the same group."""
    order = np.lexsort((keys, group))
    same = np.zeros(len(keys), bool)
    same[order[1:]] = (keys[order[1:]] == keys[order[:-1]]) & (group[order[1:]] == group[order[:-1]])
    return same


def lines(w: Words, hashes: np.ndarray) -> Lines:
    n_texts = len(w.offsets) - 1
    breaks = np.flatnonzero(w.data == 10)
    start = np.sort(np.concatenate([w.offsets[:-1], breaks + 1]))
    before = np.searchsorted(breaks, w.offsets[:-1])
    first = before + np.arange(n_texts)
    row = np.repeat(np.arange(n_texts), np.diff(np.append(first, len(start))))
    of_word = np.searchsorted(breaks, w.start) + w.row

    def count(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[np.append(start, len(w.data))])

    n_words = np.bincount(of_word, minlength=len(start))
    size = count(w.data != 10)
    full = np.flatnonzero(size)
    keys = np.zeros(len(start), U64)
    keys[full] = run_hashes(w.data[w.data != 10], size[full])
    repeated = np.zeros(len(start), bool)
    spoken = np.flatnonzero(n_words)
    repeated[spoken] = _seen_before(row[spoken], keys[spoken])

    again = np.bincount(of_word[_seen_before(of_word, hashes)], minlength=len(start))
    last = np.zeros(len(start), bool)
    last[of_word] = _ENDS_SENTENCE[w.data[w.end - 1]]  # the last word of a line decides
    size = np.maximum(size, 1)
    features = np.stack([
        np.ones(len(start), bool), n_words == 0, (n_words > 0) & (n_words < 4), n_words > 12, count(_IS_SYMBOL[w.data]) > 0.03 * size,
        count(_IS_UPPER[w.data]) > 0.4 * size, count(w.data == 33) > 0.03 * size, repeated, 2 * again > n_words, last,
    ], axis=1)
    return Lines(first, row, n_words, repeated, features)


class Field(NamedTuple):
    """Scores of a linear-chain field with marks 0 (boilerplate) and 1 (content)."""

    weights: np.ndarray
    moves: np.ndarray


def mixed(sequences: list[tuple[np.ndarray, int]], seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """The sequences with a mark for each line, and as many again in which the mark changes.

    Labels say whether a text is good as a whole, so a model that only saw whole texts would never leave a mark. Each sequence of content
    therefore comes a second time with one to four lines of boilerplate somewhere in it.
    """
    rng = np.random.default_rng(seed)
    whole = [(x, np.full(len(x), mark)) for x, mark in sequences if len(x)]
    junk = [x for x, mark in sequences if len(x) and not mark]
    changing = []
    for lines, marks in whole:
        if junk and marks[0]:
            other = junk[rng.integers(len(junk))]
            begin, size, at = rng.integers(len(other)), rng.integers(1, 5), rng.integers(len(lines) + 1)
            some = other[begin : begin + size]
            changing.append((np.insert(lines, at, some, axis=0), np.insert(marks, at, np.zeros(len(some), int))))
    return whole + changing


def fit(sequences: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1, decay: float = 0.01) -> Field:
    """Maximise the penalised likelihood of sequences of lines, each with its mark."""
    size = max((len(x) for x, _ in sequences), default=0)
    if not size:
        return Field(np.zeros(len(FEATURES)), np.zeros((2, 2)))
    data = np.zeros((len(sequences), size, len(FEATURES)))
    real, marks = np.zeros((len(sequences), size)), np.zeros((len(sequences), size), int)
    for i, (x, own) in enumerate(sequences):
        data[i, : len(x)], real[i, : len(x)], marks[i, : len(x)] = x, 1, own
    total = real.sum()
    theta = np.zeros(len(FEATURES) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    seen_moves = np.bincount((2 * marks[:, :-1] + marks[:, 1:]).ravel(), real[:, 1:].ravel(), 4).reshape(2, 2)
    seen = np.einsum("nlf,nl->f", data, real * marks)
    for step in range(1, steps + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        emit = np.stack([np.zeros((len(data), size)), data @ weights], axis=2)
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, size):
            on = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, on, ahead[:, t - 1])
        for t in range(size - 2, -1, -1):
            on = np.logaddexp.reduce(moves + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(real[:, t + 1, None] > 0, on, 0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead[..., 1] + back[..., 1] - norm[:, None]) * real
        both = ahead[:, :-1, :, None] + moves + (emit[:, 1:] + back[:, 1:])[:, :, None, :] - norm[:, None, None, None]
        expected = np.einsum("nlab,nl->ab", np.exp(np.minimum(both, 0)), real[:, 1:])
        slope = np.concatenate([seen - np.einsum("nlf,nl->f", data, content), (seen_moves - expected).ravel()]) / total - decay * theta / len(theta)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Field(theta[:-4], theta[-4:].reshape(2, 2))


def viterbi(scores: list[float], moves: list[list[float]]) -> list[int]:
    """The likeliest marks of a sequence whose lines score ``scores`` as content and 0 as boilerplate."""
    (stay0, up), (down, stay1) = moves
    bad, good, came = 0.0, scores[0], []
    for x in scores[1:]:
        from0, from1 = good + down > bad + stay0, good + stay1 >= bad + up
        came.append((from0, from1))
        bad, good = (good + down if from0 else bad + stay0), (good + stay1 if from1 else bad + up) + x
    mark = int(good >= bad)
    marks = [mark]
    for step in reversed(came):
        mark = int(step[mark])
        marks.append(mark)
    return marks[::-1]


def train(
    docs: DataFrame, labels: DataFrame, max_docs: int = 3000, max_lines: int = 40, max_sequences: int = 10_000,
    id_col: str = "doc_id", text_col: str = "text", seed: int = 7,
) -> Field:
    """Fit the field to the lines of at most ``max_docs`` documents with a ``label`` of 0 or 1.

    The documents are chosen by a hash of their ids, half of them of either label where
    there are as many. Their texts are cut into sequences of ``max_lines`` lines. If there are more than
    ``max_sequences``, a hash chooses among them, so every part of a text can be learned from and fitting
    takes bounded time on any corpus.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    picked = [known.where(F.col("label") == x).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(max_docs // 2) for x in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked[0].union(picked[1])), "id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            w = words(rows["text"])
            x = lines(w, word_hashes(w))
            packed = [[own[i : i + max_lines].tobytes() for i in range(0, len(own), max_lines)] for own in np.split(x.features, x.first[1:])]
            yield pa.RecordBatch.from_arrays([rows["id"].cast(pa.string()), rows["label"], pa.array(packed, pa.list_(pa.binary()))], ["id", "label", "parts"])

    described = texts.select("id", "label", "text").mapInArrow(describe, "id string, label int, parts array<binary>")
    sequences = described.select("id", "label", F.posexplode("parts").alias("part", "lines"))
    found = sequences.orderBy(F.xxhash64("id", "part", F.lit(seed)), "id", "part", "label", "lines").limit(max_sequences).collect()
    return fit(mixed([(np.frombuffer(r["lines"], bool).reshape(-1, len(FEATURES)), r["label"]) for r in sorted(found)]))


def judge(docs: DataFrame, field: Field, least_content: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts behind the quality rules for each text, and whether it is ``kept``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word that
    equal an earlier one; ``n_repeat_words``, words within runs of five that occur more than once in the text;
    ``content_words``, words in lines marked as content. ``base_failed`` texts have fewer than ten words or
    repeat over a fifth of them. The others are kept if ``least_content`` of their words is content.
    A null or empty text has no words and fails.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = field.moves.tolist()
        for rows in slices(batches, "text"):
            w = words(rows["text"])
            n, hashes = len(rows), word_hashes(w)
            x = lines(w, hashes)
            runs, whole = window_hashes(w, hashes, 5)
            at = np.flatnonzero(whole)
            _, kind, uses = np.unique(mix(runs[at] ^ w.row[at].astype(U64) * U64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
            again = np.zeros(len(w.row), bool)
            for shift in range(5):
                again[at[uses[kind] > 1] + shift] = True
            letters = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[w.data])])
            scores, ends = (x.features @ field.weights).tolist(), [*x.first[1:].tolist(), len(x.row)]
            marks = np.array([m for a, b in zip(x.first.tolist(), ends, strict=True) for m in viterbi(scores[a:b], moves)])
            n_words = np.bincount(w.row, minlength=n)
            counts = [
                n_words,
                np.bincount(w.row, letters[w.end] - letters[w.start], n).astype(np.int64),
                np.diff(symbols[w.offsets]),
                np.bincount(x.row[x.repeated], minlength=n),
                np.bincount(w.row[again], minlength=n),
                np.bincount(x.row, x.n_words * marks, n).astype(np.int64),
            ]
            yield pa.RecordBatch.from_arrays([rows["id"], *map(pa.array, counts)], ["id", *_COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = source.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} long" for c in _COUNTS))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("content_words") >= least_content * F.col("n_words")))
        .withColumnRenamed("id", id_col)
    )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words")
