"""Exact SentencePiece token counts with a whole-token shortcut.

No piece of a byte-pair vocabulary joins a word's last character to the space
after it, so merges never cross the start of a run of spaces and a text's count is the
sum over its pre-tokens (a run of spaces and the characters up to the next one).
Before the job starts, every vocabulary string of that form is encoded alone; those that
give one token form the shortcut table, a few ten thousand strings whatever the corpus.
Pre-tokens found there count one. Merging runs only for the others, once for each
distinct one of a slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hourlake.llm.texts import ship, slices, strings

#: SentencePiece's visible stand-in for a space.
SPACE = "▁"
_PRE_TOKEN = re.compile(" +[^ ]*")


@lru_cache(maxsize=2)
def _model(proto: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def whole_tokens(proto: bytes) -> frozenset[str]:
    """The pre-tokens of one space and a word that the model encodes as a single token.

    Raises ``ValueError`` if some piece crosses from a word into a space, as counts could not be summed then.
    """
    model = _model(proto)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
        raise ValueError("the vocabulary has pieces that span words")
    alone = [p[1:] for p in pieces if re.fullmatch(f"{SPACE}[^{SPACE}]+", p)]
    return frozenset(" " + word for word, ids in zip(alone, model.encode(alone, num_threads=1), strict=True) if len(ids) == 1)


def count_pre_token(model: SentencePieceProcessor, token: str) -> int:
    """Tokens of one pre-token; the model itself puts a space before what it encodes."""
    return 1 if token == " " else len(model.encode(token[1:]))


def token_counts(
    docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """``id_col``, the columns to ``keep`` and ``n_tokens``: the number of tokens of each whole text, without begin or end tokens.

    A null text counts as empty and has none. Repeated rows are counted each.
    """
    spark = docs.sparkSession
    proto = ship(spark, model_path)
    whole = spark.sparkContext.broadcast(whole_tokens(proto.value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = _model(proto.value), whole.value
        for rows in slices(batches, "text"):
            found = [_PRE_TOKEN.findall(" " + x.replace(SPACE, " ")) if x else [] for x in strings(rows["text"])]
            coded = pa.array([t for x in found for t in x], pa.string()).dictionary_encode()
            each = [1 if t in known else count_pre_token(model, t) for t in coded.dictionary.to_pylist()]
            total = np.concatenate([[0], np.cumsum(np.array(each, np.int64)[coded.indices.to_numpy()])])
            ends = np.cumsum([len(x) for x in found], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([rows["row"], pa.array(np.diff(total[ends], prepend=0))], ["row", "n_tokens"])

    source = docs.select(F.struct(id_col, *keep).alias("row"), F.col(text_col).alias("text"))
    counted = source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, n_tokens long")
    return counted.select("row.*", "n_tokens")
