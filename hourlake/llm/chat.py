"""Chat formatting with any template, and the span of every turn found by rendering alone.

A template is a function from turns to text. Nothing is assumed of its markup: a
conversation is rendered turn by turn, and what a longer prefix adds to the output of the
shorter one is the new turn's span. Where the longer output doesn't begin with the shorter
one, the template rewrites history: the turn is marked as such, and the spans are looked up again in the final output, so
the pieces of a conversation always join to what the template makes of it. Rendering the same turns with a probe
character in place of one text shows where that text lies, even if the template trims or escapes it.

Conversations stream through sorted partitions. As a template may look at any other turn, it gets the whole
conversation, which is held in memory and takes time with the square of its length. An :class:`EachTurn` template can't
look at other turns, so each prefix begins at the turn before the new one: a conversation of a million turns then takes
bounded memory and linear time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: A private-use character: it marks where a template puts a turn's text.
PROBE = "\uf8ff"

#: Formatted turns that are handed back to Spark at once.
BATCH_TURNS = 1000

# Anything that begins like one of the control strings: <|...|>, <s>, </s>, [INST], [/INST]. One more backslash
# after the first character escapes it; one less brings it back.
_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` restores it."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class EachTurn:
    """A template that joins what ``one`` makes of each turn, whatever the other turns are."""

    def __init__(self, one: Callable[[Turn], str]):
        self.one = one

    def __call__(self, turns: list[Turn]) -> str:
        return "".join(map(self.one, turns))


def _marked(turn: Turn) -> str:
    role, text = turn
    return f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>\n"


#: The default template: each turn between control strings, with its role.
marked_turns = EachTurn(_marked)


_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a text that :func:`marked_turns` made."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _place(output: str, probed: str, since: int) -> tuple[int, int] | None:
    """Where ``output`` holds what the template made of a text, given the same output with a probe in its place."""
    start = probed.find(PROBE, since)
    end = len(output) - (len(probed) - start - 1)
    if start < 0 or end < start or output[:start] != probed[:start] or output[end:] != probed[start + 1 :]:
        return None
    return start, end


def spans(turns: list[Turn], render: Template) -> list[tuple[str, int, int, bool]]:
    """Each turn's piece of the rendered conversation, where its text lies there, and whether its arrival changed earlier output.

    A text that can't be found, because the rest of the output depends on it, has an empty place and is marked as well.
    """
    places, tails, changed, output = [], [], [], ""
    for i, (role, _) in enumerate(turns):
        before, output = output, render(turns[: i + 1])
        changed.append(not output.startswith(before))
        since = 0 if changed[i] else len(before)
        places.append(_place(output, render([*turns[:i], (role, PROBE)]), since))
        tails.append(output[places[i][1] if places[i] else since :])
    if any(changed):
        since = 0
        for i, (role, _) in enumerate(turns):
            places[i] = _place(output, render([*turns[:i], (role, PROBE), *turns[i + 1 :]]), since)
            since = places[i][1] if places[i] else since
    found, begin = [], 0
    for i, place in enumerate(places):
        start, end = place or (begin, begin)
        # A turn ends where it ended when it was the last one, unless the template has changed that part since.
        close = end + len(tails[i]) if output.startswith(tails[i], end) else end
        following = next((p[0] for p in places[i + 1 :] if p), len(output))
        close = len(output) if i == len(turns) - 1 else min(close, following)
        found.append((output[begin:close], start - begin, end - begin, changed[i] or place is None))
        begin = close
    return found


def _located(turns: Iterator[Turn], render: Template) -> Iterator[tuple[str, tuple[str, int, int, bool]]]:
    """The role and the span of each turn of a conversation."""
    if isinstance(render, EachTurn):
        before = []
        for turn in turns:
            yield turn[0], spans([*before, turn], render)[-1]
            before = [turn]
    else:
        whole = list(turns)
        yield from zip((role for role, _ in whole), spans(whole, render), strict=True)


def format_chats(
    turns: DataFrame, render: Template = marked_turns, learn: str = "assistant",
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """The formatted conversations, a row for each turn: ``id_col, position, piece, loss_start, loss_end, rewritten``.

    A conversation's text is its pieces in the order of ``position``, from 0; they lie in this order within a partition.
    The model learns from the characters of ``piece`` between ``loss_start`` and ``loss_end``: what the template made of the text of
    the turns whose role is ``learn``, nothing for others. Turns are ordered by their number, null first, then by role and text, so
    repeated turns stay. Null roles and texts are empty.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    text = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), *text)
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        said = (row for batch in chain([first], batches) for row in zip(*(batch[c].to_pylist() for c in ("id", "role", "text")), strict=True))
        made = (
            (conversation, position, piece, start, end if role == learn else start, rewritten)
            for conversation, own in groupby(said, itemgetter(0))
            for position, (role, (piece, start, end, rewritten)) in enumerate(_located((row[1:] for row in own), render))
        )
        names = ["id", "position", "piece", "loss_start", "loss_end", "rewritten"]
        kinds = (first.schema.field("id").type, pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
        while rows := list(islice(made, BATCH_TURNS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    made = ordered.mapInArrow(run, f"id {kind}, position long, piece string, loss_start long, loss_end long, rewritten boolean")
    return made.withColumnRenamed("id", id_col)
