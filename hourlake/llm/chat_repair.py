"""Cheapest repair of conversations whose turns are missing, blank, repeated, cut off or in the wrong role.

A repaired conversation is empty or begins, after an optional system turn, with a user turn, and user and
assistant turns alternate until an assistant turn ends it. Turns can be kept, given another role or deleted, and empty turns can be
inserted, each at a cost (:data:`COSTS`). Of the cheapest repairs, the one whose edits, written as
initials, come first in ASCII order is applied.

The cost of finishing a repair depends only on the turns to come and on which role is expected next. One walk from
the last turn to the first finds these costs and keeps them only at checkpoints, every :data:`BLOCK` turns. A second
walk goes forward, computes the costs between two checkpoints again and picks the edits. Both walks
read a letter for each turn and hold one block, so a conversation of any length needs
bounded memory. Texts are shuffled once, and meet their edits as both stream through sorted partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourlake.session import scratch_dir

#: What each edit costs; a turn that is cut off and not deleted costs ``CUT`` more.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT = 3
#: Turns between two checkpoints.
BLOCK = 1024

#: A turn's first fault, in the order in which they are looked for.
FAULTS = ("blank", "duplicate", "truncated")

# What a repair may be followed by: anything, as nothing is there yet; a user turn, after a system turn; an
# assistant turn; a user turn or the end.
START, USER, ASSISTANT, USER_OR_END = range(4)
_NEXT = {START: ASSISTANT, USER: ASSISTANT, ASSISTANT: USER_OR_END, USER_OR_END: ASSISTANT}
_EXPECTED = {START: "user", USER: "user", ASSISTANT: "assistant", USER_OR_END: "user"}

# A letter tells all that a repair needs to know of a turn: whether its role begins like system, user, assistant or
# none of them, and its fault. Lower case: none; upper case: cut off; the other two letters: must go.
_MUST_GO = {"b": "blank", "d": "duplicate"}


def _fault(letter: str) -> str | None:
    return _MUST_GO.get(letter) or ("truncated" if letter.isupper() else None)


@cache
def _moves(letter: str, state: int) -> dict[str, tuple[int, int]]:
    """The edits that a turn allows in a state, each with its cost and the state after it."""
    moves = {"D": (COSTS["D"], state)}
    if letter not in _MUST_GO:
        more, role = CUT * letter.isupper(), letter.lower()
        moves["R"] = (COSTS["R"] + more, _NEXT[state])
        if role == _EXPECTED[state][0]:
            moves["K"] = (COSTS["K"] + more, _NEXT[state])
        elif role == "s" and state == START:
            moves["K"] = (COSTS["K"] + more, USER)
    return moves


Costs = tuple[int, ...]


def _with_inserts(costs: list[int]) -> Costs:
    """The costs of finishing from each state, if turns may be inserted first."""
    for _ in range(2):  # two inserts lead back to where they began
        costs = [min(c, COSTS["I"] + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


_FAR = 1 << 20
#: The costs after the last turn: a repair may end in two of the states only.
END = _with_inserts([0, _FAR, _FAR, 0])


@cache
def _finish(letter: str, ahead: Costs) -> Costs:
    return _with_inserts([min(cost + ahead[to] for cost, to in _moves(letter, s).values()) for s in range(4)])


@cache
def before(letter: str, ahead: Costs) -> Costs:
    """The costs before a turn from those after it, less the smallest of them: only differences matter.

    So there are few different ones, and each is worked out once.
    """
    costs = _finish(letter, ahead)
    return tuple(c - min(costs) for c in costs)


@cache
def _choose(letter: str, ahead: Costs, state: int) -> tuple[str, int]:
    """The edits from a state up to and including this turn's, first in ASCII order among the cheapest, and the state after them."""
    costs, found = _finish(letter, ahead), ""
    while True:
        tight = {edit: to for edit, (cost, to) in _moves(letter, state).items() if cost + ahead[to] == costs[state]}
        if COSTS["I"] + costs[_NEXT[state]] == costs[state]:
            tight["I"] = _NEXT[state]
        edit = min(tight)
        found, state = found + edit, tight[edit]
        if edit != "I":
            return found, state


def edits(letters: str, ahead: Costs, state: int) -> tuple[str, int]:
    """The edits of a block that ``ahead`` follows, from ``state`` on, and the state after it."""
    costs = [ahead]
    for letter in reversed(letters[1:]):
        costs.append(before(letter, costs[-1]))
    found = []
    for letter, after in zip(letters, reversed(costs), strict=True):
        some, state = _choose(letter, after, state)
        found.append(some)
    return "".join(found), state


def closing(state: int) -> str:
    """The edits after the last turn."""
    return {ASSISTANT: "I", USER: "II"}.get(state, "")


_SPACE, _STOP = r"[\x20\x09-\x0D]", r"[.!?]"


def _letter(role: Column, text: Column) -> Column:
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    cut = ~text.rlike(_STOP + _SPACE + r"*+\z")
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "b").when(cut, F.upper(known)).otherwise(known)


_ORDER = ["id", "turn", "role", "hash"]


def _blocks(rows: DataFrame, root: str) -> DataFrame:
    """``id, turn, role, hash, block, letters``: every conversation's letters, and where each block of them begins."""
    # Equal turns are counted before they move, so one that is repeated very often takes one row.
    counted = rows.groupBy(*_ORDER).agg(F.count(F.lit(1)).alias("n"), F.first("letter").alias("letter"))
    counted.write.parquet(f"{root}/turns")
    turns = rows.sparkSession.read.parquet(f"{root}/turns")
    # Few texts come again under another turn number; only these are looked up.
    again = turns.groupBy("id", "role", "hash").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("uses")).where("uses > 1")
    again.select(F.struct("id", "role", "hash").alias("key"), "first").write.parquet(f"{root}/again")
    first = rows.sparkSession.read.parquet(f"{root}/again")
    marked = turns.withColumn("key", F.struct("id", "role", "hash")).join(first, "key", "left")
    seen = F.col("first").isNotNull() & (F.struct("turn") != F.col("first"))
    letters = F.when(F.col("letter") == "b", "b").when(seen, "d").otherwise(F.col("letter"))
    ready = marked.select(*_ORDER, "n", letters.alias("letter"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, place = TaskContext.get().partitionId() << 32, "", None
        for batch in batches:
            out = []
            for *at, n, letter in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for some in _copies(letter, n):
                    if held and (at[0] != place[0] or len(held) + len(some) > BLOCK):
                        out.append((*place, block, held))
                        block, held = block + 1, ""
                    place = place if held else at
                    held += some
            yield _batch(out, kinds)
        if held:
            yield _batch([(*place, block, held)], kinds)

    kinds = ready.select(*_ORDER, F.lit(0).cast("long").alias("block"), F.lit("").alias("letters")).schema
    # Sorted ranges split a conversation that is longer than a task's share.
    ready.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(cut, kinds).write.parquet(f"{root}/blocks")
    return rows.sparkSession.read.schema(kinds).parquet(f"{root}/blocks")


def _copies(letter: str, n: int) -> Iterator[str]:
    """The letters of a turn that stands there ``n`` times, in strings that fit a block."""
    yield letter
    for at in range(1, n, BLOCK):
        yield ("b" if letter == "b" else "d") * min(BLOCK, n - at)


def _batch(rows: list[tuple], kinds: StructType) -> pa.RecordBatch:
    schema = to_arrow_schema(kinds)
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _planned(blocks: DataFrame) -> DataFrame:
    """The blocks with their ``edits``, found from the checkpoints between them."""

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ahead = object(), END
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = row[0] != current
                current, ahead = row[0], END if last else ahead
                out.append((*row, ahead, last))
                for letter in reversed(row[-1]):
                    ahead = before(letter, ahead)
            yield _batch(out, checked)

    def forth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), START
        for batch in batches:
            out = []
            for *row, ahead, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                current, state = row[0], state if row[0] == current else START
                found, state = edits(row[-1], tuple(ahead), state)
                out.append((*row, found + closing(state) if last else found))
            yield _batch(out, planned)

    checked = blocks.withColumn("ahead", F.array(F.lit(0))).withColumn("last", F.lit(True)).schema
    planned = blocks.withColumn("edits", F.lit("")).schema
    checkpoints = blocks.repartition("id").sortWithinPartitions("id", F.desc("block")).mapInArrow(back, checked)
    return checkpoints.repartition("id").sortWithinPartitions("id", "block").mapInArrow(forth, planned)


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Every turn with its edit, and the inserted ones: ``id_col, turn_col, fault, was, edit, role, text``.

    A conversation's turns lie in order within a partition: by number, null first, then by role and a hash of the text.
    ``fault`` is the first of ``blank`` (nothing but white space), ``duplicate`` (role and text were there before) and
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) that holds. ``edit`` is ``K`` for keep, ``R`` for a new role, ``D``
    for delete, which blank and duplicate turns need, and ``I`` for insert. ``was`` is the role before the repair, null for
    inserted turns; ``role`` and ``text`` are those after it, null for deleted ones. Null roles and texts count as
    empty; turns without an id form one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), F.sha2(text, 256).alias("hash"), text.alias("text"))
    root = scratch_dir(turns.sparkSession, "repair")
    plan = _planned(_blocks(rows.withColumn("letter", _letter(F.col("role"), F.col("text"))).drop("text"), root))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, letters, todo = object(), START, iter(()), iter(())

        def inserted(edit: str) -> tuple:
            return (current, None, None, None, edit, _EXPECTED[state], "")

        for batch in batches:
            out = []
            for conversation, turn, was, said, some, found in zip(*(batch[c].to_pylist() for c in ("id", "turn", "role", "text", "letters", "edits")), strict=True):
                if conversation != current:
                    for edit in todo:  # what follows the last turn
                        out.append(inserted(edit))
                        state = _NEXT[state]
                    current, state, letters, todo = conversation, START, iter(()), iter(())
                if some is not None:  # a block comes before its first turn
                    letters, todo = chain(letters, some), chain(todo, found)
                    continue
                letter = next(letters)
                while (edit := next(todo)) == "I":
                    out.append(inserted(edit))
                    state = _NEXT[state]
                to = _moves(letter, state)[edit][1]
                new = {"D": None, "K": was, "R": _EXPECTED[state]}[edit]
                out.append((conversation, turn, _fault(letter), was, edit, new, None if edit == "D" else said))
                state = to
            yield _batch(out, made)
        out = []
        for edit in todo:
            out.append(inserted(edit))
            state = _NEXT[state]
        yield _batch(out, made)

    both = rows.unionByName(plan, allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions(*_ORDER, F.col("letters").isNull(), "block")
    made = StructType().add("id", rows.schema["id"].dataType).add("turn", rows.schema["turn"].dataType)
    for name in ("fault", "was", "edit", "role", "text"):
        made = made.add(name, "string")
    return ordered.mapInArrow(apply, made).withColumnsRenamed({"id": id_col, "turn": turn_col})
