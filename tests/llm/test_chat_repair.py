"""Conversation repair against a search through all repairs, and its digests against plain Python. All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from hourlake.llm import chat_repair, jobs

END_SPACE = " \t\n\v\f\r"


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(END_SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, tuple]:
    """The least cost, its first edits in ASCII order and the repaired turns, from whole repairs compared as strings."""
    marks = faults(turns)

    @cache
    def rest(i: int, made: str, inserts: int):
        options = []
        if i == len(turns):
            if made in ("", "a"):
                options.append((0, "", ()))
        else:
            role, text = turns[i]
            more = 3 * (marks[i] == "truncated")
            options.append(add(4, "D", (), rest(i + 1, made, 0)))
            if marks[i] not in ("blank", "duplicate"):
                for new, edit, cost in ((role, "K", 0), ("user", "R", 3), ("assistant", "R", 3)):
                    if allowed(made, new[:1]):
                        options.append(add(cost + more, edit, ((new, text),), rest(i + 1, new[:1], 0)))
        if inserts < 3:
            options += [add(3, "I", ((new, ""),), rest(i, new[0], inserts + 1)) for new in ("user", "assistant") if allowed(made, new[0])]
        return min((x for x in options if x), default=None)

    def add(cost, edit, new, after):
        return after and (cost + after[0], edit + after[1], new + after[2])

    def allowed(made: str, role: str) -> bool:
        return role != "" and made + role in ("s", "u", "su", "ua", "au")

    return rest(0, "", 0)


def random_turns(rng: random.Random, n: int) -> list[tuple[str, str]]:
    texts = ["Yes.", "No!", "cut off", "", " \t\n", "Why? ", "a ", "so  ."]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(texts) + str(rng.choice(["", ".", i]))) for i in range(n)]


def test_repairs_match_a_search_through_all(spark):
    rng = random.Random(8)
    chats = {i: random_turns(rng, i % 14) for i in range(300)}
    rows = [(i, 2 * t if t else None, role, text) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    everyone = spark.createDataFrame([(i,) for i in chats], "conv_id long")
    for row in jobs.repaired_chats(df, everyone).collect():
        turns = chats[row["conv_id"]]
        cost, audit, repaired = cheapest(turns)
        assert (row["cost"], row["audit"]) == (cost, audit), turns
        text = "\n".join(f"{role}:{said}" for role, said in repaired)
        assert row["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        marks = faults(turns)
        assert [row[x] for x in chat_repair.FAULTS] == [marks.count(x) for x in chat_repair.FAULTS]
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
        assert row["gaps"] == max(0, len(turns) - 2)
    assert re.fullmatch("[0-9a-f]{64}", row["repaired_sha256"])


def test_blocks_don_t_change_the_edits():
    rng = random.Random(2)
    for _ in range(50):
        letters = "".join(rng.choices("suaxSUAXbd", k=60))
        whole, end = chat_repair.edits(letters, chat_repair.END, chat_repair.START)
        ahead = [chat_repair.END]
        for letter in reversed(letters):
            ahead.insert(0, chat_repair.before(letter, ahead[0]))
        found, state = "", chat_repair.START
        for at in range(0, 60, 7):
            some, state = chat_repair.edits(letters[at : at + 7], ahead[min(60, at + 7)], state)
            found += some
        assert (found, state) == (whole, end)


def test_long_conversations_repeated_turns_and_nulls(spark):
    long = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    copies = [(2, 0, "user", "Hello.")] * 3000 + [(2, 1, "assistant", "Hi.")]
    odd = [(None, None, None, None), (None, 3, "user", "Well?"), (3, 7, "user", "Hm.")]
    df = spark.createDataFrame(long + copies + odd, "conv_id long, turn long, role string, text string")
    found = chat_repair.repair(df).groupBy("conv_id", "edit").count().collect()
    assert {tuple(r) for r in found} == {(1, "K", 5000), (2, "K", 2), (2, "D", 2999), (None, "D", 1), (None, "K", 1), (None, "I", 1), (3, "K", 1), (3, "I", 1)}
    assert chat_repair.repair(df.limit(0)).collect() == []
