"""Most similar sets against all pairs, with members that are in a third of the sets."""

from __future__ import annotations

import random
import re

import pytest

from hourlake.operators.similar_sets import most_similar


def all_pairs(sets: dict[str, set], k: int) -> list[tuple]:
    rows = []
    for a, own in sets.items():
        found = [(-len(own & other) / len(own | other), b, len(own & other)) for b, other in sets.items() if b != a and own & other]
        rows += [(a, rank + 1, b, shared, -s) for rank, (s, b, shared) in enumerate(sorted(found)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("often", [1, 4, 1000])
def test_frequent_members_change_nothing_but_the_way(spark, often):
    rng = random.Random(often)
    sets = {f"r{i:03}": {f"u{rng.randrange(250)}" for _ in range(rng.choice([0, 1, 2, 5, 12]))} for i in range(300)}
    for name, own in sets.items():  # three accounts that star very much, one of them a third of all
        own |= {u for u, share in (("hub", 0.35), ("bot", 0.2), ("fan", 0.1)) if rng.random() < share}
    sets = {name: own for name, own in sets.items() if own}
    rows = [(s, m) for s, own in sets.items() for m in own] * 2 + [(None, "u1"), ("r001", None)]
    df = spark.createDataFrame(rows, "set string, member string")
    assert sorted(map(tuple, most_similar(df, k=4, often=often).collect())) == all_pairs(sets, 4)


def test_an_empty_table_has_no_similar_sets(spark):
    assert most_similar(spark.createDataFrame([], "set string, member string")).collect() == []


def test_candidates_do_not_carry_lists_of_members(spark):
    rows = [(f"r{i:02}", u) for i in range(40) for u in ("hub", f"u{i % 7}", f"v{i}")]
    found = most_similar(spark.createDataFrame(rows, "set string, member string"), k=4, often=5)
    assert len(found.collect()) == 160
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    counted = [x for x in re.findall(r"Aggregate \[(.*?)\]", plan) if "other_n" in x]
    assert counted and not any("often" in x for x in counted)
