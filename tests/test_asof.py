"""The next time per key against a plain search."""

from __future__ import annotations

import datetime as dt
import random

from hourlake.operators.asof import next_time


def test_next_time_in_the_same_hour_a_later_one_or_never(spark):
    rng, first = random.Random(4), dt.datetime(2024, 1, 1)

    def some(n: int) -> list[tuple]:
        return [(rng.choice("abc"), first + dt.timedelta(minutes=rng.choice([rng.randrange(3000), 60 * rng.randrange(50)]))) for _ in range(n)]

    rows, times = some(400) + [("d", first)], some(25) + [("e", first)]
    found = next_time(spark.createDataFrame(rows + rows[:5], "k string, at timestamp_ntz"), spark.createDataFrame(times * 2, "k string, at timestamp_ntz"), "k", "at", "then")
    expected = [(k, at, min((t for x, t in times if x == k and t >= at), default=None)) for k, at in rows + rows[:5]]
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(expected, found.schema).collect())
