"""Sequences of stages against a search that tries every way through a short log."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered, patterns
from tidewater.operators.patterns import Stage


def every_way(events, tests, stages, at, stage, count):
    """All matches that go on from ``count`` events of ``stage``, the last one at ``at``."""
    found = []
    if count < stages[stage].most and at + 1 < len(events) and tests[stage](events[at + 1]):
        found += [(at + 1, *m) for m in every_way(events, tests, stages, at + 1, stage, count + 1)]
    if count >= stages[stage].least:
        if stage + 1 == len(stages):
            found.append(())
        elif stages[stage + 1].skip:
            first = next((i for i in range(at + 1, len(events)) if tests[stage + 1](events[i])), None)
            if first is not None:
                found += [(first, *m) for m in every_way(events, tests, stages, first, stage + 1, 1)]
        else:
            found += every_way(events, tests, stages, at, stage + 1, 0)
    return found


SHAPES = {
    "two or three, then a level": [("a", 2, 3, False), ("b", 1, 1, False)],
    "maybe one, then another": [("b", 0, 1, False), ("c", 1, 1, False)],
    "runs with gaps": [("a", 1, 2, False), ("b", 1, 2, True), ("c", 0, 1, False), ("a", 1, 1, True)],
}


@pytest.mark.parametrize("buckets", [1, 9])
@pytest.mark.parametrize("shape", SHAPES)
def test_sequences_against_brute_force(spark, shape, buckets):
    # Made-up events of three kinds, some without a kind or a user.
    rng = random.Random(3)
    logs = {user: [rng.choice(["a", "a", "b", "c", None]) for _ in range(40)] for user in ("x", "y", None)}
    rows = [(user, 10 * i, kind) for user, log in logs.items() for i, kind in enumerate(log)]
    df = spark.createDataFrame(rows, "user string, at long, kind string")
    stages = [Stage(F.col("kind") == kind, *rest) for kind, *rest in SHAPES[shape]]
    bucketing = ordered.order_buckets(df, "at", min_buckets=buckets)
    assert (bucketing.count > 1) == (buckets > 1)
    got = patterns.sequences(df, ["user"], ["at"], bucketing, stages, ("kind",), within=150).collect()
    tests = [lambda e, kind=kind: e == kind for kind, *_ in SHAPES[shape]]
    expected = {(user, tuple(10 * i for i in m)) for user, log in logs.items() for start in range(-1, len(log) - 1)
                for m in every_way(log, tests, stages, start, 0, 0) if m and m[0] == start + 1 and m[-1] - m[0] < 15}
    found = [(r.user, tuple(e["at"] for e in r.events)) for r in got]
    assert expected and set(found) == expected and len(found) == len(expected)
    assert all(e.kind == logs[r.user][e["at"] // 10] for r in got for e in r.events)
