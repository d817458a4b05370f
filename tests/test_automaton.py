"""Patterns with repetitions of any length against a plain search. All rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.automaton import Loop, repetitions

IS = {"two": lambda v: v == 2, "low": lambda v: v == 0, "some": lambda v: v >= 1, "one": lambda v: v == 1}
PATTERNS = {
    "until a low one, then a one": [("two", 1, None, "low", False), ("one", 1, 1, None, False)],
    "loops around an optional stage": [("some", 2, None, None, False), ("low", 0, 2, None, True), ("two", 1, None, "one", False)],
    "all may be left out but one": [("low", 0, None, "two", False), ("two", 0, 1, None, True), ("one", 1, 3, None, True)],
}


def plain(log, stages, within):
    """All matches in a list of (ts, seq, vc), by trying every next event of every stage."""
    def holds(name, event):
        return name is not None and event[2] is not None and IS[name](event[2])

    def go(match, number, taken):
        when, least, most, until, _ = stages[number]
        at = match[-1]
        if most is None or taken < most:
            for i in range(at + 1, len(log)):
                if holds(until, log[i]):
                    break
                if holds(when, log[i]):
                    yield from go([*match, i], number, taken + 1)
                    break
        if taken >= least:
            yield from enter(match, number + 1)

    def enter(match, number):
        if number == len(stages):
            yield match
            return
        when, least, _, until, adjacent = stages[number]
        starts = range(match[-1] + 1, len(log)) if match else [begin]
        for i in starts:
            if holds(when, log[i]):
                if not holds(until, log[i]) and not (match and adjacent and i != match[-1] + 1):
                    yield from go([*match, i], number, 1)
                break
        if not least:
            yield from enter(match, number + 1)

    for begin in range(len(log)):
        for match in {tuple(m) for m in enter([], 0) if m}:
            if log[match[-1]][0] - log[match[0]][0] < within:
                yield [log[i][:2] for i in match]


@pytest.mark.parametrize("name", PATTERNS)
@pytest.mark.parametrize("rows_per_bucket", [1 << 20, 15])
def test_matches_are_those_of_a_plain_search(spark, monkeypatch, name, rows_per_bucket):
    monkeypatch.setattr(ordered, "ROWS_PER_BUCKET", rows_per_bucket)
    rnd = random.Random(8)
    rows = [(rnd.choice(["x", "y", None]), rnd.randrange(100), seq, rnd.choice([0, 1, 2, 2, None])) for seq in range(150)]
    log = spark.createDataFrame(rows, "id string, ts long, seq long, vc int")
    stages = [Loop(IS[when](F.col("vc")), least, most, IS[until](F.col("vc")) if until else None, adjacent)
              for when, least, most, until, adjacent in PATTERNS[name]]
    got = repetitions(log, ["id"], ["ts", "seq"], ordered.order_buckets(log, "ts"), stages, within=12).collect()
    want = [(key, match) for key in ("x", "y", None) for match in plain(sorted(
        (r[1:] for r in rows if r[0] == key), key=lambda e: e[:2]), PATTERNS[name], 12)]
    assert want and sorted((r.id or "", [tuple(e) for e in r.events]) for r in got) == sorted((k or "", m) for k, m in want)
