"""Patterns with repetitions of any length, matched event by event within a time span.

:func:`tidewater.operators.patterns.sequences` decides a pattern from a fixed number of
neighbours.  Where a stage may take any number of events, with others in between and
until some event ends it, the events are walked through instead.  As a match is shorter
than its time span, every time range is a task of its own, which also sees the events
of one span after its end; a busy key is thus spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.operators.chains import PARTS


@dataclass(frozen=True)
class Loop:
    """A stage that takes ``least`` to ``most`` events for which ``when`` holds; None: any number.

    Its first event is the next such event after the stage before, or with ``adjacent`` the very next event.  Its further ones
    are always the next such event; those for which ``when`` doesn't hold lie between.  An event for which ``until`` holds
    is not taken and ends the repetition.
    """

    when: Column
    least: int = 1
    most: int | None = 1
    until: Column | None = None
    adjacent: bool = False


def _later(flags: np.ndarray) -> list[int]:
    """For each place from 0 to the length, the first place from there on that is flagged; the length if none is."""
    places = np.where(flags, np.arange(len(flags)), len(flags))
    return [*np.minimum.accumulate(places[::-1])[::-1].tolist(), len(flags)]


def _walk(start: int, stages: list[Loop], hits: list[list[int]], stops: list[list[int]], end: int) -> Iterator[list[int]]:
    """Places of the events of every match that begins at ``start`` and ends before ``end``.

    Partial matches are links to the event before, so that those with a common beginning share it.
    """
    partial = [(None, start, number, 1) for number in range(len(stages))
               if hits[number][start] == start != stops[number][start] and all(s.least == 0 for s in stages[:number])]
    found = set()
    while partial:
        now = partial.pop()
        _, at, number, taken = now
        stage = stages[number]
        if stage.most is None or taken < stage.most:
            further = hits[number][at + 1]
            if further < min(end, stops[number][at + 1]):
                partial.append((now, further, number, taken + 1))
        if taken < stage.least:
            continue
        for new in range(number + 1, len(stages)):
            further = hits[new][at + 1]
            if further < end and further != stops[new][further] and (not stages[new].adjacent or further == at + 1):
                partial.append((now, further, new, 1))
            if stages[new].least:
                break
        else:
            places, link = [], now
            while link:
                places.append(link[1])
                link = link[0]
            found.add(tuple(places[::-1]))
    yield from map(list, sorted(found))


def repetitions(df: DataFrame, keys: list[str], order: list[str], bucketing: ordered.Bucketing, stages: list[Loop],
                within: int) -> DataFrame:
    """Every way in which events of a key pass all stages, as ``events``: structs of the ``order`` columns.

    These must be whole numbers that are never null, the first of them the time on which ``bucketing`` is cut. A match's last
    event is less than ``within`` after its first.  Each start has up to as many matches as events follow it within that span.
    """
    names = [f"_order{i}" for i in range(len(order))]
    here, begun = bucketing.of(F.col(order[0])), bucketing.of(F.col(order[0]) - within)
    flag = lambda condition: F.coalesce(condition, F.lit(False)) if condition is not None else F.lit(False)
    rows = df.select(
        F.struct(*keys).alias("_keys"), F.to_json(F.struct(*keys)).alias("_key"), *(F.col(o).cast("long").alias(n) for o, n in zip(order, names)),
        *(flag(s.when).alias(f"_when{i}") for i, s in enumerate(stages)), *(flag(s.until).alias(f"_until{i}") for i, s in enumerate(stages)),
        here.alias("_here"), F.explode(F.sequence(F.greatest(begun, F.lit(0).cast("long")), here)).alias("_range"))
    plain = [Loop(None, s.least, s.most, None, s.adjacent) for s in stages]  # columns can't be sent to tasks

    def search(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, log in part.groupby("_key", sort=False):
            log = log.sort_values(names)
            hits, stops = ([_later(log[f"{kind}{i}"].to_numpy()) for i in range(len(plain))] for kind in ("_when", "_until"))
            events, times = log[names].to_numpy(), log[names[0]].to_numpy()
            ends = np.searchsorted(times, times + within).tolist()
            own = (log["_here"] == log["_range"]).to_numpy()
            for start in np.flatnonzero(own).tolist():
                out += [(key, events[match].tolist()) for match in _walk(start, plain, hits, stops, ends[start])]
        return pd.DataFrame(out, columns=["_key", "found"])

    found = rows.drop("_keys").groupBy("_range", F.pmod(F.hash("_key"), F.lit(PARTS))).applyInPandas(search, "_key string, found array<array<long>>")
    layout = rows.schema["_keys"].dataType
    events = F.transform("found", lambda e: F.struct(*(e[i].cast(df.schema[o].dataType).alias(o) for i, o in enumerate(order))))
    return found.select(F.from_json("_key", layout).alias("_key"), events.alias("events")).select("_key.*", "events")
